"""Token counts of whole texts by byte-pair merging, without making the tokens.

A piece starts as a linked list of symbols.  A heap holds its adjacent pairs
by merge rank; the lowest is popped and merged until none is left.  Every
merge removes one symbol, so the count is the symbols at the start less the
merges, and no identifier is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.llm.vocabulary import Pieces, chunks

_REMEMBERED = 700_000


class Merges:
    """Merge rules over numbered symbols; a pair's key is ``left << 32 | right``."""

    def __init__(self, merges: list[list[str]]):
        self.number: dict[str, int] = {}
        key = lambda s: self.number.setdefault(s, len(self.number))
        self.rank = {key(a) << 32 | key(b): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [key(a + b) for a, b in merges]

    def count(self, symbols: list[str]) -> int:
        """Merges done in ``symbols``, lowest rank first and the leftmost of equal pairs first."""
        ranked, merged = self.rank.get, self.merged
        at = [self.number.get(s, -1) for s in symbols]
        n = len(at)
        heap = [r << 32 | i for i in range(n - 1) if (r := ranked(at[i] << 32 | at[i + 1])) is not None]
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            top = heappop(heap)
            i, rank = top & 0xFFFFFFFF, top >> 32
            j = after[i]
            if j >= n or at[i] < 0 or ranked(at[i] << 32 | at[j]) != rank:
                continue  # one side was merged meanwhile
            merges += 1
            at[i], at[j] = merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranked(at[i] << 32 | at[k])) is not None:
                    heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := ranked(at[h] << 32 | at[i])) is not None:
                heappush(heap, r << 32 | h)
        return merges


class _Counts(dict):
    """Tokens of each chunk and piece seen so far."""

    def __init__(self, spec: str):
        super().__init__()
        self._pieces = Pieces(spec)
        self._merges = Merges(self._pieces.model["merges"])
        self._suffix = self._pieces.model["end_of_word_suffix"] or ""

    def __missing__(self, chunk: str) -> int:
        parts = self._pieces.split(chunk)
        self[chunk] = count = sum(1 if isinstance(p, int) else self._tokens(p) for p in parts)
        return count

    def _tokens(self, piece: str) -> int:
        own = piece.isascii() and piece.isalpha()  # such a piece is also a chunk by itself
        if own and (count := self.get(piece)):
            return count
        symbols = list(piece)
        symbols[-1] += self._suffix
        count = len(symbols) - self._merges.count(symbols)
        if own:
            self[piece] = count
        return count


@lru_cache(maxsize=1)
def _counts(spec: str) -> _Counts:
    """One memory for each Python worker, so that later tasks know the chunks of earlier ones."""
    return _Counts(spec)


def count_tokens(docs: DataFrame, spec: str, *, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document's whole text under the vocabulary file content ``spec``.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens), one row per input row.  A null text counts as empty, repeated
    rows stay, and other columns are ignored.  Texts are never cut: a long
    word costs n log n.  Tasks remember a bounded number of chunks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _counts(shared.value)
        for batch in batches:
            if len(known) > _REMEMBERED:
                known.clear()
            n = [sum(map(known.__getitem__, chunks(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = whole.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
