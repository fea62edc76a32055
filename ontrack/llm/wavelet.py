"""Token ids on disk as wavelet matrices: one compressed, searchable file per shard.

A wavelet matrix keeps one bit-plane per binary digit of the ids, highest
first; after each plane the ids are dealt stably, zeros before ones.  Counts
of ones before every 512th bit make ``rank`` a short sum, and with rank come
access to any token, counts of a token in a range, and its occurrences.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.config import fresh_dir
from ontrack.llm.vocabulary import Pieces, chunks

_MAGIC = b"WMX1"
_HEAD = struct.Struct("<4sBQ")
_BLOCK = 64  # bytes of a plane between two stored counts
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_REMEMBERED = 1_200_000
_SHARD_TOKENS = 1 << 21

SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<int>, matrix binary"


class WaveletMatrix:
    """Rank, select and access over a sequence of non-negative integers below 2**32."""

    def __init__(self, n: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.n, self._planes, self._counts = n, planes, counts
        self._zeros = [n - int(c[-1]) for c in counts]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, counts = [], []
        for digit in range(width - 1, -1, -1):
            bit = (ids >> digit & 1).astype(bool)
            plane = np.packbits(bit, bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % _BLOCK))
            ones = _ONES[plane].reshape(-1, _BLOCK).sum(1, dtype=np.int64)
            planes.append(plane)
            counts.append(np.concatenate(([0], np.cumsum(ones))).astype(np.uint32))
            ids = np.concatenate((ids[~bit], ids[bit]))
        return cls(len(ids), planes, counts)

    def to_bytes(self) -> bytes:
        body = b"".join(p.tobytes() + c.tobytes() for p, c in zip(self._planes, self._counts, strict=True))
        return _HEAD.pack(_MAGIC, len(self._planes), self.n) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, n = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-n // (8 * _BLOCK))
        at, planes, counts = _HEAD.size, [], []
        for _ in range(width):
            planes.append(np.frombuffer(data, np.uint8, blocks * _BLOCK, at))
            at += blocks * _BLOCK
            counts.append(np.frombuffer(data, np.uint32, blocks + 1, at))
            at += 4 * (blocks + 1)
        return cls(n, planes, counts)

    def _ones_before(self, k: int, i: int) -> int:
        block = i // (8 * _BLOCK)
        start = block * _BLOCK
        ones = int(self._counts[k][block]) + int(_ONES[self._planes[k][start : i // 8]].sum())
        return ones + (bin(int(self._planes[k][i // 8]) & ((1 << i % 8) - 1)).count("1") if i % 8 else 0)

    def _down(self, k: int, i: int, bit: int) -> int:
        ones = self._ones_before(k, i)
        return self._zeros[k] + ones if bit else i - ones

    def __getitem__(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for k, plane in enumerate(self._planes):
            bit = int(plane[i // 8]) >> i % 8 & 1
            token = token << 1 | bit
            i = self._down(k, i, bit)
        return token

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before position ``end``."""
        start, width = 0, len(self._planes)
        if token >> width:
            return 0
        for k in range(width):
            bit = token >> (width - 1 - k) & 1
            start, end = self._down(k, start, bit), self._down(k, end, bit)
        return end - start

    def select(self, token: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``token``; -1 if it has fewer."""
        if not 0 <= nth < self.rank(token, self.n):
            return -1
        low, high = 0, self.n - 1  # the first position with nth + 1 occurrences up to it
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > nth else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the last to the first."""
        ids = np.zeros(self.n, np.uint16 if len(self._planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(self._planes[::-1], self._zeros[::-1], strict=True)):
            bit = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:zeros]
            above[bit] = ids[zeros:] | 1 << digit
            ids = above
        return ids


class _Encoder(dict):
    """Token ids of texts; each different chunk goes through the vocabulary's model once."""

    def __init__(self, spec: str, end_id: int):
        super().__init__()
        self._pieces, self._end_id = Pieces(spec), end_id
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._ids, self._ends = array("I", [self._end_id]), array("q", [0, 1])  # chunk 0 is a text's end

    def __missing__(self, chunk: str) -> int:
        found: list[int] = []
        for piece in self._pieces.split(chunk):
            if isinstance(piece, int):
                found.append(piece)
            elif piece != chunk and piece.isascii() and piece.isalpha():  # a chunk too, such as a word before its comma
                known = self[piece]
                found.extend(self._ids[self._ends[known] : self._ends[known + 1]])
            else:
                found.extend([t.id for t in self._pieces.tokenizer.model.tokenize(piece)])
        self._ids.extend(found)
        self._ends.append(len(self._ids))
        self[chunk] = code = len(self._ends) - 2
        return code

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, the end id after each text, and the number of ids of each text."""
        if len(self) > _REMEMBERED:
            self._reset()
        found, sizes = array("q"), [0]
        for text in texts:
            found.extend(map(self.__getitem__, chunks(text)))
            found.append(0)
            sizes.append(len(found))
        codes, ends = np.frombuffer(found, np.int64), np.frombuffer(self._ends, np.int64)
        starts = ends[codes]
        lengths = ends[codes + 1] - starts
        before = np.concatenate(([0], np.cumsum(lengths)))
        flat = np.frombuffer(self._ids, np.uint32)[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])]
        return flat, np.diff(before[sizes])


@lru_cache(maxsize=1)
def _encoder(spec: str, end_id: int) -> _Encoder:
    """One encoder for each Python worker, so that later tasks know the chunks of earlier ones."""
    return _Encoder(spec, end_id)


def write_tokens(docs: DataFrame, spec: str, *, end_id: int = 2, shard_tokens: int = _SHARD_TOKENS) -> str:
    """Encode whole texts and write them in ascending doc_id order; returns the folder.

    Each row of the folder's Parquet files is one shard: up to about
    ``shard_tokens`` tokens of whole documents (one longer document is a shard
    by itself), with the documents' ids and lengths beside the matrix.
    Null texts count as empty and still get ``end_id``; null ids come first,
    and repeated ids keep all their rows, ordered by text.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, encoder = TaskContext.get().partitionId(), 0, _encoder(shared.value, end_id)
        ids: list[np.ndarray] = []
        lengths: list[int] = []
        names: list[int | None] = []
        held = 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids)).to_bytes()
            values = [[part], [shard], [held], [names], [lengths], [matrix]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            columns = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["part", "shard", "n_tokens", "doc_ids", "doc_tokens", "matrix"])

        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                flat, sizes = encoder.encode(some.column("text").to_pylist())
                if held and held + len(flat) > shard_tokens:
                    yield row()
                    shard, held, ids, lengths, names = shard + 1, 0, [], [], []
                ids.append(flat)
                lengths.extend(sizes.tolist())
                names.extend(some.column("doc_id").to_pylist())
                held += len(flat)
        if held:
            yield row()

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = whole.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    path = fresh_dir(spark, "llm", "tokens")
    ordered.mapInArrow(encode, SHARDS).write.option("compression", "zstd").parquet(path)
    return path


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written folder: doc_id, start (ids before it), n_tokens and ids_crc32.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, names, sizes, matrix in zip(*(batch.column(i) for i in range(5)), strict=True):
                ids = WaveletMatrix.from_bytes(matrix.as_py()).tokens().astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy())
                starts = ends - sizes.values.to_numpy()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                n = len(sums)
                columns = [np.full(n, part.as_py(), np.int32), np.full(n, shard.as_py(), np.int32), names.values,
                           starts.astype(np.int64), ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"]
                )

    shards = spark.read.schema(SHARDS).parquet(path)
    documents = shards.select("part", "shard", "doc_ids", "doc_tokens", "matrix").mapInArrow(
        decode, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    # Tokens before each shard: those of earlier parts, then those of earlier shards of its part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("before"))
    offsets = offsets.join(parts, "part").select("part", "shard", (F.col("before") + F.col("parts_before")).alias("before"))
    return documents.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("inside") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
