"""Passages that occur more than once in a corpus, cut by means of suffix order.

A passage counts from ``length`` bytes on.  Every window of that length is
assigned to an anchor inside it: the short string with the lowest hash, which
equal windows share.  Neighbouring windows of an anchor form a stretch, known by
its core, the part that all its windows contain.  Cores seen once need no
further look.  The other stretches are dealt out by core, so that equal windows
meet in one task.  There a suffix array over the different
stretches, sorted to ``length`` bytes, shows for each position whether the
previous or next smaller position in suffix order shares those bytes: then its
longest previous factor is at least ``length``, and it is a later copy.  Where
more stretches share a part than one task should hold, their windows are
compared by hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.llm.shingles import _BASE, _INVERSE, _LETTERS, _powers, mixed
from ontrack.llm.storage import hinted, stored, whole_groups

_ANCHOR = 50
_STRETCH = 76  # windows of an anchor that are handled together
_SLICES, _SLICE_BITS = 64, 21  # cores are counted in 2**27 cells, whatever the corpus
_CROWDED = 5000  # stretches with one core, beyond which different ones are not compared in one task
_PIECE = 1 << 18  # bytes that are worked on at once; arrays over them take some 100 times as much
_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)


def suffix_ranks(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` (8 to 2**20) bytes at ``starts`` in lexicographic order, by doubling."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)]
    rank = np.unique(np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1]
    known = 8
    while 2 * known < length:
        after = np.concatenate((rank[known:], np.zeros(known, rank.dtype)))[: len(rank)]
        rank = np.unique(rank << 32 | after, return_inverse=True)[1]
        known *= 2
    return np.unique(rank[starts] << 32 | rank[starts + length - known], return_inverse=True)[1]


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, or -1; all unsettled entries jump at once."""
    before = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(before >= 0)
    while len(open_):
        open_ = open_[values[before[open_]] > values[open_]]
        before[open_] = before[before[open_]]
        open_ = open_[before[open_] >= 0]
    return before


def later_copies(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For ascending ``starts``: whether the longest previous factor reaches ``length``, and whether it is the source of one.

    Every string that occurs again is a later copy or the source of one.
    """
    rank = suffix_ranks(text, starts, length)
    order = np.argsort(rank, kind="stable")[::-1]  # the order of equal strings does not matter
    ranks, n = rank[order], len(order)
    later, source = np.zeros(n, bool), np.zeros(n, bool)
    for neighbour in (previous_smaller(order), n - 1 - previous_smaller(order[::-1])[::-1]):
        inside = np.flatnonzero((neighbour >= 0) & (neighbour < n))
        equal = inside[ranks[neighbour[inside]] == ranks[inside]]
        later[order[equal]] = True
        source[order[neighbour[equal]]] = True
    return later, source


def _portions(table: pa.Table, key: str, column: str, most: int) -> Iterator[pa.Table]:
    """``table``, sorted by ``key``, in parts that hold up to ``most`` bytes of ``column``, or else one key."""
    keys = table[key].to_numpy()
    borders = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
    size = np.cumsum(pc.binary_length(table[column]).to_numpy())
    start = 0
    while start < len(keys):
        done = size[start - 1] if start else 0
        fitting = borders[(borders > start) & (size[borders - 1] - done <= most)]
        end = int(fitting[-1]) if len(fitting) else int(borders[borders > start][0])
        yield table.slice(start, end - start)
        start = end


def _pieces(texts: Iterable[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together into pieces of bounded size: bytes, and for each byte its text and offset there.

    Long texts are cut into pieces that overlap, so that each window is whole in one.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), _PIECE - length + 1):
            part = text[start : start + _PIECE]
            if size + len(part) > _PIECE:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((i, start, part))
            size += len(part)
    if size:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for *_, p in parts])
    begin = np.cumsum(sizes) - sizes
    part = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(sizes.sum()) - begin[part] + np.array([s for _, s, _ in parts])[part]
    # A part's number tells texts apart even where a text was cut.
    return np.frombuffer(b"".join(p for *_, p in parts), np.uint8), np.array([i for i, *_ in parts])[part], offset


def _anchored(data: np.ndarray, text: np.ndarray, offset: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Window starts that stay within one text, their anchors, and sums from which any substring's hash follows."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[data] * _UP[: len(data)])))
    n, width = len(data) - length + 1, length - _ANCHOR + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), sums
    spots = mixed((sums[_ANCHOR:] - sums[:-_ANCHOR]) * _DOWN[: len(data) - _ANCHOR + 1])
    keyed = spots & ~np.uint64(_PIECE - 1) | np.arange(len(spots), dtype=np.uint64)
    rows = np.pad(keyed, (0, -len(keyed) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    inside = np.flatnonzero((text[length - 1 :] == text[:n]) & (offset[length - 1 :] - offset[:n] == length - 1))
    return inside, (lowest[inside] & np.uint64(_PIECE - 1)).astype(np.int64), sums


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _DOWN[start])


def _cores(data: np.ndarray, text: np.ndarray, offset: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches: first window, number of windows, and hash of the core; and the sums of ``_anchored``."""
    start, anchor, sums = _anchored(data, text, offset, length)
    block = (anchor - start) // _STRETCH
    at = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    n = np.diff(np.append(at, len(start)))
    begin = anchor[at] - block[at] * _STRETCH
    return start[at], n, _hashes(sums, begin, begin - _STRETCH + 1 + length), sums


def _cells(core: np.ndarray) -> np.ndarray:
    return (core >> np.uint64(64 - _SLICE_BITS - 6)).astype(np.int64)


def _repeated_cores(texts: DataFrame, length: int) -> bytes:
    """Bit for each cell of core hashes: seen at least twice."""
    cells = 1 << _SLICE_BITS

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for data, text, offset in _pieces((t.as_buffer().to_pybytes() for t in batch.column("text")), length):
                seen.append(_cells(_cores(data, text, offset, length)[2]))
            places = np.sort(np.concatenate(seen or [np.zeros(0, np.int64)]))
            cuts = np.searchsorted(places, np.arange(_SLICES + 1) * cells)
            parts = [(places[a:b] % cells).astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts)], ["slice", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, seen in zip(batch.column("slice").to_pylist(), batch.column("seen"), strict=True):
                own = counts.setdefault(i, np.zeros(cells, np.uint32))
                np.add.at(own, np.frombuffer(seen.as_buffer(), np.int32), 1)
        for i, own in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([np.packbits(own > 1).tobytes()])], ["slice", "again"])

    rows = texts.select("text").mapInArrow(see, "slice int, seen binary").repartition(_SLICES, "slice")
    found = {r["slice"]: r["again"] for r in rows.mapInArrow(add, "slice int, again binary").collect()}
    return b"".join(found.get(i, bytes(cells // 8)) for i in range(_SLICES))


def _stretches(texts: DataFrame, length: int, repeated: bytes) -> DataFrame:
    """Stretches whose core is ``repeated``, with their text."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            keys = batch.column("key").to_numpy()
            firsts = batch.column("first")
            for data, text, offset in _pieces((t.as_buffer().to_pybytes() for t in batch.column("text")), length):
                begin, n, core, sums = _cores(data, text, offset, length)
                cell = _cells(core)
                keep = (again[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                begin, n, core = begin[keep], n[keep], core[keep]
                if not len(begin):
                    continue
                end = begin + n - 1 + length
                raw = data.tobytes()
                passages = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(core.view(np.int64)), pa.array(_hashes(sums, begin, end).view(np.int64)), firsts.take(pa.array(text[begin])),
                    pa.array(keys[text[begin]]), pa.array(offset[begin]), pa.array(n), pa.array(passages, pa.binary()),
                ], ["core", "mark", "first", "key", "start", "n", "passage"])

    return texts.mapInArrow(cut, "core long, mark long, first long, key long, start long, n long, passage binary")


def _windows(n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of passages put end to end, ``n`` windows in each: its passage, its number there, and its start."""
    sizes = n + length - 1
    row = np.repeat(np.arange(len(n)), n)
    window = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, window, (np.cumsum(sizes) - sizes)[row] + window


def _shared_windows(different: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Windows that occur in several of the ``different`` stretches, or all of them but the first, as ``_copied`` returns them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(1, _PIECE // (length + _STRETCH))
        for part in (batch.slice(at, most) for batch in batches for at in range(0, len(batch), most)):
            data = np.frombuffer(b"".join(part.column("passage").to_pylist()), np.uint8)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[data] * _UP[: len(data)])))
            row, window, start = _windows(part.column("n").to_numpy(), length)
            own = [part.column(c).take(pa.array(row)) for c in ("core", "mark", "place", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(window), pa.array(_hashes(sums, start, start + length).view(np.int64))],
                ["core", "mark", "place", "copies", "window", "hash"])

    kind = "core long, mark long, place struct<first:long,key:long,start:long>, copies long, window long, hash long"
    windows = different.mapInArrow(split, kind)
    here = F.struct("place", "window")
    firsts = [F.min(here).alias("earliest")] if keep_first else []
    shared = windows.groupBy("core", "hash").agg(F.count("*").alias("n"), *firsts).where("n > 1").drop("n")
    found = windows.join(hinted(stored(shared, "windows"), 1_000_000), ["core", "hash"])
    found = found.where(here != F.col("earliest") if keep_first else F.col("copies") == 1)
    each = found.groupBy("core", "mark", "place").agg(F.sort_array(F.collect_set("window")).alias("windows"))
    runs = each.select("core", "mark", "place", F.posexplode("windows").alias("i", "window"))
    return runs.groupBy("core", "mark", "place", (F.col("window") - F.col("i")).alias("run")).agg(
        F.min("window").alias("low"), (F.max("window") + 1).alias("high"), F.lit(1 if keep_first else 0).alias("who")).drop("run")


def _copied(stretches: DataFrame, passages: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Windows (low to high, exclusive) of stretches that are copies, and for which occurrences that holds.

    ``stretches`` comes without its text.  Equal stretches are counted first;
    ``passages``, the same rows with their text, is read only where different
    stretches share a core.
    """
    place = F.min(F.struct("first", "key", "start")).alias("place")
    equal = stretches.groupBy("core", "mark").agg(place, F.count("*").alias("copies"), F.first("n").alias("high"))
    equal = equal.where("copies > 1").select(
        "core", "mark", "place", F.lit(0).cast("long").alias("low"), "high", F.lit(2 if keep_first else 0).alias("who")
    )
    cores = stretches.groupBy("core").agg(F.min("mark").alias("a"), F.max("mark").alias("b"), F.count("*").alias("all"))
    mixed_cores = cores.where("a <> b").select("core", (F.col("all") > _CROWDED).alias("crowded"))
    some = passages.join(hinted(stored(mixed_cores, "cores"), 2_000_000), "core")
    different = stored(some.groupBy("core", "mark", "crowded").agg(
        place, F.count("*").alias("copies"), F.first("n").alias("n"), F.first("passage").alias("passage")), "different")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chain.from_iterable(_portions(t, "core", "passage", _PIECE) for t in whole_groups(batches, "core")):
            n, copies = (table[c].to_numpy() for c in ("n", "copies"))
            passages = table["passage"].to_pylist()
            row, window, start = _windows(n, length)
            later, source = later_copies(np.frombuffer(b"".join(passages), np.uint8), start, length)
            found = np.flatnonzero(later if keep_first else (later | source) & (copies[row] == 1))
            edge = (np.diff(found, prepend=-2) != 1) | (np.diff(row[found], prepend=-1) != 0)
            first, last = found[edge], found[np.append(edge[1:], True)] if len(found) else found
            rows = table.select(["core", "mark", "place"]).take(pa.array(row[first])).combine_chunks()
            columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in rows.columns]
            who = np.full(len(first), 1 if keep_first else 0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(window[first]), pa.array(window[last] + 1), pa.array(who)],
                ["core", "mark", "place", "low", "high", "who"],
            )

    ordered = different.where("NOT crowded").repartition("core").sortWithinPartitions("core", "place")
    kind = "core long, mark long, place struct<first:long,key:long,start:long>, low long, high long, who int"
    return equal.union(ordered.mapInArrow(compare, kind)).union(
        _shared_windows(different.where("crowded"), length, keep_first))


def cut_repeats(docs: DataFrame, *, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Per row: doc_id, n_bytes, ``removed`` (start, end in bytes) and ``kept``, the remaining UTF-8 bytes.

    Removes each byte inside a string of ``length`` (100 or more) bytes that
    also starts elsewhere in the corpus, the same text included.  With
    ``keep_first`` the first copy, by doc_id and position, stays.  Matches are
    judged on the input and never span documents.  Null texts count as empty,
    and shorter texts lose nothing.  Repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("key"), text.cast("binary").alias("text"))
    long_ = whole.where(F.octet_length("text") >= length)
    texts = stored(long_.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "texts")
    single = long_.join(hinted(texts, 2_000_000), "key").where(F.col("doc_id").eqNullSafe(F.col("first")))
    single = single.select("key", F.coalesce("first", F.lit(-1)).alias("first"), "text")
    passages = _stretches(single, length, _repeated_cores(single, length))
    stretches = stored(passages.drop("passage"), "stretches")
    copied = stored(_copied(stretches, passages, length, keep_first), "copied")
    here = F.struct("first", "key", "start") == F.col("place")
    spans = stretches.join(hinted(copied), ["core", "mark"])
    spans = spans.where((F.col("who") == 0) | ((F.col("who") == 1) == here)).groupBy("key").agg(
        F.collect_set(F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length - 1).alias("end"))).alias("spans")
    )
    cuts = stored(texts.join(spans, "key", "left").where("copies > 1 OR spans IS NOT NULL"), "cuts")
    again = (F.col("copies") > 1) & (F.lit(not keep_first) | ~F.col("doc_id").eqNullSafe(F.col("first")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            removed, kept = [], []
            for text, again, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "again", "spans")), strict=True):
                merged: list[list[int]] = [[0, len(text)]] if again else []
                for start, end in sorted((s["start"], s["end"]) for s in ([] if again else spans or [])):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                borders = [0, *(x for m in merged for x in m), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    rows = whole.join(hinted(cuts, 1_000_000, "1 + coalesce(size(spans), 0)"), "key", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text",
        (F.coalesce(again, F.lit(False)) & (F.octet_length("text") >= length)).alias("again"), "spans",
    )
    return rows.mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
