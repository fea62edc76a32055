"""Documents whose shingle sets overlap almost wholly, joined through token-combination prefixes.

Tokens (shingles) get one order for all documents: rare classes first, then by
hash.  Two sets with a Jaccard similarity of at least the threshold miss at
most ``m`` of each other's tokens, so in the first ``m + k`` tokens of the one
that ends first they share ``k``.  Rare tokens are indexed one by one.  Common
ones, which only documents without enough rare tokens reach, are indexed as
pairs within fixed token classes; each class that is used lengthens the prefix
by one.  Candidates are grouped, and inside each group all pairs are verified
exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontrack.llm.components import connected_components, star_labels
from ontrack.llm.shingles import mixed, shingle_sets
from ontrack.llm.storage import hinted, runs, stored, whole_groups

_FEW = 16  # tokens of at most so many documents are equally rare
_SLICES, _ROOM, _CELL_BITS = 16, 16, (16, 26)  # cells for each common token, and the table's least and greatest size
_COUNTED, _HELD = 1 << 30, 1 << 21  # tokens are counted in so many cells; a task holds so many before it passes them on
_CLASSES = 16
_COMBINED = 64  # sets of at least so many tokens index common tokens in pairs
_SHARED = 3
_POPULAR = 64
_BLOCK = 800


def _must_index(size: int, percent: int) -> tuple[int, int]:
    """How many of its first tokens a set of ``size`` is indexed by, and how many of them a similar set shares."""
    least = -(-percent * size // 100)
    shared = min(_SHARED, least)
    return size - least + shared, shared


def _cells(tokens: np.ndarray, cells: int) -> np.ndarray:
    return (tokens & np.uint64(cells - 1)).astype(np.int64)


def _packed(tokens: list[np.ndarray]) -> pa.RecordBatch:
    """Cells of tokens: for each value of a cell's upper bits (``slice``) the lower 16 bits of all of them."""
    cells = np.sort(_cells(np.concatenate(tokens), _COUNTED).astype(np.uint32))
    slices, first = np.unique(cells >> np.uint32(16), return_index=True)
    ends = (2 * np.append(first, len(cells))).astype(np.int32)
    low = pa.Array.from_buffers(pa.binary(), len(slices), [None, pa.py_buffer(ends), pa.py_buffer(cells.astype(np.uint16))])
    return pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int64)), low], ["slice", "low"])


def common_tokens(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Cells (``token``, the low bits of tokens) that more than a few sets lead to, and how often (``n``).

    Each set can only be indexed by its first tokens, so twice as many as it needs are counted.
    Most tokens are rare, so they are neither kept apart nor shuffled whole: two bytes each are.
    """

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                sets = shingle_sets(batch.column("text").slice(start, 500).to_pylist(), words)
                held += [s[: 2 * _must_index(len(s), percent)[0]] for s in sets]
                size += sum(map(len, held[-len(sets) :]))
                if size >= _HELD:
                    yield _packed(held)
                    held, size = [], 0
        if size:
            yield _packed(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "slice"):
            low = group["low"].to_pylist()
            upper = np.repeat(group["slice"].to_numpy() << 16, [len(x) // 2 for x in low])
            cells, n = np.unique(upper + np.frombuffer(b"".join(low), np.uint16), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells[n > _FEW]), pa.array(n[n > _FEW])], ["token", "n"])

    packed = texts.mapInArrow(leading, "slice long, low binary")
    return packed.repartition("slice").sortWithinPartitions("slice").mapInArrow(count, "token long, n long")


def token_classes(docs: DataFrame, words: int, percent: int) -> bytes:
    """A table of rarity classes, looked up by the low bits of a token: 0 for rare tokens, then powers of two.

    Common tokens get a cell each, as far as the largest table allows; those that
    share a cell get the highest class among them, which costs time only.
    """
    common = stored(common_tokens(docs.select("text"), words, percent), "common_tokens")
    cells = 1 << min(max((_ROOM * common.count()).bit_length(), _CELL_BITS[0]), _CELL_BITS[1])
    part = cells // _SLICES

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[int, np.ndarray] = {}
        for batch in batches:
            at = _cells(batch.column("token").to_numpy().view(np.uint64), cells)
            own = np.ceil(np.log2(batch.column("n").to_numpy() / _FEW)).astype(np.uint8)
            for i in np.unique(at // part).tolist():
                some = at // part == i
                np.maximum.at(classes.setdefault(i, np.zeros(part, np.uint8)), at[some] % part, own[some])
        for i, found in classes.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([found.tobytes()], pa.binary())], ["slice", "classes"])

    dealt = common.repartition(_SLICES, F.expr(f"(token & {cells - 1}) DIV {part}"))
    found = {r["slice"]: r["classes"] for r in dealt.mapInArrow(classify, "slice long, classes binary").collect()}
    return b"".join(found.get(i, bytes(part)) for i in range(_SLICES))


def signatures(tokens: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, bool, int]:
    """What a set is indexed by; whether all of it is single tokens of rare classes; how many it must share."""
    size, common = len(tokens), math.log2(_POPULAR / _FEW) + 1
    need, shared = _must_index(size, percent)
    rank = classes[_cells(tokens, len(classes))]
    order = np.argsort(rank, kind="stable")
    if rank[order[need - 1]] < common:
        return tokens[order[:need]], True, shared
    ordered, rare = tokens[order], int((rank < common).sum())
    found = []
    if percent * size < 100 * _COMBINED:  # such a set may match one that is too small for pairs
        found.append(ordered[:need])
    if 100 * size >= percent * _COMBINED:
        popular = ordered[rare : need + _CLASSES]
        kind = mixed(popular) % np.uint64(_CLASSES)
        found.append(ordered[:rare])
        for k in range(_CLASSES):
            own = np.sort(popular[kind == k])
            i, j = np.triu_indices(len(own), 1)
            found.append(mixed(own[i] + mixed(own[j])))
    return np.unique(np.concatenate(found)), False, 1


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its set's size, a digest of the set, and what it is indexed by."""
    shared = docs.sparkSession.sparkContext.broadcast(token_classes(docs, words, percent))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.frombuffer(shared.value, np.uint8)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                sets = shingle_sets(batch.column("text").to_pylist(), words)
                marks = [signatures(s, classes, percent) if len(s) else (s, True, 0) for s in sets]
                digests = [int(mixed(s ^ mixed(np.uint64(len(s)) + s)).sum(dtype=np.uint64)) - 2**63 for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                    pa.array([m[1] for m in marks]), pa.array([m[2] for m in marks], pa.int32()),
                    pa.array([m[0].view(np.int64) for m in marks], pa.list_(pa.int64())),
                ], ["doc_id", "size", "digest", "single", "shared", "marks"])

    kind = "doc_id long, size long, digest long, single boolean, shared int, marks array<long>"
    profiles = stored(docs.mapInArrow(profile, kind), "profiles")
    shared.destroy()
    return profiles


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents which may be similar; most are, but none is verified."""
    marks = sets.select("doc_id", "size", "single", "shared", F.explode("marks").alias("mark"))
    same = Window.partitionBy("mark")
    marks = stored(marks.select("*", F.count("*").over(same).alias("n"), F.min("doc_id").over(same).alias("first")).where("n > 1"), "marks")
    popular = marks.where(F.col("n") > _POPULAR).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    few = marks.where(F.col("n") <= _POPULAR).drop("n", "first")
    other = few.select("mark", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "single", "shared")])
    near = (F.col("size") * 100 >= F.col("size_b") * percent) & (F.col("size_b") * 100 >= F.col("size") * percent)
    pairs = few.join(other, "mark").where((F.col("doc_id") < F.col("doc_id_b")) & near)
    # A document indexed by rare tokens alone shares several of them with each similar one.
    needed = F.when(F.col("single") | F.col("single_b"), F.least(
        F.when(F.col("single"), F.col("shared")).otherwise(_SHARED), F.when(F.col("single_b"), F.col("shared_b")).otherwise(_SHARED)
    )).otherwise(1)
    pairs = pairs.groupBy(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).agg(
        F.count("*").alias("n"), F.max(needed).alias("needed")
    )
    return popular.union(pairs.where("n >= needed").select("a", "b"))


def _overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of ``sets`` with ``others``."""
    tokens, at = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    row = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in (*sets, *others)])
    common = np.bincount(at, minlength=len(tokens)) > 1
    column = np.cumsum(common) - 1
    keep = common[at]
    at, row = column[at[keep]], row[keep]
    total = np.zeros((len(sets), len(others)), np.float32)
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    for start in range(0, int(common.sum()), 4096):
        some = slice(*np.searchsorted(at, [start, start + 4096]))
        cells = np.zeros((len(sets) + len(others), 4096), np.float32)
        cells[row[some], at[some] - start] = 1
        total += cells[: len(sets)] @ cells[len(sets) :].T
    return total


def _verified(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar documents of the same group; ``members`` has doc_id, group, size and text.

    Documents meet those of their own and the next band of sizes, and large
    groups are split into blocks of which each pair meets.
    """
    band = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent))).cast("int")
    placed = members.withColumn("band", F.explode(F.array(band, band + 1)))
    sizes = stored(placed.groupBy("group", "band").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meets = placed.join(hinted(sizes), ["group", "band"]).withColumn("blocks", blocks).withColumn("own", own)
    meets = meets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("group", "band", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
        F.when(F.col("own") == F.col("other"), 0).otherwise(F.when(F.col("own") < F.col("other"), 1).otherwise(2)).alias("side"),
        "doc_id", "text",
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "key"):
            ids, side = group["doc_id"].to_numpy(), group["side"].to_numpy()
            order = np.lexsort((ids, side))
            ids, side = ids[order], side[order]
            texts = group["text"].to_pylist()
            sets = shingle_sets([texts[i] for i in order], words)
            left, right = (side < 2, side != 1)
            sizes = np.array([len(s) for s in sets])
            both = _overlaps([s for s, x in zip(sets, left, strict=True) if x], [s for s, x in zip(sets, right, strict=True) if x])
            union = sizes[left][:, None] + sizes[right][None, :] - both
            links = np.zeros((len(ids), len(ids)), bool)
            links[np.ix_(left, right)] = 100 * both.astype(np.int64) >= percent * union
            labels = star_labels(links | links.T)
            moved = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[labels[moved]]), pa.array(ids[moved])], ["a", "b"])

    return meets.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long")


def similar_documents(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id it reaches by links.

    Two documents link when their sets of ``words``-word shingles overlap by
    at least ``percent`` % of their union.  Words are what stands between
    ASCII white space, A-Z read as a-z.  A text with fewer words is one shingle
    as a whole; a null or blank text links with nothing.  Rows that share a
    doc_id count as one document, rows without one are left out of the links,
    and other columns are ignored.
    """
    whole = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = _profiles(whole, words, percent)
    # Equal sets are one from here on, under the smallest id of their documents.
    linked = profiles.where("size > 0 AND doc_id IS NOT NULL")
    firsts = linked.groupBy("digest", "size").agg(F.min("doc_id").alias("first"))
    copies = stored(linked.select("doc_id", "digest", "size").join(firsts, ["digest", "size"]).select("doc_id", "first"), "copies")
    firsts = stored(copies.select(F.col("first").alias("doc_id")).distinct(), "firsts")
    sets = linked.join(hinted(firsts, 2_000_000), "doc_id").select("doc_id", "size", "single", "shared", "marks")
    groups = connected_components(_candidates(sets, percent))
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    groups = stored(groups.join(linked.select("doc_id", "size"), "doc_id").distinct(), "candidates")
    links = _verified(whole.join(hinted(groups), "doc_id"), words, percent)
    same = copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    reached = stored(connected_components(links.union(same)), "components")
    return profiles.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
