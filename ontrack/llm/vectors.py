"""Near-duplicate vectors by product quantisation.

Unit vectors lie in inverted lists, each around a coarse centre, and keep a
code of their residual: one entry of a small codebook for every subspace.  A
vector looks up its distance to codes in per-list tables, and only pairs whose
coded distance leaves the threshold possible have their cosine computed.

Probes suffice by geometry.  Vectors within distance r on two sides of the
border between two lists cannot both be further than r / 2 from it, so each
vector probes the lists whose border is that near.  A coded distance is off by
at most the entry's coding error, which is stored, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.llm.components import connected_components
from ontrack.llm.storage import hinted, runs, stored

_PARTS = 8
_ENTRIES, _QUERIES = 1500, 3000  # of one block


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced starting points; the order of ``points`` is random enough."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        for d in range(points.shape[1]):
            sums = np.bincount(own, points[:, d], len(centres))
            centres[:, d] = np.where(counts, sums / np.maximum(counts, 1), centres[:, d])
    return centres


class Quantiser:
    """Coarse centres and one residual codebook for each subspace, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = np.unique(_centres(sample, lists), axis=0)
        residuals = sample - self.centres[_nearest(sample, self.centres)]
        self.spans = np.array_split(np.arange(sample.shape[1]), min(_PARTS, sample.shape[1]))
        self.books = [_centres(residuals[:, s], 128) for s in self.spans]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        own = _nearest(vectors, self.centres)
        residuals = vectors - self.centres[own]
        codes = np.stack([_nearest(residuals[:, s], b) for s, b in zip(self.spans, self.books, strict=True)], 1)
        coded = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        return own, codes.astype(np.uint8), np.sqrt(((residuals - coded) ** 2).sum(1))

    def to_border(self, vectors: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Distance of each vector of list ``own`` to its border with list ``others``."""
        a, b = self.centres[own], self.centres[others]
        gap = ((vectors - b) ** 2).sum(-1) - ((vectors - a) ** 2).sum(-1)
        return gap / np.maximum(2 * np.sqrt(((a - b) ** 2).sum(-1)), 1e-12)

    def probes(self, vector: np.ndarray, own: int, reach: float) -> np.ndarray:
        lists = np.arange(len(self.centres))
        return lists[(self.to_border(vector[None], np.full(len(lists), own), lists) <= reach) | (lists == own)]

    def distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Coded distances of ``queries`` to the entries of a list, summed from one table for each subspace."""
        residuals = queries - self.centres[centre]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for i, (s, book) in enumerate(zip(self.spans, self.books, strict=True)):
            part = residuals[:, s]
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            total += table.astype(np.float32)[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _units(embeddings: DataFrame) -> DataFrame:
    """Unit vectors as bytes; null, zero and non-finite ones are left out."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for name, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                vector = np.array(values.as_py(), np.float64)  # null components become NaN
                largest = np.abs(vector).max(initial=0)
                if name is not None and 0 < largest < np.inf:
                    vector /= largest
                    ids.append(name)
                    units.append((vector / np.sqrt((vector**2).sum())).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])

    known = embeddings.where("embedding IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    return known.mapInArrow(scale, "vec_id long, unit binary").distinct()


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The lowest index that each of ``n`` indices reaches over the pairs (i, j)."""
    labels = np.arange(n)
    while True:
        lower = labels.copy()
        np.minimum.at(lower, i, labels[j])
        np.minimum.at(lower, j, labels[i])
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def near_vectors(embeddings: DataFrame, *, cosine: float = 0.95, sample: int = 20_000, per_list: int = 200) -> DataFrame:
    """Per row: vec_id, n_links, component_id (smallest vec_id reached) and kept (it is its component's first).

    Vectors link at a cosine of at least ``cosine`` (above 0), computed in
    double precision.  Null, zero and non-finite vectors link with nothing,
    rows that repeat an id and vector count once, and all vectors must have
    one length.  Codebooks are fitted on at most ``sample`` vectors, chosen by
    hash; every vector is indexed and looked up.
    """
    units = stored(_units(embeddings), "units")
    n = units.count()
    rows = units.orderBy(F.xxhash64("unit"), "vec_id").limit(sample).collect()
    if not rows:
        return embeddings.select(
            F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"),
        )
    fitted = Quantiser(np.stack([np.frombuffer(r["unit"]) for r in rows]), max(1, min(n // per_list, len(rows) // 40)))
    shared = embeddings.sparkSession.sparkContext.broadcast(fitted)
    radius = float(np.sqrt(2 - 2 * cosine)) + 1e-6

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for batch in batches:
            vectors = np.stack([np.frombuffer(u.as_buffer()) for u in batch.column("unit")]) if len(batch) else np.zeros((0, 1))
            if not len(vectors):
                continue
            own, codes, errors = quantiser.encode(vectors)
            probes = [quantiser.probes(v, o, radius / 2) for v, o in zip(vectors, own, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("unit"), pa.array(own, pa.int32()), pa.array([c.tobytes() for c in codes]),
                pa.array(errors), pa.array(probes, pa.list_(pa.int32())),
            ], ["vec_id", "unit", "own", "codes", "error", "probes"])

    indexed = stored(units.mapInArrow(
        index, "vec_id long, unit binary, own int, codes binary, error double, probes array<int>"
    ), "lists")
    queries = indexed.select("vec_id", "unit", "own", F.explode("probes").alias("list"))
    sizes = indexed.groupBy(F.col("own").alias("list")).agg(F.ceil(F.count("*") / _ENTRIES).cast("int").alias("entry_parts"))
    asked = queries.groupBy("list").agg(F.ceil(F.count("*") / _QUERIES).cast("int").alias("query_parts"))
    parts = hinted(stored(sizes.join(asked, "list"), "parts"))

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "unit"), F.col(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    entries = indexed.withColumn("list", F.col("own")).join(parts, "list").select(
        "list", part("entry_parts").alias("e"), every("query_parts").alias("q"), F.lit(True).alias("entry"),
        "vec_id", "unit", "own", "codes", "error",
    )
    lookups = queries.join(parts, "list").select(
        "list", every("entry_parts").alias("e"), part("query_parts").alias("q"), F.lit(False).alias("entry"),
        "vec_id", "unit", "own", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("double").alias("error"),
    )
    blocks = entries.union(lookups).withColumn("key", F.xxhash64("list", "e", "q"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for block in runs(batches, "key"):
            is_entry = block["entry"].to_numpy()
            ids, own, centre = block["vec_id"].to_numpy(), block["own"].to_numpy(), block["list"][0].as_py()
            vectors = np.frombuffer(b"".join(block["unit"].to_pylist())).reshape(len(ids), -1)
            e, q = np.flatnonzero(is_entry), np.flatnonzero(~is_entry)
            if not len(e) or not len(q):
                continue
            codes = np.frombuffer(b"".join(block["codes"].filter(pa.array(is_entry)).to_pylist()), np.uint8).reshape(len(e), -1)
            errors = block["error"].to_numpy()[e].astype(np.float32)
            i, j = np.nonzero(quantiser.distances(vectors[q], centre, codes) <= errors + np.float32(radius + 1e-4))
            i, j = q[i], e[j]
            near = np.concatenate([
                np.einsum("ij,ij->i", vectors[i[s : s + 100_000]], vectors[j[s : s + 100_000]]) >= cosine
                for s in range(0, len(i), 100_000)
            ] or [np.zeros(0, bool)])
            i, j = i[near], j[near]
            # Of two lists that probe each other, the lower one's entries leave the pair to the higher one's.
            twice = own[i] > centre
            twice[twice] = quantiser.to_border(vectors[j[twice]], own[j[twice]], own[i[twice]]) <= radius / 2
            fresh = (ids[i] != ids[j]) & ~twice
            i, j = i[fresh], j[fresh]
            counts = np.bincount(i, minlength=len(ids)) + np.bincount(j[own[i] != centre], minlength=len(ids))
            roots, some = _roots(len(ids), i, j), counts > 0
            some[i] = some[j] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(ids[roots[some]]), pa.array(counts[some])], ["a", "b", "n"]
            )

    found = stored(blocks.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long, n long"), "near")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    reached = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return embeddings.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(reached, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
