"""Document quality from text statistics, by kernel ridge regression on random features.

Random cosines of the scaled statistics approximate a Gaussian kernel.  Each
task sums its part of the normal equations; their size is fixed, so the driver
solves them however many documents are labelled.  Isotonic regression on
documents that the solution has not seen turns its values into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.llm.storage import stored

_FEATURES, _WIDTH, _RIDGE, _BINS = 400, 3.0, 1e-3, 500
_CLASSES = np.zeros(256, np.int64)
for _kind, _characters in enumerate([b" \t\r", b"\n", b"0123456789", b".,;:'\"()-", b"!?", b"|", b"*#$%&<>{}[]/\\=_~^@+`"], 1):
    _CLASSES[list(_characters)] = _kind
_CLASSES[65:91] = 8
_CLASSES[128:] = 9
_WORD = re.compile(r"[^\W\d_]+")


def statistics(text: str) -> list[float]:
    """Shares of character classes, lengths, and how much lines, words and their endings repeat."""
    data = np.frombuffer(text.encode(), np.uint8)
    n = max(1, len(data))
    shares = np.bincount(_CLASSES[data], minlength=10) / n
    words = text.split()
    lines = [x for x in text.split("\n") if x]
    different = len(set(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    count = max(1, len(words))
    return [
        *np.sqrt(shares).tolist(), np.log1p(len(data)), np.log1p(len(lines)), np.log1p(n / count),
        len(set(lines)) / max(1, len(lines)), np.log1p(different) - np.log1p(count), np.log1p(pairs) - np.log1p(count),
        np.log1p(max(map(len, words), default=0)), sum(w[-1] in ".!?" for w in words) / count,
    ]


@dataclass
class Classifier:
    """Scales, random directions, weights and the calibration curve of a fitted scorer."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.deviation, -8, 8)
        return np.hstack([np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / _FEATURES), np.ones((len(values), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        raw = self.raw(values)
        level = np.interp(raw, *self.curve)
        return np.clip(0.999 * level + 0.001 / (1 + np.exp(-4 * raw)), 0, 1)  # keeps the order within flat steps


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve closest to ``y`` by merging neighbours that fall."""
    steps: list[list[float]] = []
    for a, b, w in sorted(zip(x.tolist(), y.tolist(), weight.tolist(), strict=True)):
        steps.append([a, b, w])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            a2, b2, w2 = steps.pop()
            a1, b1, w1 = steps.pop()
            steps.append([(a1 * w1 + a2 * w2) / (w1 + w2), (b1 * w1 + b2 * w2) / (w1 + w2), w1 + w2])
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(len(batch), -1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats`` of every row; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


def _solved(known: DataFrame, model: Classifier) -> np.ndarray:
    """Ridge weights from normal equations that tasks sum first and then rows of the matrix are summed by."""
    size = _FEATURES + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                x = model.features(_matrix(batch))
                total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in total])], ["i", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("i").to_pylist(), batch.column("part").to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["i", "part"])

    parts = known.select("stats", "label").mapInArrow(gather, "i int, part binary")
    rows = parts.repartition("i").mapInArrow(add, "i int, part binary").collect()
    total = np.stack([np.frombuffer(r["part"]) for r in sorted(rows)])
    return np.linalg.solve(total[:, :-1] + _RIDGE * max(1.0, total[-1, -2]) / size * np.eye(size), total[:, -1])


def fit(known: DataFrame, *, seed: int = 11) -> Classifier:
    """Fit on ``known``: doc_id, stats and label (0 or 1).  Without any row, every score is 0.5."""
    n = len(statistics(""))
    columns = [f(F.get("stats", F.lit(i))) for i in range(n) for f in (F.avg, F.stddev_pop)]
    moments = np.array([v or 0.0 for v in known.agg(*columns).first()])
    draw = np.random.default_rng(seed)
    directions, shifts = draw.normal(size=(n, _FEATURES)) / _WIDTH, draw.uniform(0, 2 * np.pi, _FEATURES)
    model = Classifier(moments[::2], np.maximum(moments[1::2], 1e-6), directions, shifts)
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4))
    unseen = known.where(part == 0)
    if unseen.isEmpty() or known.where(part != 0).isEmpty():
        model.weights, model.curve = np.zeros(_FEATURES + 1), (np.zeros(1), np.full(1, 0.5))
        return model
    model.weights = _solved(known.where(part != 0), model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label")], ["raw", "label"])

    raw = unseen.select("stats", "label").mapInArrow(place, "raw double, label double")
    bins = raw.groupBy(F.floor(F.greatest(F.least("raw", F.lit(2.0)), F.lit(-1.0)) * (_BINS / 3)).alias("bin"))
    rows = bins.agg(F.avg("raw"), F.avg("label"), F.count("*")).collect()
    model.curve = isotonic(*np.array([r[1:] for r in rows], float).T)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, *, least: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher for good text) and predicted (1 from ``least`` on) of every row of ``docs``.

    ``labels`` has doc_id and quality; null ones are left out, and an id with
    several has their highest.  Only the text decides a score.
    """
    stats = stored(text_statistics(docs), "stats")
    marks = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = stats.join(marks.agg(F.max("quality").cast("double").alias("label")), "doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(fit(stored(known, "labelled")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_matrix(batch)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= least).cast("int"))
