"""Connected components of links, without any task or the driver holding a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.llm.storage import stored


def star_labels(links: np.ndarray) -> np.ndarray:
    """For a small symmetric link matrix, the lowest index that each index reaches."""
    labels = np.arange(len(links))
    while True:
        lower = np.minimum(labels, np.where(links, labels, len(labels)).min(1, initial=len(labels)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _is_stars(edges: DataFrame) -> bool:
    """Whether every ``high`` has one ``low`` that is nobody's ``high``."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("low").alias("node"), F.lit(0).alias("above")),
        F.struct(F.col("high").alias("node"), F.lit(1).alias("above")),
    )).alias("end")).select("end.*")
    sides = ends.groupBy("node").agg(F.sum("above").alias("highs"), F.min("above").alias("least"))
    return sides.where((F.col("highs") > 1) | ((F.col("highs") == 1) & (F.col("least") == 0))).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns a and b, long).

    Alternates two steps until all components are stars: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours too.
    Each round is written out, so memory and plans stay small, and the number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges = stored(edges.distinct(), "links")
    while not _is_stars(edges):
        both = edges.select(F.explode(F.array(
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        )).alias("e")).select("e.*")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where("other > node").select(
            F.least("least", "node").alias("low"), F.col("other").alias("high")
        ).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(
            F.col("least").alias("low"), F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high")
        )
        edges = stored(small.union(lowest.select("least", "high")).distinct(), "links")
    return edges.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("component")),
        F.struct(F.col("low").alias("node"), F.col("low").alias("component")),
    )).alias("n")).select("n.*").distinct()
