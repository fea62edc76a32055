"""Ranking metrics computed from grouped counts.

Scores are first reduced to (group, score) counts of positives and
negatives; all later steps work on that small aggregate.  Running sums use
ranges of the score (``dense_sequence`` style) so that no step needs every
distinct score of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontrack.operators.sequence import in_ranges
from ontrack.sources.tables import written


def score_counts(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per (groups, score), NULL scores left out."""
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(*groups, score)
        .agg(
            F.count_if(F.col(label) == 1).cast("long").alias("pos"),
            F.count_if(F.col(label) != 1).cast("long").alias("neg"),
        )
    )


def sums_below(counts: DataFrame, groups: Sequence[str], by: str, sums: dict[str, str],
               ranges: int | None = None) -> DataFrame:
    """Add, for each column of ``sums``, its sum over rows with a strictly lower ``by`` in the same group.

    ``counts`` holds each value of ``by`` once per group.  The values are cut
    into ranges by approximate percentiles; each range is totalled, totals are
    accumulated per group over the (few) ranges, and rows are summed inside
    their range.  Only range totals travel together.  The counts are written out
    first, so these passes do not repeat the work behind them.
    """
    spark = counts.sparkSession
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = written(counts.withColumn("_s", F.col(by).cast("double")), "ranked")
    bounds: list[float] = []
    if n > 1:
        row = keyed.select(F.percentile_approx("_s", [i / n for i in range(1, n)], 10_000)).first()
        bounds = sorted({b for b in (row[0] or []) if b is not None})
    b = in_ranges(keyed, bounds, "_s", "_r")
    totals = b.groupBy(*groups, "_r").agg(*[F.sum(c).alias(f"_range_{c}") for c in sums])
    prior = Window.partitionBy(*groups).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_r", *[
        F.coalesce(F.sum(f"_range_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in sums])
    inside = Window.partitionBy(*groups, "_r").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return b.join(offsets, [*groups, "_r"]).withColumns({
        out: (F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).cast("long") for c, out in sums.items()
    }).drop("_s", "_r", *[f"_off_{c}" for c in sums])


def roc_auc(df: DataFrame, groups: Sequence[str], label: str = "is_late", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group (a tie between a positive and a negative counts one half).

    Output: groups, ``rows``, ``positives`` and ``roc_auc`` (NULL when a class
    is absent).  The sum is kept in integers and divided once, so the value is
    exact up to the final rounding to a double.
    """
    counts = sums_below(score_counts(df, groups, label, score), groups, score, {"neg": "neg_below"})
    agg = counts.groupBy(*groups).agg(
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(F.col("pos").cast("decimal(38,0)") * (F.col("neg_below") * 2 + F.col("neg"))).alias("_twice"),
    )
    return agg.select(
        *groups,
        (F.col("_p") + F.col("_n")).cast("long").alias("rows"),
        F.col("_p").cast("long").alias("positives"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_twice").cast("double") / (F.col("_p").cast("double") * F.col("_n") * 2)).alias("roc_auc"),
    )
