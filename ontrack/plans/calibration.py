"""Calibrated scores: true probabilities of late delivery for a model's scores.

Class weights push scores up, so a score of 0.60 need not mean that 60% of
such lines are late.  Isotonic regression gives each score the late share of
the run of scores around it that keeps probabilities from ever falling.  It is
worked out from counts per score, of which there are at most a hundred or so
for each model, with one division per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.plans.evaluation import MODEL, hundredths, scored_rows
from ontrack.sources import versioned
from ontrack.sources.tables import written


def calibrate(scores: DataFrame) -> DataFrame:
    """Per model and score: its rows, the late ones among them, and the calibrated probability.

    The value of a score is the highest, over all runs of scores that start at
    or below it, of the lowest late share among such runs that reach it.
    """
    counts = written(scored_rows(scores).groupBy(MODEL, "score_h").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_late") == 1).alias("late_rows")), "score_counts")
    upward = Window.partitionBy(MODEL).orderBy("score_h")
    sums = counts.withColumns({"rows_to": F.sum("rows").over(upward), "late_to": F.sum("late_rows").over(upward)})
    starts = sums.select(
        MODEL, F.col("score_h").alias("start"),
        (F.col("rows_to") - F.col("rows")).alias("rows_before"), (F.col("late_to") - F.col("late_rows")).alias("late_before"))
    runs = sums.join(starts, MODEL).where("start <= score_h").withColumn(
        "share", (F.col("late_to") - F.col("late_before")) / (F.col("rows_to") - F.col("rows_before")))
    reaching = Window.partitionBy(MODEL, "start").orderBy(F.desc("score_h"))
    lowest = runs.withColumn("lowest", F.min("share").over(reaching))
    return lowest.groupBy(MODEL, "score_h", "rows", "late_rows").agg(F.max("lowest").alias("probability")).select(
        MODEL, (F.col("score_h") / 100).cast("decimal(3,2)").alias("score"), "rows", "late_rows", "probability")


def save(spark: SparkSession, calibration: DataFrame, root: str) -> DataFrame:
    """Publish a calibration under ``root`` for later scoring, and read it back."""
    version, folder = versioned.new_version(root)
    calibration.coalesce(1).write.parquet(folder)
    versioned.publish(spark, root, version)
    return load(spark, root)


def load(spark: SparkSession, root: str) -> DataFrame:
    folder = versioned.latest(root, spark)
    if folder is None:
        raise FileNotFoundError(f"no calibration has been published under {root}")
    return spark.read.parquet(folder)


def calibrated(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """``scored`` rows (model_name, score, ...) with their calibrated ``probability``.

    A score that the calibration has not seen takes the value of the next lower
    one, or of the lowest; a model that it does not know, or no score, gives NULL.
    """
    upward = Window.partitionBy(MODEL).orderBy("score")
    first = F.when(F.lag("score").over(upward).isNull(), F.lit(0)).otherwise(hundredths())
    last = F.coalesce(hundredths(F.lead("score").over(upward)) - 1, F.lit(100))
    steps = calibration.select(MODEL, "probability", first.alias("first"), last.alias("last")).select(
        MODEL, "probability", F.explode(F.sequence("first", F.greatest("first", "last"))).alias("_score_h"))
    return scored.withColumn("_score_h", hundredths()).join(steps, [MODEL, "_score_h"], "left").drop("_score_h")
