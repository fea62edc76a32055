"""Which order attributes go with late delivery, and how far requests have drifted from training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.functions.numeric import pct
from ontrack.operators.ranking import sums_below
from ontrack.plans.features import UNKNOWN
from ontrack.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ontrack.sources.tables import written

ATTRIBUTES = [*CATEGORICAL_FEATURES, "order_month", "order_day_of_week"]


def late_driver_report(training: DataFrame, attributes: Sequence[str] = ATTRIBUTES, support: int = 50) -> DataFrame:
    """Per attribute, the share of the variance of late delivery that lies between its values.

    The extremes of the late share are taken over values with at least
    ``support`` rows.  NULL is a value like any other.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]))
    groups = training.select("is_late", pairs.alias("p")).groupBy("p.attribute", "p.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late"))
    share = F.when(F.col("n") >= support, pct(F.col("late"), F.col("n")))
    sums = groups.withColumn("share", share).groupBy("attribute").agg(
        F.count(F.lit(1)).alias("groups"), F.min("share").alias("lowest_late_pct"),
        F.max("share").alias("highest_late_pct"), F.sum("n").alias("n"), F.sum("late").alias("late"),
        F.sum(F.col("late").cast("double") * F.col("late") / F.col("n")).alias("squares"),
    )
    mean = F.col("late").cast("double") / F.col("n")
    spread = F.col("late") * (1 - mean)
    explained = F.greatest(F.lit(0.0), (F.col("squares") - F.col("late") * mean) / spread * 100)
    return sums.select(
        "attribute", "groups", "lowest_late_pct", "highest_late_pct",
        F.when((F.col("late") > 0) & (F.col("late") < F.col("n")), F.round(explained, 4)).alias("explained_pct"),
    )


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """How often each feature has each value; text and numbers in columns of their own."""
    text = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("text"),
                     F.lit(None).cast("double").alias("number")) for c in CATEGORICAL_FEATURES]
    numbers = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"),
                        F.col(c).cast("double").alias("number")) for c in NUMERIC_FEATURES]
    values = rows.select(F.explode(F.array(*text, *numbers)).alias("v")).select("v.*")
    counts = values.groupBy("feature", "text", "number").count()
    other = "requests" if side == "training" else "training"
    return counts.select("feature", "text", "number", F.col("count").alias(side), F.lit(0).cast("long").alias(other))


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Distance, from 0 to 1, between each feature's values in training and in scoring requests.

    Text features: half the summed differences of the values' shares.
    Numeric features: the largest difference of the shares up to any value.
    ``requests`` take the training columns' types first.
    """
    typed = requests.select(*[F.col(c).try_cast(training.schema[c].dataType).alias(c)
                              for c in [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]])
    both = _value_counts(training, "training").unionByName(_value_counts(typed, "requests"))
    counts = written(both.groupBy("feature", "text", "number").agg(
        F.sum("training").alias("training"), F.sum("requests").alias("requests")), "feature_values")
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature").agg(*[
        F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"{c}_values".replace("requests", "request"))
        for c in ("training", "requests")])

    # A side without any values has no shares, and the feature no drift.
    gap = F.abs(F.try_divide("training", "training_values") - F.try_divide("requests", "request_values"))

    texts = counts.where("text IS NOT NULL").join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.sum(gap) / 2).alias("drift"))
    below = sums_below(counts.where("number IS NOT NULL"), ["feature"], "number",
                       {"training": "training_below", "requests": "requests_below"})
    upto = below.withColumns({c: F.col(c) + F.col(f"{c}_below") for c in ("training", "requests")})
    numbers = upto.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(gap).alias("drift"))
    return totals.join(texts.unionByName(numbers), "feature", "left").select(
        "feature", "training_values", "request_values", F.round("drift", 4).alias("drift"))
