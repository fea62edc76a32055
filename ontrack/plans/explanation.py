"""Scores in use: what drives a request's risk, and how it would fare under each shipping mode."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.plans import modeling
from ontrack.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

MODE, PROMISE = "shipping_mode_name", "days_for_shipping_scheduled"


def log_odds_parts(model: PipelineModel) -> dict[str, Column]:
    """What each feature's value adds to the log-odds of a logistic model, over rows with scaled and indexed features."""
    indexer, classifier = model.stages[1], model.stages[-1]
    weights = [float(w) for w in classifier.coefficients]
    parts = {c: F.lit(w) * F.col(f"{c}__z") for c, w in zip(NUMERIC_FEATURES, weights, strict=False)}
    start = len(NUMERIC_FEATURES)
    for c, values in zip(CATEGORICAL_FEATURES, indexer.labelsArray, strict=True):
        known = weights[start : start + len(values)]
        parts[c] = F.element_at(F.array(*[F.lit(w) for w in [*known, 0.0]]), F.col(f"{c}__idx").cast("int") + 1)
        start += len(values)
    return parts


def explain_scores(model: PipelineModel, train: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and feature: how far its value moves the log-odds of late delivery from the average train row.

    ``model`` is a fitted logistic pipeline and ``train`` the rows it was fitted
    on.  The contributions of a request and ``base``, the mean log-odds of the
    train rows, add up to the request's own log-odds.  Features are ranked by
    the size of their contribution, equal ones by name.
    """
    prepare, parts = PipelineModel(stages=model.stages[:2]), log_odds_parts(model)
    means = prepare.transform(train).agg(*[F.avg(p).alias(c) for c, p in parts.items()]).first().asDict()
    base = math.fsum([model.stages[-1].intercept, *means.values()])
    moved = prepare.transform(requests).select("request_id", *[(p - F.lit(means[c])).alias(c) for c, p in parts.items()])
    log_odds = sum((F.col(c) for c in parts), F.lit(base))
    ranked = F.sort_array(F.array(*[
        F.struct((-F.abs(c)).alias("order"), F.lit(c).alias("feature"), F.col(c).alias("contribution")) for c in parts]))
    return moved.select(
        "request_id", (1 / (1 + F.exp(-log_odds))).alias("probability"), F.posexplode(ranked).alias("place", "part"),
    ).select("request_id", "part.feature", "probability", F.lit(base).alias("base"), "part.contribution",
             (F.col("place") + 1).alias("rank"))


def compare_modes(model: PipelineModel, requests: DataFrame, promises: dict[str, int | None]) -> DataFrame:
    """Every request's probability of late delivery under each mode of ``promises`` (promised days by mode name).

    The safest mode of a request has the lowest probability; ties go to the
    shorter promise, then to the name.
    """
    modes = F.array(*[F.struct(F.lit(m), F.lit(days)) for m, days in promises.items()]).cast("array<struct<mode:string,days:int>>")
    varied = requests.withColumn("_mode", F.explode(modes)).withColumns({
        "is_requested": F.coalesce(F.col(MODE) == F.col("_mode.mode"), F.lit(False)),
        MODE: F.col("_mode.mode"), PROMISE: F.col("_mode.days"),
    }).drop("_mode")
    scored = modeling.score(model, varied, ["request_id", MODE, F.col(PROMISE).alias("promised_days"), "is_requested"], "probability")
    safest = Window.partitionBy("request_id").orderBy("probability", F.col("promised_days").asc_nulls_last(), MODE)
    return scored.withColumn("is_safest", F.row_number().over(safest) == 1)
