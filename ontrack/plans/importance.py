"""Permutation importance: the drop in test ROC AUC when one raw feature is shuffled.

In each repeat the test rows are put in a seeded hash order, and the row at
position i in key order gets the row at position i of that order as its donor:
two dense numberings and one join.  Each pair then yields one copy per raw
feature, with the donor's value in it, and all copies are scored in one pass.
Each test row is scaled and encoded once, before it is copied; a categorical
feature is a single column then too, so it moves as one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontrack.operators import ranking
from ontrack.operators.sequence import dense_sequence
from ontrack.plans.features import split_hash
from ontrack.plans.modeling import encoded_column, score
from ontrack.schemas import RAW_FEATURES
from ontrack.sources.tables import written


def permuted_copies(test: DataFrame, repeats: int = 5, seed: int = 42, columns: Mapping[str, str] | None = None) -> DataFrame:
    """All (feature, repeat) copies of the test rows with that one feature permuted.

    ``columns`` names the column that holds each feature (default: the one of its name).
    """
    held = columns or {f: f for f in RAW_FEATURES}
    receivers = dense_sequence(test, ["order_item_id"], "_pos")
    draws = F.array(*[
        F.struct(F.lit(r).alias("repeat"), split_hash(seed * 1000 + r).alias("h")) for r in range(repeats)
    ])
    shuffled = test.select("order_item_id", F.struct(*held.values()).alias("donor"), F.inline(draws))
    donors = dense_sequence(shuffled, ["h", "order_item_id"], "_pos", groups=["repeat"])
    pairs = receivers.join(donors.select("repeat", "_pos", "donor"), "_pos")
    copies = pairs.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in held])))
    return copies.withColumns({
        c: F.when(F.col("feature") == f, F.col("donor")[c]).otherwise(F.col(c)).alias(c, metadata=test.schema[c].metadata)
        for f, c in held.items()
    }).drop("_pos", "donor")


def permutation_importance(model: PipelineModel, test: DataFrame, repeats: int = 5, seed: int = 42,
                           top_n: int = 12) -> DataFrame:
    """Top features by mean AUC drop over ``repeats`` shuffles, with population deviation and rank."""
    encode, classify = PipelineModel(stages=model.stages[:-2]), PipelineModel(stages=model.stages[-2:])
    columns = {f: encoded_column(f) for f in RAW_FEATURES}
    rows = written(encode.transform(test).select("order_item_id", "is_late", *columns.values()), "encoded_rows")
    base = ranking.roc_auc(score(classify, rows, ["is_late"]).withColumn("_k", F.lit(1)), ["_k"], "is_late", "score")
    base_auc = base.first()["roc_auc"]
    shuffled = score(classify, permuted_copies(rows, repeats, seed, columns), ["feature", "repeat", "is_late"])
    aucs = ranking.roc_auc(shuffled, ["feature", "repeat"], "is_late", "score")
    drops = aucs.select("feature", (F.lit(base_auc) - F.col("roc_auc")).alias("drop"))
    per_feature = drops.groupBy("feature").agg(
        F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"))
    # One row per raw feature (fifteen), so this ranking window is tiny.
    w = Window.orderBy(F.desc("importance_mean"), F.asc("feature"))
    return (
        per_feature.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n).orderBy("rank")
    )
