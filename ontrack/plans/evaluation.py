"""Evaluation of late-delivery scores: AUC, confusion counts, reports, cutoff sweeps, costs.

Inputs are tables of (model_name, is_late, score) rows, so the same code
evaluates any classifier.  Scores and cutoffs compare as exact hundredths:
``score_h`` is the score times 100, rounded.  Cutoff grids are built from
integer hundredths, so 0.30 is exactly 0.30.  Every count comes from one pass:
rows are reduced to counts per (model, score), then expanded over the small
cutoff grid.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ontrack.functions.numeric import pct
from ontrack.operators import ranking

MODEL = "model_name"
# Candidate models in training order; an earlier candidate wins an AUC tie.
CANDIDATE_ORDER = ["logit_baseline", "boosted_trees"]
THRESHOLD_GRID = list(range(30, 71, 5))
COST_GRID = list(range(20, 81, 2))
FALSE_ALARM_COST = 25
MISSED_LATE_COST = 150


SUMMARY_GRID = list(range(30, 71, 5))
REPORT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def hundredths(score: str | Column = "score") -> Column:
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c * 100).cast("int")


def reached_hundredths(score: str | Column = "score") -> Column:
    """The highest hundredth that an unrounded score reaches, so that 0.496 stays below 0.50."""
    c = F.col(score) if isinstance(score, str) else score
    near = F.round(c * 100)
    return F.when(near / 100 > c, near - 1).otherwise(near).cast("int")


def scored_rows(df: DataFrame, rounded: bool = True) -> DataFrame:
    """Rows with a score, plus ``score_h`` in hundredths; ``rounded`` says that scores come with two decimals."""
    return df.where(F.col("score").isNotNull()).withColumn("score_h", hundredths() if rounded else reached_hundredths())


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_at(scored: DataFrame, cutoffs: list[int], strict: bool = False, groups: list[str] = [MODEL]) -> DataFrame:
    """tp, fp, fn, tn per (groups, cutoff_h): predicted late when score ≥ cutoff (> when strict)."""
    counts = scored.groupBy(*groups, "score_h").agg(
        F.count_if(F.col("is_late") == 1).cast("long").alias("pos"),
        F.count_if(F.col("is_late") != 1).cast("long").alias("neg"),
    )
    grid = F.array(*[F.lit(c) for c in cutoffs])
    expanded = counts.withColumn("cutoff_h", F.explode(grid))
    hit = (F.col("score_h") > F.col("cutoff_h")) if strict else (F.col("score_h") >= F.col("cutoff_h"))
    agg = expanded.groupBy(*groups, "cutoff_h").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        *groups, "cutoff_h",
        F.col("tp").cast("long"), F.col("fp").cast("long"),
        (F.col("_p") - F.col("tp")).cast("long").alias("fn"),
        (F.col("_n") - F.col("fp")).cast("long").alias("tn"),
    )


def _prf(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(tp * 2, tp * 2 + fp + fn),
    }


def _cutoff(col: str = "cutoff_h") -> Column:
    return (F.col(col).cast("decimal(5,0)") / 100).cast("decimal(3,2)")


def roc_auc(holdout: DataFrame) -> DataFrame:
    """Exact ROC AUC of each model's scores in hundredths, ties counting half."""
    s = scored_rows(holdout)
    return ranking.roc_auc(s, [MODEL], "is_late", "score_h")


def confusion_matrix(holdout: DataFrame, cutoff_h: int = 50) -> DataFrame:
    """Counts and F1 per model, predicting late when score > cutoff."""
    c = confusion_at(scored_rows(holdout), [cutoff_h], strict=True)
    return c.select(MODEL, "tn", "fp", "fn", "tp", _prf(F.col("tp"), F.col("fp"), F.col("fn"))["f1"].alias("f1"))


def classification_report(holdout: DataFrame, cutoff_h: int = 50) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, and macro and weighted means per model."""
    c = confusion_at(scored_rows(holdout), [cutoff_h], strict=True)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    one = _prf(tp, fp, fn)
    zero = _prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    cls = c.select(
        MODEL, s0.alias("s0"), s1.alias("s1"), total.alias("total"), (tp + tn).alias("correct"),
        *[zero[k].alias(f"{k}0") for k in zero], *[one[k].alias(f"{k}1") for k in one],
    )

    def row(label: str, p: Column | None, r: Column | None, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            (p if p is not None else F.lit(None)).cast("double").alias("precision"),
            (r if r is not None else F.lit(None)).cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def macro(k: str) -> Column:
        return (F.col(f"{k}0") + F.col(f"{k}1")) / 2

    def weighted(k: str) -> Column:
        return _ratio(F.col(f"{k}0") * F.col("s0") + F.col(f"{k}1") * F.col("s1"), F.col("total"))

    rows = F.array(
        row("0", F.col("precision0"), F.col("recall0"), F.col("f10"), F.col("s0")),
        row("1", F.col("precision1"), F.col("recall1"), F.col("f11"), F.col("s1")),
        row("accuracy", None, None, _ratio(F.col("correct"), F.col("total")), F.col("total")),
        row("macro avg", macro("precision"), macro("recall"), macro("f1"), F.col("total")),
        row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), F.col("total")),
    )
    return cls.select(MODEL, F.explode(rows).alias("r")).select(MODEL, "r.*")


def threshold_table(holdout: DataFrame, cutoffs: list[int] = THRESHOLD_GRID) -> DataFrame:
    """Precision, recall, F1 and predicted-late count per model at each cutoff (score ≥ cutoff)."""
    c = confusion_at(scored_rows(holdout), cutoffs)
    m = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return c.select(
        MODEL, _cutoff().alias("cutoff"), m["precision"].alias("precision"), m["recall"].alias("recall"),
        m["f1"].alias("f1"), (F.col("tp") + F.col("fp")).cast("long").alias("predicted_late"),
    ).orderBy(MODEL, "cutoff")


def sweep(scored: DataFrame, cutoffs: list[int] = COST_GRID, false_alarm: int = FALSE_ALARM_COST,
          missed_late: int = MISSED_LATE_COST, groups: list[str] = [MODEL]) -> DataFrame:
    """Counts, precision, recall, F1 and cost = false_alarm·fp + missed_late·fn per cutoff."""
    c = confusion_at(scored, cutoffs, groups=groups)
    m = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return c.select(
        *groups, "cutoff_h", _cutoff().alias("cutoff"), "tp", "fp", "fn", "tn",
        m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1"),
        (F.col("fp") * false_alarm + F.col("fn") * missed_late).cast("long").alias("cost"),
    )


def cost_sweep(holdout: DataFrame, cutoffs: list[int] = COST_GRID, false_alarm: int = FALSE_ALARM_COST,
               missed_late: int = MISSED_LATE_COST) -> DataFrame:
    return (
        sweep(scored_rows(holdout), cutoffs, false_alarm, missed_late)
        .drop("cutoff_h").orderBy(MODEL, "cutoff")
    )


def cutoff_summary(holdout: DataFrame, cutoffs: list[int] = SUMMARY_GRID) -> DataFrame:
    """Precision, recall, F1 and cost per model at a few round cutoffs."""
    return cost_sweep(holdout, cutoffs).select(MODEL, "cutoff", "precision", "recall", "f1", "cost")


def optimal_threshold_from_sweep(sw: DataFrame, base_h: int = 50, false_alarm: int = FALSE_ALARM_COST,
                                 missed_late: int = MISSED_LATE_COST, groups: list[str] = [MODEL]) -> DataFrame:
    """Cheapest cutoff (lowest on a tie) per group, against the grid cutoff nearest ``base_h``."""
    best = F.min_by(F.struct("cutoff", "cost", "precision", "recall", "f1"), F.struct("cost", "cutoff_h"))
    base = F.min_by(F.struct("cutoff", "cost"), F.struct(F.abs(F.col("cutoff_h") - base_h), "cutoff_h"))
    agg = sw.groupBy(*groups).agg(best.alias("b"), base.alias("o"))
    saving = F.col("o.cost") - F.col("b.cost")
    return agg.select(
        *groups,
        F.col("b.cutoff").alias("best_cutoff"), F.col("b.cost").alias("best_cost"),
        F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"), F.col("b.f1").alias("f1"),
        F.col("o.cutoff").alias("base_cutoff"), F.col("o.cost").alias("base_cost"),
        saving.cast("long").alias("saving"),
        F.when(F.col("o.cost") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * saving / F.col("o.cost")).alias("saving_pct"),
        F.lit(missed_late / false_alarm).alias("cost_ratio"),
    )


def optimal_threshold(holdout: DataFrame, **kw) -> DataFrame:
    return optimal_threshold_from_sweep(sweep(scored_rows(holdout)), **kw).orderBy(MODEL)


def select_model(auc: DataFrame, candidates: list[str] = CANDIDATE_ORDER) -> DataFrame:
    """The model with the highest AUC; the earlier candidate wins a tie; NULL AUC loses."""
    place = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col(MODEL))  # 0 for an unlisted model
    order = F.when(place > 0, place).otherwise(F.lit(10**6))
    ranked = auc.select(MODEL, "roc_auc", order.alias("_order"))
    return ranked.orderBy(F.desc_nulls_last("roc_auc"), "_order", MODEL).limit(1).select(MODEL, "roc_auc")


def risk_columns(prob: Column, late_at: float = 0.5, high_at: float = 0.7, moderate_at: float = 0.4,
                 exact_hundredths: bool = False) -> dict[str, Column]:
    """Prediction ('LATE' at or above ``late_at``) and risk level (high / moderate / low)."""
    p = hundredths(prob) if exact_hundredths else prob

    def at(x: float) -> Column:
        return F.lit(int(round(x * 100))) if exact_hundredths else F.lit(x)

    return {
        "prediction": F.when(p >= at(late_at), "LATE").otherwise("ON-TIME"),
        "risk_level": F.when(p >= at(high_at), "high").when(p >= at(moderate_at), "moderate").otherwise("low"),
    }


def risk_bands(holdout: DataFrame, **cutoffs) -> DataFrame:
    return _banded(holdout, **cutoffs).drop("is_late")


def _banded(holdout: DataFrame, **cutoffs) -> DataFrame:
    s = holdout.where(F.col("score").isNotNull())
    cols = risk_columns(F.col("score"), exact_hundredths=True, **cutoffs)
    return s.select("order_item_id", MODEL, "score", cols["prediction"].alias("prediction"),
                    cols["risk_level"].alias("risk_level"), "is_late")


def risk_band_summary(holdout: DataFrame) -> DataFrame:
    agg = _banded(holdout).groupBy(MODEL, "risk_level", "prediction").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("is_late") == 1).cast("long").alias("late_rows"),
    )
    return agg.select(MODEL, "risk_level", "prediction", "rows", "late_rows",
                      pct(F.col("late_rows"), F.col("rows")).alias("late_pct")).orderBy(MODEL, "risk_level", "prediction")


def metrics_report(holdout: DataFrame, run_at: _dt.datetime, feature_count: int = 15) -> DataFrame:
    """Per model: AUC, F1 at the default cutoff, whether selected, feature count and run time."""
    auc = roc_auc(holdout)
    f1 = confusion_matrix(holdout).select(MODEL, "f1")
    chosen = select_model(auc).select(MODEL, F.lit(True).alias("_sel"))
    return (
        auc.join(f1, MODEL, "left").join(chosen, MODEL, "left")
        .select(
            MODEL, "roc_auc", "f1", F.coalesce("_sel", F.lit(False)).alias("is_selected"),
            F.lit(feature_count).cast("int").alias("feature_count"),
            F.lit(run_at).cast("timestamp").alias("trained_at"),
        ).orderBy(MODEL)
    )


def write_metrics_report(report: DataFrame, path: str) -> None:
    """Write the metrics report as JSON lines under a new folder."""
    report.coalesce(1).write.mode("errorifexists").option("timestampFormat", REPORT_TIME).json(path)


def read_metrics_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", REPORT_TIME).json(path)
