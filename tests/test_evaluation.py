from decimal import Decimal

from ontrack.plans import evaluation

# (label, score) pairs with ties, one exactly on a cutoff.
PAIRS = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.4), (1, 0.3), (0, 0.2), (0, 0.1)]


def _holdout(spark):
    rows = [(i, "m", l, s) for i, (l, s) in enumerate(PAIRS)]
    return spark.createDataFrame(rows, "order_item_id long, model_name string, is_late int, score double")


def test_confusion_is_strict_above_half(spark):
    r = evaluation.confusion_matrix(_holdout(spark)).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 2, 3)


def test_cost_sweep_at_half(spark):
    rows = {r["cutoff"]: r for r in evaluation.cost_sweep(_holdout(spark)).collect()}
    r = rows[Decimal("0.50")]
    assert (r["tp"], r["fp"], r["fn"], r["tn"], r["cost"]) == (3, 1, 1, 3, 175)
    assert r["precision"] == r["recall"] == r["f1"] == 0.75
    assert len(rows) == 31


def test_optimal_threshold_prefers_lowest_tied_cutoff(spark):
    r = evaluation.optimal_threshold(_holdout(spark)).first()
    assert r["best_cutoff"] == Decimal("0.22") and r["best_cost"] == 50
    assert r["saving"] == 125 and round(r["saving_pct"], 1) == 71.4 and r["cost_ratio"] == 6.0


def test_risk_bands(spark):
    rows = evaluation.risk_bands(_holdout(spark)).collect()
    levels = [r["risk_level"] for r in rows]
    assert levels.count("high") == 3 and levels.count("moderate") == 2 and levels.count("low") == 3
    assert sum(r["prediction"] == "LATE" for r in rows) == 4


def test_threshold_table_laws(spark):
    rows = evaluation.threshold_table(_holdout(spark)).orderBy("cutoff").collect()
    recalls = [r["recall"] for r in rows]
    predicted = [r["predicted_late"] for r in rows]
    assert recalls == sorted(recalls, reverse=True) and predicted == sorted(predicted, reverse=True)


def test_classification_report_accuracy(spark):
    rows = {r["label"]: r for r in evaluation.classification_report(_holdout(spark)).collect()}
    assert rows["accuracy"]["f1"] == 5 / 8 and rows["accuracy"]["precision"] is None
    assert rows["1"]["support"] == 4 and rows["macro avg"]["support"] == 8


def test_select_model_tie_goes_to_earlier_candidate(spark):
    auc = spark.createDataFrame([("boosted_trees", 0.8), ("logit_baseline", 0.8)], "model_name string, roc_auc double")
    assert evaluation.select_model(auc).first()["model_name"] == "logit_baseline"
    auc2 = spark.createDataFrame([("boosted_trees", None), ("logit_baseline", 0.6)], "model_name string, roc_auc double")
    assert evaluation.select_model(auc2).first()["model_name"] == "logit_baseline"
