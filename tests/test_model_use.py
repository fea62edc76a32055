"""Calibration, explanations, mode comparison, backtest and shared delivery runs, against plain Python."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from ontrack import jobs, schemas
from ontrack.operators import ranking
from ontrack.plans import calibration, consolidation, importance, modeling
from ontrack.plans.staging import stage_feed
from tests.edge_feed import edge_feed

SCORES = "order_item_id long, model_name string, is_late int, score double"


def _pooled(counts):
    """Isotonic fit by merging neighbours: [(score, rows, late)] to values."""
    blocks = []
    for score, rows, late in sorted(counts):
        blocks.append([[score], rows, late])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            scores, rows, late = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + rows, blocks[-1][2] + late]
    return {s: late / rows for scores, rows, late in blocks for s in scores}


def test_calibration_equals_merging_neighbours(spark, sf0001):
    got = jobs.calibrate_scores_job(spark, sf0001).collect()
    for _, rows in itertools.groupby(sorted(got), lambda r: r["model_name"]):
        rows = list(rows)
        expected = _pooled([(r["score"], r["rows"], r["late_rows"]) for r in rows])
        assert {r["score"]: r["probability"] for r in rows} == pytest.approx(expected)
        assert sum(r["rows"] * r["probability"] for r in rows) == pytest.approx(sum(r["late_rows"] for r in rows))
    assert len({r["model_name"] for r in got}) == 2


def test_unseen_scores_take_the_next_lower_value(spark, scratch):
    rows = [(1, "m", 0, 0.2), (2, "m", 1, 0.4), (3, "m", 0, 0.5), (4, "m", 1, 0.9), (5, "m", 1, None), (6, "sure", 1, 0.1)]
    fitted = calibration.save(spark, calibration.calibrate(spark.createDataFrame(rows, SCORES)), scratch)
    new = spark.createDataFrame([(i, m, 0, s) for i, (m, s) in enumerate(
        [("m", 0.0), ("m", 0.2), ("m", 0.39), ("m", 0.45), ("m", 0.5), ("m", 1.0), ("m", None), ("sure", 0.7), ("new", 0.5)])], SCORES)
    got = calibration.calibrated(new, calibration.load(spark, scratch)).orderBy("order_item_id").collect()
    assert [r["probability"] for r in got] == [0.0, 0.0, 0.0, 0.5, 0.5, 1.0, None, 1.0, None]
    assert fitted.count() == 5
    assert calibration.calibrate(spark.createDataFrame([], SCORES)).count() == 0


def _fewest(windows):
    days = sorted({d for w in windows for d in w})
    return next(n for n in range(len(days) + 1) for chosen in itertools.combinations(days, n)
                if all(any(a <= d <= b for d in chosen) for a, b in windows))


def test_shared_runs_are_the_fewest(spark, sf0001):
    lines = jobs.fact_lines(spark, sf0001)
    # Whole markets as lanes hold enough orders to share runs; two weeks keep the search short.
    lines = lines.where("order_date < '2015-01-15'").withColumns(
        {c: F.col("market") if c == "order_country" else F.lit(None).cast("string") for c in consolidation.LANE})
    orders = {}
    for r in sorted(lines.collect(), key=lambda r: r["src_pos"]):
        orders.setdefault(r["order_id"], r)
    lanes = {}
    for r in orders.values():
        if r["delivery_status"] != "Shipping canceled":
            day = r["order_date"].date()
            window = (day, day + dt.timedelta(days=max(0, r["days_for_shipping_scheduled"])))
            lanes.setdefault(r["order_country"], []).append(window)
    got = {r["order_country"]: (r["orders"], r["planned_days"], r["needed_days"])
           for r in consolidation.consolidate_shipments(lines).collect()}
    assert got == {k: (len(w), len({b for _, b in w}), _fewest(w)) for k, w in lanes.items()}
    assert any(needed < planned for _, planned, needed in got.values())


def test_cancelled_and_undated_orders_need_no_run(spark):
    lines = stage_feed(edge_feed(spark)).where("src_pos <> 7").withColumn("order_state", F.lit(None).cast("string"))
    (row,) = consolidation.consolidate_shipments(lines).collect()
    # Orders 100 (Dec 31 to Jan 4), 101 (Jan 1 to 2), 104 and 105 (Feb 1 to 3).
    assert (row["orders"], row["planned_days"], row["needed_days"]) == (4, 3, 2)


def test_contributions_add_up_to_the_model(spark, sf0001):
    rows = jobs.explain_scores_job(spark, sf0001).collect()
    model = modeling.load_candidate(spark, jobs.trained_root(spark, sf0001), modeling.LOGISTIC)
    requests = modeling.request_rows(jobs.read_score_requests(spark, sf0001))
    direct = {r[0]: r[1] for r in modeling.score(model, requests, ["request_id"]).collect()}
    values = {r["request_id"]: r for r in requests.collect()}
    by_request, by_value = {}, {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
        value = values[r["request_id"]][r["feature"]]
        by_value.setdefault((r["feature"], value), set()).add(round(r["contribution"], 9))
        if value is None and r["feature"] in schemas.NUMERIC_FEATURES:
            assert r["contribution"] == pytest.approx(0, abs=1e-9)
    assert set(by_request) == set(direct) and len({r["base"] for r in rows}) == 1
    assert all(len(found) == 1 for found in by_value.values())
    for request, own in by_request.items():
        assert {r["feature"] for r in own} == set(schemas.RAW_FEATURES)
        log_odds = own[0]["base"] + sum(r["contribution"] for r in own)
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(own[0]["probability"], abs=1e-9)
        assert own[0]["probability"] == pytest.approx(direct[request], abs=1e-9)
        sizes = [abs(r["contribution"]) for r in sorted(own, key=lambda r: r["rank"])]
        assert sizes == sorted(sizes, reverse=True)


def test_requests_are_compared_under_every_mode(spark, sf0001, scratch):
    got = jobs.compare_shipping_modes_job(spark, sf0001).collect()
    requests = {r["request_id"]: r for r in jobs.read_score_requests(spark, sf0001).collect()}
    own = {r["request_id"]: r["probability"] for r in jobs.score_orders_job(spark, sf0001).collect()}
    modes = {r["shipping_mode_name"] for r in got}
    assert len(modes) == 4 and len(got) == 4 * len(requests)
    matched = 0
    for request, rows in itertools.groupby(sorted(got), lambda r: r["request_id"]):
        rows = list(rows)
        best = min(rows, key=lambda r: (r["probability"], r["promised_days"], r["shipping_mode_name"]))
        assert [r for r in rows if r["is_safest"]] == [best]
        for r in rows:
            asked = requests[request]
            assert r["is_requested"] == (asked["shipping_mode_name"] == r["shipping_mode_name"])
            if r["is_requested"] and asked["days_for_shipping_scheduled"] == r["promised_days"]:
                assert r["probability"] == pytest.approx(own[request], abs=1e-12)
                matched += 1
    assert matched
    with pytest.raises(modeling.ModelMissing):
        jobs.compare_shipping_modes(spark, sf0001, scratch)


def test_backtest_learns_from_earlier_quarters_only(spark, sf0001):
    star = jobs.published_star(spark, sf0001)["fact_orders"].select(
        "order_item_id", F.trunc(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "quarter").alias("quarter_start"))
    dated = jobs.training_rows(spark, sf0001).join(star, "order_item_id").where("quarter_start < '2016-07-01'")
    scored, report = modeling.backtest(dated)
    rows = {r["order_item_id"]: r["score"] for r in scored.collect()}
    assert len(rows) == scored.count() == dated.where("quarter_start >= '2016-01-01'").count()
    assert [r["train_rows"] for r in report.orderBy("quarter_start").collect()] == [
        dated.where(f"quarter_start < '{q}'").count() for q in ("2016-01-01", "2016-04-01")]
    # Turning the labels of the last quarter round changes none of the scores.
    turned = dated.withColumn("is_late", F.when(F.col("quarter_start") == "2016-04-01", 1 - F.col("is_late")).otherwise(F.col("is_late")))
    again = {r["order_item_id"]: r["score"] for r in modeling.backtest(turned)[0].collect()}
    assert again == pytest.approx(rows, abs=1e-6)
    same = dated.withColumn("is_late", F.lit(1))
    assert modeling.backtest(same)[0].count() == 0


def test_many_train_rows_are_dealt_over_more_tasks(spark, monkeypatch):
    rows = spark.range(1000).withColumnRenamed("id", "order_item_id").coalesce(1)
    assert modeling.spread(rows, 1000).rdd.getNumPartitions() == 1
    monkeypatch.setattr(modeling, "_ROWS_PER_TASK", 10)
    assert modeling.spread(rows, 1000).rdd.getNumPartitions() == 100


def test_rows_held_out_are_computed_once(spark, sf0001):
    files = jobs.test_rows(spark, sf0001).inputFiles()
    assert files and all("/steps/test_rows/" in path for path in files)


def _numbered_orders(spark, n, sales):
    columns = [(F.col("id") % 3).cast("string" if f in schemas.CATEGORICAL_FEATURES else "double").alias(f)
               for f in schemas.RAW_FEATURES if f != "sales"]
    return spark.range(n).select(F.col("id").alias("order_item_id"), (F.col("id") * F.col("id") % 11 > 4).cast("int").alias("is_late"), *columns,
                                 sales.alias("sales"))


def test_features_are_computed_once_for_all_fits(spark):
    read = spark.sparkContext.accumulator(0)

    def sales(x):
        read.add(1)
        return float(x * x % 11)

    transform = modeling.fit_feature_transform(_numbered_orders(spark, 60, F.col("id").cast("double")))
    rows = modeling.fitting_rows(_numbered_orders(spark, 60, F.udf(sales, "double").asNondeterministic()("id")), transform)
    for name in modeling.CANDIDATES:
        modeling.fit_candidate(name, rows, transform)
    assert read.value == 60


def test_importance_equals_scores_of_whole_copies(spark):
    test = _numbered_orders(spark, 60, (F.col("id") * F.col("id") % 11).cast("double"))
    transform = modeling.fit_feature_transform(test)
    model = modeling.fit_candidate(modeling.LOGISTIC, modeling.fitting_rows(test, transform), transform)
    copies = modeling.score(model, importance.permuted_copies(test, 2), ["feature", "repeat", "is_late"])
    whole = ranking.roc_auc(modeling.score(model, test, ["is_late"]).withColumn("m", F.lit(1)), ["m"]).first()["roc_auc"]
    drops = {}
    for r in ranking.roc_auc(copies, ["feature", "repeat"]).collect():
        drops.setdefault(r["feature"], []).append(whole - r["roc_auc"])
    got = {r["feature"]: r["importance_mean"] for r in importance.permutation_importance(model, test, 2, top_n=15).collect()}
    assert got == pytest.approx({f: sum(d) / 2 for f, d in drops.items()}) and max(got.values()) > 0
