"""Forecast, late drivers, drift, customer markets and compaction against plain pandas and hand-made rows."""

import pytest
from pyspark.sql import functions as F

from ontrack import jobs, schemas
from ontrack.operators import ranking
from ontrack.plans import customers, drivers, forecast, staging, warehouse
from ontrack.sources import upsert
from tests.edge_feed import edge_feed

KEYS, VERSION = ["order_item_id"], ["extracted_at", "src_pos"]


@pytest.fixture(scope="module")
def training(spark, sf0001):
    return jobs.training_rows(spark, sf0001)


def test_late_drivers_equal_group_variances(spark, training):
    rows = training.toPandas()
    p = rows["is_late"].mean()
    for got in drivers.late_driver_report(training).collect():
        groups = rows.groupby(rows[got["attribute"]].astype(object), dropna=False)["is_late"].agg(["size", "mean"])
        between = (groups["size"] * (groups["mean"] - p) ** 2).sum() / (len(rows) * p * (1 - p)) * 100
        large = groups[groups["size"] >= 50]["mean"] * 100
        assert got["groups"] == len(groups)
        assert got["explained_pct"] == pytest.approx(between, abs=1e-4)
        assert got["lowest_late_pct"] == pytest.approx(large.min(), abs=0.0051)
        assert got["highest_late_pct"] == pytest.approx(large.max(), abs=0.0051)


def test_drift_equals_largest_share_differences(spark, sf0001, training):
    got = {r["feature"]: r for r in jobs.feature_drift_report_job(spark, sf0001).collect()}
    assert set(got) == set(schemas.RAW_FEATURES)
    requests = spark.read.parquet(f"{sf0001}/score_requests.parquet").dropDuplicates(["request_id"]).toPandas()
    rows = training.toPandas()
    for c in ("sales", "order_month", "order_profit_per_order"):
        a, b = rows[c].dropna().astype(float), requests[c].dropna().astype(float).round(2)
        points = sorted({*a, *b})
        gaps = [abs((a <= x).mean() - (b <= x).mean()) for x in points]
        assert (got[c]["training_values"], got[c]["request_values"]) == (len(a), len(b))
        assert got[c]["drift"] == pytest.approx(max(gaps), abs=1e-4)
    a = rows["payment_type"].value_counts(normalize=True)
    b = requests["payment_type"].fillna("UNKNOWN").value_counts(normalize=True)
    assert got["payment_type"]["drift"] == pytest.approx(a.sub(b, fill_value=0).abs().sum() / 2, abs=1e-4)


def test_drift_of_a_side_without_rows_is_unknown(spark, sf0001, training):
    got = drivers.feature_drift(training, training.limit(0)).collect()
    assert len(got) == 15 and all(r["drift"] is None and r["request_values"] == 0 for r in got)


def test_forecast_beats_repeating_last_year(spark, sf001):
    demand = jobs.category_demand(spark, sf001)
    rows = forecast.demand_forecast(demand).toPandas()
    assert (rows.groupby("category_name").size() == 12).all()
    assert rows["forecast_units"].notna().all() and (rows["forecast_units"] >= 0).all()
    past = rows[rows["units"].notna()]
    assert len(past) * 2 == len(rows)
    ours = (past["units"] - past["forecast_units"]).abs().sum()
    assert ours <= (past["units"] - past["last_year_units"]).abs().sum()


def test_forecast_of_steady_demand(spark):
    months = [(y, m, "Tools", 10) for y in (2015, 2016) for m in range(1, 13)] + [(2016, 12, None, 99)]
    demand = spark.createDataFrame(months, "year int, month_number int, category_name string, units_sold long")
    rows = forecast.demand_forecast(demand).orderBy("period").collect()
    assert [r["forecast_units"] for r in rows] == [10.0] * 12
    assert [r["units"] for r in rows] == [10] * 6 + [None] * 6
    assert forecast.demand_forecast(demand.limit(0)).count() == 0


def test_flag_compares_order_market_with_latest_customer_market(spark):
    records = spark.createDataFrame(
        [(1, "LATAM", "2015-01-01"), (1, "Europe", "2016-01-01"), (2, "Europe", "2015-01-01"), (3, None, "2015-01-01")],
        "customer_id long, customer_market string, at string",
    ).select("customer_id", "customer_market", F.col("at").cast("timestamp").alias("updated_at"))
    lines = warehouse.fact_lines(staging.stage_feed(edge_feed(spark)))
    training = lines.select("order_item_id", F.lit(0).alias("is_international"))
    flags = {r["order_item_id"]: r["is_international"]
             for r in customers.with_customer_market(training, lines, records.union(records)).collect()}
    assert flags == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 1, 7: 1}


def test_model_with_customer_market_ranks_late_lines(spark, sf0001):
    scored = jobs.train_customer_market_job(spark, sf0001)
    assert scored.columns == ["order_item_id", "is_late", "is_international", "score_with", "score_without"]
    for c in ("score_with", "score_without"):
        auc = ranking.roc_auc(scored.withColumn("m", F.lit(1)), ["m"], score=c).first()["roc_auc"]
        assert auc >= 0.68
    assert scored.agg(F.sum("is_international")).first()[0] > 0


def test_compaction_keeps_content_and_later_increments_merge(spark, scratch):
    feed = staging.stage_feed(edge_feed(spark))
    upsert.merge_increment(spark, scratch, feed.where("src_pos <= 4"), KEYS, VERSION, "a")
    upsert.merge_increment(spark, scratch, feed.where("src_pos IN (5, 6)"), KEYS, VERSION, "b")
    before = upsert.read_latest(spark, scratch, schemas.STAGED, KEYS, VERSION).collect()
    base = upsert.compact(spark, scratch, schemas.STAGED, KEYS, VERSION)
    assert sorted(base.collect()) == sorted(before)
    assert sorted(upsert.compact(spark, scratch, schemas.STAGED, KEYS, VERSION).collect()) == sorted(before)
    upsert.merge_increment(spark, scratch, feed.where("src_pos > 6"), KEYS, VERSION, "c")
    after = {r["order_item_id"]: r["src_pos"] for r in upsert.read_latest(spark, scratch, schemas.STAGED, KEYS, VERSION).collect()}
    assert after == {1: 1, 2: 2, 3: 7, 4: 4, 5: 5, 6: 6, 7: 8}


def test_changed_content_is_noticed(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "order_item_id long, v string")
    assert upsert.same_rows(rows, rows, KEYS)
    for other in (rows.limit(1), rows.fillna("b"), rows.union(rows.limit(1).withColumn("order_item_id", F.lit(3).cast("long")))):
        assert not upsert.same_rows(rows, other, KEYS)
