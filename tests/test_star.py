"""Star schema, its audit, views over it and the split of its lines, against values worked out by hand."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ontrack.plans import features, importance, reports, staging, warehouse
from ontrack.schemas import CATEGORICAL_FEATURES, RAW_FEATURES
from tests.edge_feed import edge_feed


@pytest.fixture(scope="module")
def star(spark):
    from ontrack import config

    return warehouse.write_star(staging.stage_feed(edge_feed(spark)), config.fresh_dir(spark, "test"))


def test_order_places_are_numbered_before_customer_places(star):
    rows = star["dim_geography"].orderBy("geography_key").select("city", "state", "market", "latitude").collect()
    assert [tuple(r) for r in rows] == [
        ("Capital", "A", "Europe", 1.5), ("Capital", None, "LATAM", 1.5), ("Capital", "B", "USCA", 1.5),
        ("Springfield", "S1", "Europe", None), ("Springfield", "S1", "LATAM", None), ("Springfield", "S1", "USCA", None),
    ]


def test_fact_keys_point_at_first_seen_members(star):
    keys = ["order_date_key", "customer_key", "product_key", "shipping_mode_key", "order_geography_key", "customer_geography_key"]
    found = {r["order_item_id"]: tuple(r[k] for k in keys) for r in star["fact_orders"].collect()}
    assert len(found) == 7
    assert found[3] == (20170101, 2, 1, 2, 2, 5)
    assert found[5] == (None, 3, 1, 3, 3, 6)
    assert found[6] == (20170201, 2, 1, None, 2, 5)


def test_audit_counts_what_is_broken(star):
    def violations(tables):
        return {r["rule"]: r["violations"] for r in warehouse.constraint_audit(tables).collect() if r["violations"]}

    assert violations(star) == {}
    customers, fact = star["dim_customer"], star["fact_orders"]
    broken = star | {  # deliberately broken for the test
        "dim_customer": customers.union(customers.where("customer_key = 1")),
        "dim_shipping_mode": star["dim_shipping_mode"].where("shipping_mode_key <> 2"),
        "fact_orders": fact.withColumn("order_id", F.when(F.col("order_item_id") > 1, F.col("order_id"))),
    }
    assert violations(broken) == {
        "pk:dim_customer": 2, "uk:dim_customer": 2, "nn:fact_orders.order_id": 1, "fk:fact_orders.shipping_mode_key": 1,
    }


def test_views_read_their_own_dimensions(star):
    views = reports.kpi_views(star)
    markets = {r["market"]: r["volume"] for r in views["vw_market_performance"].collect()}
    assert markets == {"Europe": 3, "LATAM": 3, "USCA": 1}
    segments = {r["customer_segment"]: (r["unique_orders"], r["unique_customers"])
                for r in views["vw_customer_segment_profitability"].collect()}
    assert segments == {"Consumer": (2, 1), "Corporate": (3, 1), "Home Office": (1, 1)}
    months = {(r["year"], r["month_number"]): r["order_lines"] for r in views["vw_category_demand_monthly"].collect()}
    assert months == {(2016, 12): 2, (2017, 1): 2, (2017, 2): 2}
    assert {r["shipping_mode_name"] for r in views["vw_shipping_mode_scorecard"].collect()} == {
        "Standard Class", "First Class", "Same Day", "Second Class"}


def test_split_takes_the_lowest_hashes_of_each_class(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 41)]  # 13 late, 27 on time
    got = features.stratified_split(spark.createDataFrame(rows, "order_item_id long, is_late int"), seed=42).collect()
    expected = set()
    for label, n in ((1, 3), (0, 5)):
        ids = [i for i, late in rows if late == label]
        expected |= set(sorted(ids, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest()[:15])[:n])
    assert len(got) == 40 and {r["order_item_id"] for r in got if r["split"] == "test"} == expected


def test_each_copy_has_one_shuffled_feature(spark):
    n, repeats = 30, 2
    columns = [F.col("id").cast("string" if f in CATEGORICAL_FEATURES else "double").alias(f) for f in RAW_FEATURES]
    rows = spark.range(n).select(F.col("id").alias("order_item_id"), *columns)
    copies = importance.permuted_copies(rows, repeats).collect()
    assert len(copies) == n * repeats * len(RAW_FEATURES)
    values, moved = {}, Counter()
    for r in copies:
        assert all(float(r[f]) == r["order_item_id"] for f in RAW_FEATURES if f != r["feature"])
        values.setdefault((r["feature"], r["repeat"]), []).append(float(r[r["feature"]]))
        moved[r["feature"]] += float(r[r["feature"]]) != r["order_item_id"]
    assert all(sorted(v) == list(range(n)) for v in values.values())
    assert min(moved.values()) > n


def test_equal_members_are_merged_before_the_first_is_picked(spark):
    found = warehouse._candidates(staging.stage_feed(edge_feed(spark))).where("kind = 'dim_product'").collect()
    assert [(r["number"], r["src_pos"]) for r in found] == [(11, 1)]
