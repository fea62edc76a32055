from decimal import Decimal

from ontrack.plans import kpis, staging, warehouse
from ontrack.plans.features import training_set
from tests.edge_feed import edge_feed


def _lines(spark):
    return warehouse.fact_lines(staging.stage_feed(edge_feed(spark)))


def test_fact_keeps_first_row_of_each_line(spark):
    rows = {r["order_item_id"]: r for r in _lines(spark).collect()}
    assert len(rows) == 7 and rows[3]["sales"] == Decimal("200.00")


def test_kpi_summary_on_edge_feed(spark):
    r = kpis.kpi_summary(_lines(spark)).first().asDict()
    assert r == {
        "total_order_lines": 7, "total_orders": 6, "otif_rate_pct": 42.86, "late_delivery_rate_pct": 28.57,
        "cancellation_rate_pct": 14.29, "avg_transit_variance_days": 0.33, "stddev_transit_variance": 1.89,
        "total_sales": Decimal("600.00"), "total_profit": Decimal("20.00"), "overall_margin_pct": 3.33,
    }


def test_kpi_summary_of_empty_input(spark):
    r = kpis.kpi_summary(_lines(spark).limit(0)).first()
    assert r["total_order_lines"] == 0 and r["otif_rate_pct"] is None and r["total_sales"] is None


def test_mode_scorecard_on_edge_feed(spark):
    rows = {r["shipping_mode_name"]: r for r in kpis.mode_scorecard(_lines(spark)).collect()}
    assert sum(r["volume"] for r in rows.values()) == 6
    assert rows["Standard Class"]["on_time_pct"] == 100.0
    assert rows["Second Class"]["avg_actual_days"] is None


def test_market_performance_on_edge_feed(spark):
    rows = {r["market"]: r for r in kpis.market_performance(_lines(spark)).collect()}
    assert rows["LATAM"]["volume"] == 3 and rows["Europe"]["otif_rate_pct"] == 66.67
    assert rows["USCA"]["margin_pct"] is None


def test_problem_routes_respects_support(spark):
    assert kpis.problem_routes(_lines(spark)).count() == 0
    assert kpis.problem_routes(_lines(spark), min_support=1).count() == 3


def test_category_demand_drops_bad_dates(spark):
    lines = _lines(spark)
    out = kpis.category_demand_monthly(lines, lines.dropDuplicates(["product_card_id"]))
    assert sum(r["order_lines"] for r in out.collect()) == 6


def test_star_builds_and_audits_clean(spark, scratch):
    star = warehouse.write_star(staging.stage_feed(edge_feed(spark)), scratch)
    assert all(r["violations"] == 0 for r in warehouse.constraint_audit(star).collect())
    cust = {r["customer_id"]: r for r in star["dim_customer"].collect()}
    assert cust[1]["customer_segment"] == "Consumer" and cust[1]["customer_zipcode"] == "00725"
    assert [r["customer_key"] for r in sorted(cust.values(), key=lambda r: r["customer_id"])] == [1, 2, 3]
    train = {r["order_item_id"]: r for r in training_set(warehouse.star_denormalize(star)).collect()}
    assert len(train) == 5 and sum(r["is_late"] for r in train.values()) == 2
    assert train[6]["shipping_mode_name"] == "UNKNOWN"


def test_results_do_not_depend_on_partitioning(spark):
    raw = edge_feed(spark)
    a = kpis.kpi_summary(warehouse.fact_lines(staging.stage_feed(raw))).collect()
    b = kpis.kpi_summary(warehouse.fact_lines(staging.stage_feed(raw.repartition(5)))).collect()
    assert a == b
