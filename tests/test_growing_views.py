"""KPI views from increments, against the same views over the whole feed."""

from pyspark.sql import functions as F

from ontrack import jobs
from ontrack.plans import kpis
from ontrack.plans.growing import GrowingViews


def test_increments_in_any_order_give_the_full_views(spark, sf0001, scratch):
    feed = jobs.staged(spark, sf0001)
    views = GrowingViews(spark, scratch)
    part = F.pmod(F.hash("src_pos"), F.lit(3))  # rows of a line, and earlier ones after later ones, fall into several parts
    for k in (2, 0, 1):
        views.take(f"part{k}", feed.where(part == k))
    headline = views.history().collect()
    views.take("part1", feed)  # taken already
    views.take("part9", feed.where(part == 1))  # the same rows again
    grown = views.views()
    full = {
        "vw_kpi_summary": jobs.kpi_summary_job, "vw_shipping_mode_scorecard": jobs.mode_scorecard_job,
        "vw_market_performance": jobs.market_performance_job, "vw_category_demand_monthly": jobs.category_demand_monthly_job,
        "vw_top_problem_routes": jobs.problem_routes_job, "vw_customer_segment_profitability": jobs.segment_profitability_job,
    }
    for name, job in full.items():
        assert sorted(map(tuple, grown[name].collect()), key=str) == sorted(map(tuple, job(spark, sf0001).collect()), key=str), name
    assert views.history().collect()[: len(headline)] == headline and views.increments() == ["part0", "part1", "part2", "part9"]


def test_headline_after_a_line_was_replaced(spark, sf0001, scratch):
    feed = jobs.staged(spark, sf0001).where("order_item_id IS NOT NULL").limit(1)
    line = feed.withColumns({"sales": F.lit(10).cast("decimal(12,2)"), "src_pos": F.lit(5).cast("long")})
    views = GrowingViews(spark, scratch)
    views.take("1", line)
    views.take("2", line.withColumns({"sales": F.lit(7).cast("decimal(12,2)"), "src_pos": F.lit(3).cast("long")}))
    views.take("3", line.withColumns({"sales": F.lit(9).cast("decimal(12,2)"), "src_pos": F.lit(4).cast("long")}))
    assert [(r["total_order_lines"], float(r["total_sales"])) for r in views.history().orderBy("increment").collect()] == [(1, 10), (1, 7), (1, 7)]
    assert views.views()["vw_kpi_summary"].columns == kpis.kpi_summary(feed).columns


def test_each_increment_stores_what_it_adds_to_the_headline(spark, sf0001, scratch):
    line = jobs.staged(spark, sf0001).where("order_item_id IS NOT NULL AND order_id IS NOT NULL").limit(1)
    at = lambda position, **ids: line.withColumns({"src_pos": F.lit(position).cast("long"), **{k: F.lit(v).cast("long") for k, v in ids.items()}})
    views = GrowingViews(spark, scratch)
    views.take("1", at(5, order_item_id=1, order_id=1))
    views.take("2", at(6, order_item_id=2, order_id=1))  # one more line of the same order
    views.take("3", at(4, order_item_id=1, order_id=2).union(at(3, order_item_id=2, order_id=2)))  # both lines were another order's
    views.take("4", at(7, order_item_id=3, order_id=1))
    added = [tuple(spark.read.parquet(f"{folder}/totals").select("orders", "n").first()) for folder in views._folders()]
    assert added == [(1, 1), (0, 1), (0, 0), (1, 1)]
    assert [r["total_orders"] for r in views.history().orderBy("increment").collect()] == [1, 1, 1, 2]
