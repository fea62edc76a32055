"""Delivery and profitability KPIs over order lines.

Each function takes the fact lines (the first row of every order line, in
staged warehouse columns) and returns one small aggregate.  Rates are
percentages of lines; a NULL condition counts as unmet but stays in the
denominator.  Money sums are exact decimals; every ratio and mean is rounded
half away from zero from exact sums (see ``functions.numeric``).  Every
aggregate is one shuffle with map-side partial aggregation, so a hot group
(one mode or market holding a third of the rows) is pre-summed per task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.functions import delivery as d
from ontrack.functions.numeric import mean_rounded, pct, rounded_ratio
from ontrack.functions.times import month_start
from ontrack.operators.sequence import dense_sequence

def _lines_count() -> Column:
    return F.count(F.lit(1))


def _count_flag(flag: Column) -> Column:
    return F.sum(flag).cast("long")


def _delay_sum() -> Column:
    return F.sum(d.delay_days().cast("long"))


def _delay_n() -> Column:
    return F.count(d.delay_days())


def _with_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(d.flag_columns())


def kpi_summary(lines: DataFrame) -> DataFrame:
    """One row of headline KPIs over all lines; empty input gives counts 0 and NULL elsewhere."""
    agg = _with_parts(lines).agg(
        _lines_count().alias("n"),
        F.count_distinct("order_id").alias("orders"),
        _count_flag(F.col("is_otif")).alias("otif"),
        _count_flag(F.col("is_late")).alias("late"),
        _count_flag(F.col("is_cancelled")).alias("cancelled"),
        F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        F.stddev_pop("delay_days").alias("delay_sd"),
        F.sum("sales").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"),
    )
    return summary_from_sums(agg)


def summary_from_sums(agg: DataFrame, *keep: str) -> DataFrame:
    """The headline KPIs from their sums, after the columns ``keep``."""
    return agg.select(
        *keep,
        F.col("n").cast("long").alias("total_order_lines"),
        F.col("orders").cast("long").alias("total_orders"),
        pct(F.col("otif"), F.col("n")).alias("otif_rate_pct"),
        pct(F.col("late"), F.col("n")).alias("late_delivery_rate_pct"),
        pct(F.col("cancelled"), F.col("n")).alias("cancellation_rate_pct"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_transit_variance_days"),
        F.round(F.col("delay_sd"), 2).alias("stddev_transit_variance"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
        pct(F.col("profit"), F.col("sales")).alias("overall_margin_pct"),
    )


def mode_scorecard(lines: DataFrame) -> DataFrame:
    """Per non-NULL shipping mode: volume, on-time share, mean days, late share, profit."""
    agg = (
        _with_parts(lines.where(F.col("shipping_mode_name").isNotNull()))
        .groupBy("shipping_mode_name")
        .agg(
            _lines_count().alias("n"),
            _count_flag(F.col("is_on_time")).alias("on_time"),
            F.sum(F.col(d.REAL).cast("long")).alias("real_sum"),
            F.count(d.REAL).alias("real_n"),
            F.sum(F.col(d.SCHEDULED).cast("long")).alias("sched_sum"),
            F.count(d.SCHEDULED).alias("sched_n"),
            F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
            _count_flag(F.col("is_late")).alias("late"),
            F.sum("order_profit_per_order").alias("profit"),
            F.sum("order_item_profit_ratio").alias("ratio_sum"),
            F.count("order_item_profit_ratio").alias("ratio_n"),
        )
    )
    return scorecard_from_sums(agg)


def scorecard_from_sums(agg: DataFrame) -> DataFrame:
    """Final mode scorecard from per-mode sums (also used to combine streamed partial sums)."""
    return agg.select(
        "shipping_mode_name",
        F.col("n").cast("long").alias("volume"),
        pct(F.col("on_time"), F.col("n")).alias("on_time_pct"),
        mean_rounded(F.col("real_sum"), F.col("real_n")).alias("avg_actual_days"),
        mean_rounded(F.col("sched_sum"), F.col("sched_n")).alias("avg_scheduled_days"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        pct(F.col("late"), F.col("n")).alias("late_pct"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
        rounded_ratio(F.col("ratio_sum"), F.col("ratio_n"), places=4).alias("avg_profit_ratio"),
    ).orderBy(F.desc("volume"), F.asc("shipping_mode_name"))


def sla_reset_proposal(lines: DataFrame, target: float = 0.9) -> DataFrame:
    """Per shipping mode, the shortest promise in days that at least ``target`` of its lines would keep.

    Lines without real days count in the volume and keep no promise.  All
    steps after the first work on counts per mode and pair of day numbers.
    """
    share = Fraction(target).limit_denominator(10**6)
    real, scheduled, n = F.col(d.REAL), F.col(d.SCHEDULED), F.col("n")
    mode = Window.partitionBy("shipping_mode_name")
    counts = lines.where(F.col("shipping_mode_name").isNotNull()).groupBy(
        "shipping_mode_name", d.REAL, d.SCHEDULED).agg(_lines_count().alias("n"))
    counts = counts.withColumns({
        "volume": F.sum("n").over(mode),
        "kept": F.sum(F.when(real.isNotNull(), n)).over(mode.orderBy(real)),
        "promised": F.when(scheduled.isNotNull(), F.struct(
            F.sum("n").over(Window.partitionBy("shipping_mode_name", d.SCHEDULED)).alias("n"),
            (-scheduled).alias("days"))),
    })
    enough = real.isNotNull() & (F.col("kept") * share.denominator >= F.col("volume") * share.numerator)
    agg = counts.groupBy("shipping_mode_name", "volume").agg(
        (-F.max("promised")["days"]).alias("promised_days"),
        F.sum(F.when(real <= scheduled, n).otherwise(0)).alias("on_time"),
        F.min(F.when(enough, real)).alias("proposed_days"),
        F.min(F.when(enough, F.col("kept"))).alias("kept"),
    )
    return agg.select(
        "shipping_mode_name", "volume", "promised_days", pct(F.col("on_time"), F.col("volume")).alias("on_time_pct"),
        "proposed_days", pct(F.col("kept"), F.col("volume")).alias("proposed_on_time_pct"),
        (F.col("proposed_days") - F.col("promised_days")).alias("change_days"),
    )


def market_performance(lines: DataFrame) -> DataFrame:
    """Per market of the order place: volume, OTIF, mean delay, sales, profit, margin."""
    agg = _with_parts(lines).groupBy("market").agg(
        _lines_count().alias("n"),
        _count_flag(F.col("is_otif")).alias("otif"),
        F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        F.sum("sales").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"),
    )
    return market_from_sums(agg)


def market_from_sums(agg: DataFrame) -> DataFrame:
    """The market view from its sums."""
    return agg.select(
        "market",
        F.col("n").cast("long").alias("volume"),
        pct(F.col("otif"), F.col("n")).alias("otif_rate_pct"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
        pct(F.col("profit"), F.col("sales")).alias("margin_pct"),
    ).orderBy(F.desc("volume"), F.asc_nulls_last("market"))


def category_demand_monthly(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month and product category: lines, units, sales and profit.

    The category is that of the line's product member (``products``: product_card_id
    and category_name), so a line's own spelling never splits a product; a NULL
    category is its own group.  Lines are summed by product before products are
    looked up, so a product on many lines costs no more than another.
    """
    month = [
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month_number"),
        F.date_format("order_date", "MMMM").alias("month_name"),
    ]
    by_product = lines.where(F.col("order_date").isNotNull()).groupBy(*month, "product_card_id").agg(
        _lines_count().alias("n"), F.sum(F.col("order_item_quantity").cast("long")).alias("units"),
        F.sum("sales").alias("sales"), F.sum("order_profit_per_order").alias("profit"),
    )
    return demand_by_category(by_product, products)


def demand_by_category(by_product: DataFrame, products: DataFrame) -> DataFrame:
    """The demand view from sums by month and product."""
    known = by_product.join(products.select("product_card_id", "category_name"), "product_card_id", "left")
    return demand_from_sums(known.groupBy("year", "month_number", "month_name", "category_name").agg(
        F.sum("n").alias("order_lines"), F.sum("units").alias("units_sold"),
        *[F.sum(m).cast("decimal(22,2)").alias(m) for m in ("sales", "profit")]))


def demand_from_sums(agg: DataFrame) -> DataFrame:
    """The demand view from its sums."""
    return agg.select(
        "year", "month_number", "month_name", "category_name",
        F.col("order_lines").cast("long"), "units_sold", "sales", "profit",
    ).orderBy("year", "month_number", F.desc("sales"), F.asc_nulls_first("category_name"))


def route_stats(lines: DataFrame) -> DataFrame:
    """Per route (order market to customer country): count, mean delay and late share."""
    agg = _with_parts(lines).groupBy(
        F.col("market").alias("origin_market"), F.col("customer_country").alias("destination_country")
    ).agg(
        _lines_count().alias("n"),
        F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        _count_flag(F.col("is_late")).alias("late"),
    )
    return routes_from_sums(agg)


def routes_from_sums(agg: DataFrame) -> DataFrame:
    """Route statistics from their sums."""
    return agg.select(
        "origin_market", "destination_country",
        F.col("n").cast("long").alias("shipment_count"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        pct(F.col("late"), F.col("n")).alias("late_pct"),
    )


def route_order() -> list[Column]:
    """Worst mean delay first (NULL last), then origin and destination."""
    return [F.desc_nulls_last("avg_delay_days"), F.asc_nulls_first("origin_market"),
            F.asc_nulls_first("destination_country")]


def problem_routes(lines: DataFrame, min_support: int = 50, limit: int = 20) -> DataFrame:
    """The ``limit`` routes with the highest rounded mean delay among routes with enough lines."""
    return worst_of(route_stats(lines), min_support, limit)


def worst_of(routes: DataFrame, min_support: int = 50, limit: int = 20) -> DataFrame:
    return routes.where(F.col("shipment_count") >= min_support).orderBy(*route_order()).limit(limit)


def segment_profitability(lines: DataFrame) -> DataFrame:
    """Per customer segment: orders, customers, money, margin and late share.

    ``customer_segment`` must be the segment of the line's customer member (the
    customer's first row); a NULL segment is its own group.
    """
    with_seg = _with_parts(lines).withColumnRenamed("customer_segment", "_segment")
    agg = with_seg.groupBy(F.col("_segment").alias("customer_segment")).agg(
        _lines_count().alias("n"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("sales").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"),
        _count_flag(F.col("is_late")).alias("late"),
    )
    return segments_from_sums(agg)


def segments_from_sums(agg: DataFrame) -> DataFrame:
    """The segment view from its sums."""
    return agg.select(
        "customer_segment",
        F.col("orders").cast("long").alias("unique_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
        pct(F.col("profit"), F.col("sales")).alias("margin_pct"),
        rounded_ratio(F.col("sales"), F.col("customers")).alias("avg_sales_per_customer"),
        pct(F.col("late"), F.col("n")).alias("late_pct"),
    ).orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_first("customer_segment"))


def monthly_delivery_trend(lines: DataFrame) -> DataFrame:
    """Per order month: lines, orders, OTIF/late/cancel rates, mean delay, sales, profit."""
    agg = (
        _with_parts(lines.where(F.col("order_date").isNotNull()))
        .groupBy(month_start("order_date").alias("period"))
        .agg(
            _lines_count().alias("n"),
            F.count_distinct("order_id").alias("orders"),
            _count_flag(F.col("is_otif")).alias("otif"),
            _count_flag(F.col("is_late")).alias("late"),
            _count_flag(F.col("is_cancelled")).alias("cancelled"),
            F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
            F.sum("sales").alias("sales"),
            F.sum("order_profit_per_order").alias("profit"),
        )
    )
    return agg.select(
        "period",
        F.col("n").cast("long").alias("order_lines"),
        F.col("orders").cast("long"),
        pct(F.col("otif"), F.col("n")).alias("otif_rate_pct"),
        pct(F.col("late"), F.col("n")).alias("late_delivery_rate_pct"),
        pct(F.col("cancelled"), F.col("n")).alias("cancellation_rate_pct"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_transit_variance_days"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
    ).orderBy("period")


def mode_market_matrix(lines: DataFrame) -> DataFrame:
    """Shipping mode by market: volume, on-time, OTIF and late rates, mean delay."""
    agg = (
        _with_parts(lines.where(F.col("shipping_mode_name").isNotNull()))
        .groupBy("shipping_mode_name", "market")
        .agg(
            _lines_count().alias("n"),
            _count_flag(F.col("is_on_time")).alias("on_time"),
            _count_flag(F.col("is_otif")).alias("otif"),
            _count_flag(F.col("is_late")).alias("late"),
            F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
        )
    )
    return agg.select(
        "shipping_mode_name", "market",
        F.col("n").cast("long").alias("volume"),
        pct(F.col("on_time"), F.col("n")).alias("on_time_pct"),
        pct(F.col("otif"), F.col("n")).alias("otif_rate_pct"),
        pct(F.col("late"), F.col("n")).alias("late_pct"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
    ).orderBy("shipping_mode_name", "market")


def customer_delivery_profile(lines: DataFrame) -> DataFrame:
    """Per customer: lines, orders, late share, sales, profit, first and last order time."""
    agg = _with_parts(lines).groupBy("customer_id").agg(
        _lines_count().alias("n"),
        F.count_distinct("order_id").alias("orders"),
        _count_flag(F.col("is_late")).alias("late"),
        F.sum("sales").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    return agg.select(
        "customer_id",
        F.col("n").cast("long").alias("lines"),
        F.col("orders").cast("long"),
        pct(F.col("late"), F.col("n")).alias("late_pct"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
        "first_order_at", "last_order_at",
    )


def product_delay_ranking(lines: DataFrame, product_names: DataFrame, min_lines: int = 100) -> DataFrame:
    """Products with at least ``min_lines`` lines, ranked by late share (unrounded), highest first.

    Ties go to the lower product_card_id.  The ranking is a distributed dense
    numbering, so even a catalogue of millions of qualifying products is not
    funnelled through one task.
    """
    agg = _with_parts(lines).groupBy("product_card_id").agg(
        _lines_count().alias("n"),
        _count_flag(F.col("is_late")).alias("late"),
        F.sum(F.col("delay_days").cast("long")).alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
    ).where(F.col("n") >= min_lines)
    ranked = dense_sequence(
        agg.withColumn("_neg_share", -(F.col("late").cast("double") / F.col("n"))),
        ["_neg_share", "product_card_id"], "rank",
    )
    named = ranked.join(product_names.select("product_card_id", "product_name"), "product_card_id", "left")
    return named.select(
        "product_card_id", "product_name",
        F.col("n").cast("long").alias("lines"),
        pct(F.col("late"), F.col("n")).alias("late_pct"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        F.col("rank").cast("int"),
    ).orderBy("rank")
