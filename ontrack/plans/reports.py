"""Reports built on the KPIs, the allowed-value domains, published views and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.functions.times import month_start
from ontrack.plans import kpis
from ontrack.sources import versioned

VIEW_NAMES = {
    "vw_kpi_summary": "kpi_summary",
    "vw_shipping_mode_scorecard": "mode_scorecard",
    "vw_market_performance": "market_performance",
    "vw_category_demand_monthly": "category_demand_monthly",
    "vw_top_problem_routes": "problem_routes",
    "vw_customer_segment_profitability": "segment_profitability",
}

# How each view is ordered; files do not keep row order, so readers sort again.
def view_order(name: str) -> list:
    orders = {
        "vw_kpi_summary": [],
        "vw_shipping_mode_scorecard": [F.desc("volume"), F.asc("shipping_mode_name")],
        "vw_market_performance": [F.desc("volume"), F.asc_nulls_last("market")],
        "vw_category_demand_monthly": ["year", "month_number", F.desc("sales"), F.asc_nulls_first("category_name")],
        "vw_top_problem_routes": kpis.route_order(),
        "vw_customer_segment_profitability": [F.desc_nulls_last("total_profit"), F.asc_nulls_first("customer_segment")],
    }
    return orders[name]

DOMAINS = ["shipping_modes", "segments", "categories", "markets", "payment_types"]


def kpi_target_gap(summary: DataFrame, target_pct: float = 10.0) -> DataFrame:
    """Late-delivery rate, the target, and their difference (NULL when the rate is NULL)."""
    rate = F.col("late_delivery_rate_pct")
    gap = (rate.cast("decimal(12,2)") - F.lit(target_pct).cast("decimal(12,2)")).cast("double")
    return summary.select(rate, F.lit(float(target_pct)).alias("target_pct"), gap.alias("gap_pct"))


# Attributes of a line: dimension, its key, its column, and the fact's key.
_MEMBER_COLUMNS = {
    "shipping_mode_name": ("dim_shipping_mode", "shipping_mode_key", "shipping_mode_name", "shipping_mode_key"),
    "market": ("dim_geography", "geography_key", "market", "order_geography_key"),
    "customer_country": ("dim_geography", "geography_key", "country", "customer_geography_key"),
    "customer_id": ("dim_customer", "customer_key", "customer_id", "customer_key"),
    "customer_segment": ("dim_customer", "customer_key", "customer_segment", "customer_key"),
    "category_name": ("dim_product", "product_key", "category_name", "product_key"),
    "order_date": ("dim_date", "date_key", "full_date", "order_date_key"),
}


def star_lines(star: dict[str, DataFrame], *attributes: str) -> DataFrame:
    """Fact lines of the published star with the named ``attributes`` of their dimension members.

    Joins only the dimensions that hold them (left joins: a line is never lost).
    """
    members: dict[tuple[str, str, str], list] = {}
    for attribute in attributes:
        table, key, column, own = _MEMBER_COLUMNS[attribute]
        members.setdefault((table, key, own), []).append(F.col(column).alias(attribute))
    lines = star["fact_orders"]
    for (table, key, own), columns in members.items():
        lines = lines.join(star[table].select(F.col(key).alias(own), *columns), own, "left")
    return lines


def kpi_views(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six KPI views over the star, each with the dimensions it reads."""
    return {
        "vw_kpi_summary": kpis.kpi_summary(star_lines(star)),
        "vw_shipping_mode_scorecard": kpis.mode_scorecard(star_lines(star, "shipping_mode_name")),
        "vw_market_performance": kpis.market_performance(star_lines(star, "market")),
        "vw_category_demand_monthly": kpis.category_demand_monthly(
            star_lines(star, "order_date").withColumnRenamed("product_key", "product_card_id"),
            star["dim_product"].select(F.col("product_key").alias("product_card_id"), "category_name")),
        "vw_top_problem_routes": kpis.problem_routes(star_lines(star, "market", "customer_country")),
        "vw_customer_segment_profitability": kpis.segment_profitability(
            star_lines(star, "customer_id", "customer_segment")),
    }


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Register (or replace) each view under its name; one row per view with its row count."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    frames = [
        spark.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count")
        for name in views
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def domain_values(star: dict[str, DataFrame]) -> DataFrame:
    """Sorted distinct non-NULL values of the five scoring domains, with 1-based ordinals.

    Values are compared exactly and ordered by code point (Spark compares
    strings as UTF-8 bytes, which orders them by code point).
    """
    sources = [
        ("shipping_modes", star["dim_shipping_mode"], "shipping_mode_name"),
        ("segments", star["dim_customer"], "customer_segment"),
        ("categories", star["dim_product"], "category_name"),
        ("markets", star["dim_geography"], "market"),
        ("payment_types", star["fact_orders"], "payment_type"),
    ]
    values = None
    for domain, df, col in sources:
        part = df.select(F.lit(domain).alias("domain"), F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
        values = part if values is None else values.unionByName(part)
    w = Window.partitionBy("domain").orderBy("value")
    return values.withColumn("ordinal", F.row_number().over(w).cast("int"))


def domains_object(values: DataFrame) -> DataFrame:
    """One row, one JSON text: an object of the five domains, each an array in ordinal order."""
    lists = values.groupBy("domain").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "value"))).alias("_items")
    ).select("domain", F.transform("_items", lambda s: s["value"]).alias("values"))
    fields = [
        F.coalesce(F.max(F.when(F.col("domain") == d, F.col("values"))), F.array().cast("array<string>")).alias(d)
        for d in DOMAINS
    ]
    return lists.agg(*fields).select(F.to_json(F.struct(*DOMAINS)).alias("value"))


def write_domains_json(values: DataFrame, path: str) -> None:
    """Write the domain lists as one JSON object in a single text file under ``path``."""
    domains_object(values).coalesce(1).write.mode("errorifexists").text(path)


def read_domains_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON object back as (domain, value, ordinal) rows."""
    schema = ", ".join(f"{d} array<string>" for d in DOMAINS)
    obj = spark.read.schema(schema).json(path)
    parts = None
    for d in DOMAINS:
        part = obj.select(F.lit(d).alias("domain"), F.posexplode(d).alias("pos", "value")).select(
            "domain", "value", (F.col("pos") + 1).cast("int").alias("ordinal"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def top_category_trend(category_monthly: DataFrame, top_n: int = 8) -> DataFrame:
    """Monthly sales of the ``top_n`` non-NULL categories with the highest total sales."""
    named = category_monthly.where(F.col("category_name").isNotNull())
    top = (
        named.groupBy("category_name").agg(F.sum("sales").alias("_total"))
        .orderBy(F.desc("_total"), F.asc("category_name")).limit(top_n).select("category_name")
    )
    return (
        named.join(top, "category_name", "left_semi")
        .select(F.make_date("year", "month_number", F.lit(1)).alias("period"), "category_name", "sales")
        .orderBy("period", "category_name")
    )


def worst_routes(route_stats: DataFrame, min_support: int = 50, limit: int = 15) -> DataFrame:
    """The first ``limit`` problem routes, ranked and labelled ``origin → destination``."""
    top = route_stats.where(F.col("shipment_count") >= min_support).orderBy(*kpis.route_order()).limit(limit)
    w = Window.orderBy(*kpis.route_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.concat("origin_market", F.lit(" → "), "destination_country").alias("route"),
        "origin_market", "destination_country", "shipment_count", "avg_delay_days", "late_pct",
    ).orderBy("rank")


def markets_by_otif(market_performance: DataFrame) -> DataFrame:
    """Markets ranked from the lowest OTIF rate up; NULL rates last, ties by market."""
    order = [F.asc_nulls_last("otif_rate_pct"), F.asc_nulls_last("market")]
    return market_performance.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "market", "volume", "otif_rate_pct", "avg_delay_days", "total_sales", "total_profit", "margin_pct",
    ).orderBy("rank")


def export_snapshots(spark: SparkSession, views: dict[str, DataFrame], values: DataFrame, root: str) -> DataFrame:
    """Write every view to its own Parquet folder plus the domains JSON, as one new published version.

    Readers of ``root`` see the old snapshot set until the new one is complete.
    Returns one row per view with the number of rows written.
    """
    version, folder = versioned.new_version(root)
    for name, df in views.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    write_domains_json(values, f"{folder}/dim_values")
    versioned.publish(spark, root, version)
    frames = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("view_name"), "rows")
        for name in views
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_view(spark: SparkSession, name: str, source: str = "live", snapshot_root: str | None = None) -> DataFrame:
    """A view's rows, live from the registered view or from the newest snapshot, in the view's order."""
    if name not in VIEW_NAMES:
        raise ValueError(f"unknown view {name!r}; known views: {sorted(VIEW_NAMES)}")
    if source == "live":
        df = spark.table(name)
    elif source == "snapshot":
        folder = versioned.latest(snapshot_root, spark) if snapshot_root else None
        if folder is None:
            raise FileNotFoundError(f"no snapshot published under {snapshot_root!r}")
        df = spark.read.parquet(f"{folder}/{name}")
    else:
        raise ValueError("source must be 'live' or 'snapshot'")
    order = view_order(name)
    return df.orderBy(*order) if order else df
