"""Customers over time and place: their own market, and whether they order again.

A few customers may hold a large share of all lines, so both reports reduce
the lines to sums per customer before anything is joined or ordered by
customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontrack.functions import delivery as d
from ontrack.functions.numeric import mean_rounded, pct
from ontrack.operators.dedup import latest_per_key
from ontrack.plans.features import international_flag
from ontrack.sources.tables import written

DAY_SECONDS = 86_400


def current_markets(records: DataFrame) -> DataFrame:
    """Each customer's market by the latest record, as ``destination_market`` (may be NULL)."""
    latest = latest_per_key(records.where(F.col("customer_id").isNotNull()), ["customer_id"],
                            ["updated_at", "customer_market"])
    return latest.select("customer_id", F.col("customer_market").alias("destination_market"))


def cross_market_lanes(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Delivery performance from each order market to the customers' own markets.

    A customer without a record, or whose latest record names no market, has
    the destination NULL; such lines count as domestic.
    """
    sums = {
        "lines": F.count(F.lit(1)), "otif": F.sum(d.is_otif()), "late": F.sum(d.is_late()),
        "delay_sum": F.sum(d.delay_days().cast("long")), "delay_n": F.count(d.delay_days()), "sales": F.sum("sales"),
    }
    per_customer = lines.groupBy("customer_id", F.col("market").alias("origin_market")).agg(
        *[c.alias(n) for n, c in sums.items()])
    lanes = (
        per_customer.join(current_markets(records), "customer_id", "left")
        .groupBy("origin_market", "destination_market")
        .agg(*[F.sum(n).alias(n) for n in sums])
    )
    return lanes.select(
        "origin_market", "destination_market", international_flag().alias("is_international"), "lines",
        pct(F.col("otif"), F.col("lines")).alias("otif_rate_pct"),
        pct(F.col("late"), F.col("lines")).alias("late_pct"),
        mean_rounded(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
    )


def with_customer_market(training: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Training rows whose ``is_international`` compares the order's market with the customer's own."""
    markets = lines.select("order_item_id", "customer_id", F.col("market").alias("origin_market")).join(
        current_markets(records), "customer_id", "left")
    flags = markets.select("order_item_id", international_flag().alias("is_international"))
    return training.drop("is_international").join(flags, "order_item_id")


def reorder_after_late(lines: DataFrame, days: int = 90) -> DataFrame:
    """How often, and how soon, customers order again within ``days`` of a late, cancelled or other order.

    An order's time and customer are those of its first line.  Orders of the
    last ``days`` are left out, since their next order may be yet to come.
    Orders are first counted per customer and minute, so the ordered window
    holds at most one row for each minute of the feed.
    """
    orders = lines.groupBy("order_id").agg(
        F.min(F.struct("src_pos", "customer_id", "order_date")).alias("first"),
        F.max(d.is_late()).alias("late"), F.max(d.is_cancelled()).alias("cancelled"),
    )
    outcome = F.when(F.col("late") == 1, "late").when(F.col("cancelled") == 1, "cancelled").otherwise("other")
    moments = written(
        orders.where(F.col("first.order_date").isNotNull())
        .groupBy("first.customer_id", "first.order_date")
        .agg(*[F.count_if(outcome == o).alias(o) for o in ("late", "cancelled", "other")]), "order_moments")
    last = moments.agg(F.max("order_date")).first()[0]
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    counted = moments.withColumn("wait", F.when(
        F.col("customer_id").isNotNull(), F.timestamp_diff("SECOND", F.col("order_date"), following))
    ).where(F.timestamp_diff("SECOND", F.col("order_date"), F.lit(last and str(last)).cast("timestamp_ntz")) >= days * DAY_SECONDS)
    each = counted.select("wait", F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n")) for o in ("late", "cancelled", "other")
    ])).alias("o")).select("wait", "o.*").where("n > 0")
    again = F.when(F.col("wait") <= days * DAY_SECONDS, F.col("n")).otherwise(0)
    sums = each.groupBy("outcome").agg(
        F.sum("n").alias("orders"), F.sum(again).alias("reordered"), F.sum(again * F.col("wait")).alias("seconds"))
    return sums.select(
        "outcome", "orders", "reordered", pct(F.col("reordered"), F.col("orders")).alias("reorder_pct"),
        mean_rounded(F.coalesce("seconds", F.lit(0)), F.col("reordered") * DAY_SECONDS).alias("avg_days_to_next"),
    )
