"""Delivery runs that orders on the same lane could share without breaking a promise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.functions import delivery as d
from ontrack.operators.dedup import first_per_key

LANE = ["order_city", "order_state", "order_country", "customer_city", "customer_state", "customer_country"]


def fewest_days(windows: str) -> Column:
    """The fewest days that touch each window of an array of (due, placed), sorted by due day.

    A run is put off until the due day of the first window that no earlier run
    has touched.
    """
    none = F.struct(F.lit(None).cast("date").alias("run"), F.lit(0).cast("long").alias("runs"))
    return F.aggregate(windows, none, lambda done, w: F.when(
        done["run"].isNull() | (w["placed"] > done["run"]),
        F.struct(w["due"].alias("run"), (done["runs"] + 1).alias("runs")),
    ).otherwise(done))["runs"]


def consolidate_shipments(lines: DataFrame) -> DataFrame:
    """Per lane: orders, days with a promise to keep, and the fewest delivery days that keep all promises.

    A lane is a pair of places, from the order's to the customer's.  An order
    is described by its first line and may arrive on any day from the order to
    the promised one.  Cancelled orders and those without a time are left out.
    Of the orders due on one day only the last placed matters, so a lane is
    reduced to one row per day before its days are put in order.
    """
    orders = first_per_key(lines.select("order_id", "src_pos", "order_date", d.SCHEDULED, d.STATUS, *LANE), ["order_id"], ["src_pos"])
    placed = F.to_date("order_date")
    due = F.date_add(placed, F.greatest(F.coalesce(d.SCHEDULED, F.lit(0)), F.lit(0)))
    days = (
        orders.where(F.col("order_date").isNotNull() & ~F.col(d.STATUS).eqNullSafe(d.CANCELED))
        .groupBy(*LANE, due.alias("due")).agg(F.count(F.lit(1)).alias("orders"), F.max(placed).alias("placed"))
    )
    lanes = days.groupBy(*LANE).agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("planned_days"),
        F.sort_array(F.collect_list(F.struct("due", "placed"))).alias("windows"))
    return lanes.select(*LANE, "orders", "planned_days", fewest_days("windows").alias("needed_days"))
