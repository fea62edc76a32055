"""List prices of products over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _new_run(order: Window) -> Column:
    """1 on rows whose price differs from the row before them, and on the first row."""
    same = F.col("product_price").eqNullSafe(F.lag("product_price").over(order))
    return F.when((F.row_number().over(order) > 1) & same, 0).otherwise(1)


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of each longest run of equal prices among the rows of ``keys``, in order of ``start``."""
    order = Window.partitionBy(*keys).orderBy("start")
    numbered = rows.withColumn("new", _new_run(order)).withColumn("run", F.sum("new").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.first("product_price").alias("product_price"), F.min("start").alias("start"),
        *[F.sum(c).alias(c) for c in ("lines", "units", "sales")],
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Every period in which a product kept one list price, with what was sold in it.

    Runs are found within each product's days first and then joined across
    days, so a product on a third of all lines is still spread over its days.
    """
    sold = lines.where(F.col("order_date").isNotNull()).select(
        "product_card_id", F.to_date("order_date").alias("day"), "product_price",
        F.struct("order_date", "src_pos", "order_item_id").alias("start"),
        F.lit(1).cast("long").alias("lines"), F.col("order_item_quantity").cast("long").alias("units"), "sales",
    )
    periods = _runs(_runs(sold, ["product_card_id", "day"]).drop("run", "day"), ["product_card_id"])
    following = F.lead("start.order_date").over(Window.partitionBy("product_card_id").orderBy("run"))
    return periods.select(
        "product_card_id", F.col("run").cast("int").alias("period"), "product_price",
        F.col("start.order_date").alias("valid_from"), following.alias("valid_to"),
        "lines", "units", F.col("sales").cast("decimal(22,2)").alias("sales"),
    )
