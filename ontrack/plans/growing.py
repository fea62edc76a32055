"""KPI views that grow with each increment of the feed.

An order line counts once, by its first row.  Each increment stores what it
changes: a line that is new adds to the sums, and one whose earlier row turns
up late also takes back what its former row had added.  The views are made from
the stored sums, so the earlier feed is never read again; of earlier lines, a
few narrow columns are looked up for those that the increment holds again.

Everything an increment adds lies in one folder and counts from the moment its
marker exists.  A stop midway therefore leaves no trace, and an increment that
is taken in again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontrack import schemas
from ontrack.functions import delivery as d
from ontrack.operators.dedup import first_per_key
from ontrack.operators.key_marks import mark_known
from ontrack.plans import kpis
from ontrack.sources import fs, versioned

_LINE = [
    "order_item_id", "src_pos", "order_id", "customer_id", "product_card_id", "order_date", "shipping_mode_name", "market", "customer_country",
    "delivery_status", d.REAL, d.SCHEDULED, "order_item_quantity", "sales", "order_profit_per_order", "order_item_profit_ratio",
]
CHANGES = T.StructType([*[schemas.STAGED[c] for c in _LINE], T.StructField("sign", T.IntegerType())])
# The sums are kept by what the views are grouped by.
_GRAINS = {
    "flow": ["shipping_mode_name", "market", "customer_country"],
    "demand": ["year", "month_number", "month_name", "product_card_id"],
    "order": ["customer_id", "order_id"],
}
_KEYS = [k for keys in _GRAINS.values() for k in keys]


_LONG, _MONEY = T.LongType(), T.DecimalType(38, 4)
_MEASURES = {
    **dict.fromkeys(("n", "on_time", "otif", "late", "cancelled", "delay_sum", "delay_n", "delay_squares"), _LONG),
    **dict.fromkeys(("real_sum", "real_n", "sched_sum", "sched_n", "units", "ratio_n"), _LONG),
    **dict.fromkeys(("sales", "profit", "ratio_sum"), _MONEY),
}
SUMS = T.StructType([
    T.StructField("grain", T.StringType()),
    *[schemas.STAGED[k] if k in schemas.STAGED.fieldNames() else T.StructField(k, T.StringType() if k == "month_name" else T.IntegerType()) for k in _KEYS],
    *[T.StructField(name, kind) for name, kind in _MEASURES.items()],
])
# What an increment adds to the headline KPIs: one row.
TOTALS = T.StructType([T.StructField("orders", _LONG), *[T.StructField(name, kind) for name, kind in _MEASURES.items()]])
# The first row of each product and customer says which category or segment its lines belong to.
MEMBERS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", _LONG), T.StructField("src_pos", _LONG), T.StructField("label", T.StringType()),
])


def _measured() -> dict[str, Column]:
    """What a line adds to each sum."""
    delay, real, scheduled = d.delay_days().cast("long"), F.col(d.REAL).cast("long"), F.col(d.SCHEDULED).cast("long")
    given = lambda c: F.when(c.isNotNull(), 1).otherwise(0)
    ratio = F.col("order_item_profit_ratio")
    return {
        "n": F.lit(1), "on_time": d.is_on_time(), "otif": d.is_otif(), "late": d.is_late(), "cancelled": d.is_cancelled(),
        "delay_sum": delay, "delay_n": given(delay), "delay_squares": delay * delay, "real_sum": real, "real_n": given(real),
        "sched_sum": scheduled, "sched_n": given(scheduled), "units": F.col("order_item_quantity").cast("long"),
        "sales": F.col("sales"), "profit": F.col("order_profit_per_order"), "ratio_sum": ratio, "ratio_n": given(ratio),
    }


def _totals() -> list[Column]:
    return [F.sum(m).cast(kind).alias(m) for m, kind in _MEASURES.items()]


def _sums(changes: DataFrame) -> DataFrame:
    """Sums of all grains over lines with a ``sign``: 1 adds a line, -1 takes it back."""
    measured = changes.withColumns({
        "year": F.year("order_date"), "month_number": F.month("order_date"), "month_name": F.date_format("order_date", "MMMM"),
    }).select(*_KEYS, *[(F.col("sign") * c).alias(m) for m, c in _measured().items()])
    grains = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), *[(F.col(k) if k in keys else F.lit(None).cast(SUMS[k].dataType)).alias(k) for k in _KEYS])
        for g, keys in _GRAINS.items()]))
    return measured.select(grains.alias("g"), *_MEASURES).groupBy("g").agg(*_totals()).select("g.*", *_MEASURES)


def _held_again(earlier: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """Earlier rows whose ``key`` may occur in ``rows``, found without shuffling the others."""
    return mark_known(earlier, [key], rows.select(key), "_held").where("_held").drop("_held")


class GrowingViews:
    """The KPI views of one feed, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def increments(self) -> list[str]:
        """Names of the increments that count, in the order of their names."""
        return fs.list_names(self.spark, f"{self.root}/taken")

    def _read(self, table: str, schema: T.StructType, folders: Sequence[str] | None = None) -> DataFrame:
        found = folders if folders is not None else self._folders()
        paths = [f"{f}/{table}" for f in found]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _folders(self) -> list[str]:
        return [fs.read_text(self.spark, f"{self.root}/taken/{n}") for n in self.increments()]

    def take(self, name: str, staged: DataFrame) -> None:
        """Take in an increment of the staged feed, unless one of that name was taken already."""
        if name in self.increments():
            return
        before = self._folders()
        _, folder = versioned.new_version(self.root)
        new = first_per_key(staged.select(_LINE), ["order_item_id"], ["src_pos"])
        if before:
            known = _held_again(self._read("changes", CHANGES, before).where("sign = 1"), "order_item_id", staged)
            old = first_per_key(known, ["order_item_id"], ["src_pos"])
            former = F.struct(*_LINE).alias("former")
            both = new.select("order_item_id", F.struct(*_LINE).alias("line")).join(old.select("order_item_id", former), "order_item_id", "left")
            both = both.where(F.col("former").isNull() | (F.col("line.src_pos") < F.col("former.src_pos")))
            signed = F.array_compact(F.array(
                F.struct(F.lit(1).alias("sign"), "line"), F.when(F.col("former").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("former").alias("line")))))
            changes = both.select(F.explode(signed).alias("c")).select("c.sign", "c.line.*")
        else:
            changes = new.withColumn("sign", F.lit(1))
        changes.write.parquet(f"{folder}/changes")
        _sums(self._read("changes", CHANGES, [folder])).write.parquet(f"{folder}/sums")
        members = F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(label).alias("label"))
            for kind, key, label in (("product", "product_card_id", "category_name"), ("customer", "customer_id", "customer_segment"))]))
        firsts = first_per_key(staged.select(members.alias("m"), "src_pos").select("m.*", "src_pos"), ["kind", "id"], ["src_pos"])
        firsts.select(MEMBERS.fieldNames()).write.parquet(f"{folder}/members")
        self._added_totals(before, folder).write.parquet(f"{folder}/totals")
        self._headline([*before, folder]).write.parquet(f"{folder}/headline")
        fs.create_text(self.spark, f"{self.root}/taken/{name}", folder)

    def _added_totals(self, before: Sequence[str], folder: str) -> DataFrame:
        """What the increment in ``folder`` adds to the headline KPIs; an order counts while it has lines."""
        added = self._read("sums", SUMS, [folder])
        orders = lambda sums: sums.where("grain = 'order' AND order_id IS NOT NULL").select("order_id", "n")
        own = orders(added)
        earlier = _held_again(orders(self._read("sums", SUMS, before)), "order_id", own) if before else own.limit(0)
        lines = own.select("order_id", F.lit(0).alias("then"), F.col("n").alias("change")).unionByName(
            earlier.select("order_id", F.col("n").alias("then"), F.lit(0).alias("change")))
        # Orders that only look like those of this increment have no change, and so count nothing.
        sums = lines.groupBy("order_id").agg(F.sum("then").alias("then"), (F.sum("then") + F.sum("change")).alias("now"))
        counted = sums.agg((F.count_if(F.col("now") > 0) - F.count_if(F.col("then") > 0)).alias("orders"))
        return counted.crossJoin(added.where("grain = 'flow'").agg(*_totals()))

    def _headline(self, folders: Sequence[str] | None = None) -> DataFrame:
        n, total, squares = F.col("delay_n"), F.col("delay_sum").cast("double"), F.col("delay_squares")
        agg = self._read("totals", TOTALS, folders).agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), *_totals())
        return kpis.summary_from_sums(agg.withColumn("delay_sd", F.when(n > 0, F.sqrt(n * squares - total * total) / n)))

    def history(self) -> DataFrame:
        """The headline KPIs as they stood after each increment, with its name in ``increment``."""
        found = [
            self.spark.read.parquet(f"{folder}/headline").select(F.lit(name).alias("increment"), "*")
            for name, folder in zip(self.increments(), self._folders(), strict=True)]
        return reduce(DataFrame.unionByName, found)

    def views(self) -> dict[str, DataFrame]:
        """All six KPI views over everything taken in so far, from the stored sums."""
        sums = self._read("sums", SUMS)

        def by(grain: str, *keys: str) -> DataFrame:
            return sums.where(F.col("grain") == grain).groupBy(*keys).agg(*_totals()).where("n > 0")

        firsts = first_per_key(self._read("members", MEMBERS), ["kind", "id"], ["src_pos"])
        label = lambda kind, key, name: firsts.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("label").alias(name))
        demand = by("demand", *_GRAINS["demand"]).where("year IS NOT NULL")
        orders = by("order", *_GRAINS["order"]).join(label("customer", "customer_id", "customer_segment"), "customer_id", "left")
        segments = orders.groupBy("customer_segment").agg(
            F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
            *[F.sum(m).alias(m) for m in ("n", "late", "sales", "profit")])
        routes = by("flow", "market", "customer_country").withColumnsRenamed({"market": "origin_market", "customer_country": "destination_country"})
        return {
            "vw_kpi_summary": self._headline(),
            "vw_shipping_mode_scorecard": kpis.scorecard_from_sums(by("flow", "shipping_mode_name").where("shipping_mode_name IS NOT NULL")),
            "vw_market_performance": kpis.market_from_sums(by("flow", "market")),
            "vw_category_demand_monthly": kpis.demand_by_category(demand, label("product", "product_card_id", "category_name")),
            "vw_top_problem_routes": kpis.worst_of(kpis.routes_from_sums(routes)),
            "vw_customer_segment_profitability": kpis.segments_from_sums(segments),
        }
