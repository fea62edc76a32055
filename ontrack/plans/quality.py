"""Feed validation, quarantine and feed-health reports.

Rows sharing a ``src_pos`` are identical copies (a file chunk delivered
twice).  Validation therefore aggregates by ``src_pos`` first -- one shuffle
with map-side partial counts, so a copy repeated in a third of the feed costs
one row per task -- evaluates the rules once per distinct row, and expands
the copies again only where a row is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.functions import delivery as d
from ontrack.functions.delivery import KNOWN_STATUSES
from ontrack.functions.numeric import pct
from ontrack.operators.dedup import first_per_key
from ontrack.functions.times import micros_between, month_start, parse_feed_time, utc_wall_clock
from ontrack.sources.tables import written

RULES = [
    "bad_order_date", "bad_shipping_date", "unknown_delivery_status", "missing_shipping_mode",
    "missing_real_days", "bad_quantity", "repeated_row",
]
_CONTENT_RULES = RULES[:-1]
_DAY_MICROS = 86_400_000_000
_COPY_CHUNK = 100_000
_BROADCAST_ROWS = 5_000_000


def _rule_checks(raw: DataFrame) -> dict[str, Column]:
    """Rule name -> condition that the row breaks it (never NULL)."""
    status = F.col("delivery_status")
    return {
        "bad_order_date": parse_feed_time("order_date_dateorders").isNull(),
        "bad_shipping_date": parse_feed_time("shipping_date_dateorders").isNull(),
        "unknown_delivery_status": status.isNull() | ~status.isin(*KNOWN_STATUSES),
        "missing_shipping_mode": F.col("shipping_mode").isNull(),
        "missing_real_days": F.col("days_for_shipping_real").isNull(),
        "bad_quantity": F.coalesce(F.col("order_item_quantity") < 1, F.lit(False)),
    }


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per src_pos with ``copies`` (its number of copies) and the broken content rules."""
    checks = _rule_checks(raw)
    per_row = raw.select(
        "src_pos", "order_item_id",
        *[c.alias(f"_r_{n}") for n, c in checks.items()],
    )
    return per_row.groupBy("src_pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("order_item_id").alias("order_item_id"),
        *[F.max(F.col(f"_r_{n}")).alias(f"_r_{n}") for n in checks],
    )


def _base_reasons() -> Column:
    arr = F.array(*[F.when(F.col(f"_r_{n}"), F.lit(n)) for n in _CONTENT_RULES])
    return F.filter(arr, lambda x: x.isNotNull())


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per input row breaking a rule: src_pos, order_item_id and sorted rule names.

    Every copy after the first of a repeated row breaks ``repeated_row`` (on
    top of whatever its content breaks).  Copies are regenerated in chunks
    that are spread over tasks, so a hugely repeated row is not emitted by one task.
    """
    rows = distinct_rows(raw).withColumn("_base", _base_reasons()).where(
        (F.col("copies") > 1) | (F.size("_base") > 0)
    )
    # Chunk c covers copy numbers c*CHUNK+1 .. min((c+1)*CHUNK, copies).
    chunks = rows.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / _COPY_CHUNK).cast("long")))
    )
    chunks = chunks.repartition("src_pos", "_chunk")
    copies = chunks.withColumn(
        "_copy",
        F.explode(F.sequence(
            F.col("_chunk") * _COPY_CHUNK + 1,
            F.least(F.col("_chunk") * _COPY_CHUNK + _COPY_CHUNK, F.col("copies")),
        )),
    )
    reasons = F.array_sort(F.when(
        F.col("_copy") > 1, F.array_union(F.col("_base"), F.array(F.lit("repeated_row")))
    ).otherwise(F.col("_base")))
    return (
        copies.select("src_pos", "order_item_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """The rows passed on: one copy of every distinct row that breaks no content rule.

    Only rows that have copies are shuffled whole, as long as a broadcast can tell them from the others.
    """
    checks = _rule_checks(raw)
    broken = F.lit(False)
    for c in checks.values():
        broken = broken | c
    passed = raw.where(~broken)
    repeated = written(passed.groupBy(F.col("src_pos").alias("_pos")).count().where("count > 1").select("_pos"), "repeated_rows")
    if repeated.count() > _BROADCAST_ROWS:
        return first_per_key(passed, ["src_pos"], ["src_pos"])
    is_repeated = F.col("src_pos").eqNullSafe(F.col("_pos"))
    once = passed.join(F.broadcast(repeated), is_repeated, "left_anti")
    return once.unionByName(first_per_key(passed.join(F.broadcast(repeated), is_repeated, "left_semi"), ["src_pos"], ["src_pos"]))


def quality_report(raw: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Counts of rows per rule, clean rows, all rows, resent lines and late arrivals."""
    rows = distinct_rows(raw)
    content_broken = F.lit(False)
    for n in _CONTENT_RULES:
        content_broken = content_broken | F.col(f"_r_{n}")
    per_rule = rows.agg(
        F.sum("copies").alias("rows"),
        *[F.sum(F.when(F.col(f"_r_{n}"), F.col("copies"))).alias(n) for n in _CONTENT_RULES],
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        F.count_if(~content_broken).alias("clean_rows"),
    )
    resent = (
        rows.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_versions"))
        .agg(F.count_if(F.col("_versions") >= 2).alias("resent_lines"))
    )
    shipped = parse_feed_time("shipping_date_dateorders")
    late = raw.agg(F.count_if(
        shipped.isNotNull()
        & (micros_between(shipped, utc_wall_clock("extracted_at")) > F.lit(late_after_days * _DAY_MICROS))
    ).alias("late_arrivals"))
    measures = ["rows", *RULES, "clean_rows"]
    stacked = per_rule.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("rows"))
        for m in measures
    ])).alias("m")).select("m.*")
    extra = resent.select(F.lit("resent_lines").alias("measure"), F.col("resent_lines").cast("long").alias("rows"))
    extra2 = late.select(F.lit("late_arrivals").alias("measure"), F.col("late_arrivals").cast("long").alias("rows"))
    return stacked.unionByName(extra).unionByName(extra2)


def resent_lines(raw: DataFrame) -> DataFrame:
    """Order lines sent in two or more versions (distinct src_pos), first against latest."""
    tracked = F.struct("src_pos", "delivery_status", "order_item_quantity", "sales")
    agg = raw.groupBy("order_item_id").agg(
        F.count_distinct("src_pos").alias("versions"),
        F.min_by(tracked, "src_pos").alias("first"),
        F.max_by(tracked, F.struct("extracted_at", "src_pos")).alias("latest"),
    ).where(F.col("versions") >= 2)
    return agg.select(
        "order_item_id",
        F.col("versions").cast("long"),
        F.col("first.src_pos").alias("first_src_pos"),
        F.col("latest.src_pos").alias("latest_src_pos"),
        F.col("first.delivery_status").alias("first_status"),
        F.col("latest.delivery_status").alias("latest_status"),
        (~F.col("first.delivery_status").eqNullSafe(F.col("latest.delivery_status"))).alias("status_changed"),
        (~F.col("first.order_item_quantity").eqNullSafe(F.col("latest.order_item_quantity"))).alias("quantity_changed"),
        (~F.col("first.sales").eqNullSafe(F.col("latest.sales"))).alias("sales_changed"),
    )


def extraction_lag_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct lines per (extraction month, lag bucket) of shipping-to-extraction days."""
    extracted = utc_wall_clock("extracted_at")
    shipped = parse_feed_time("shipping_date_dateorders")
    lag = F.floor(micros_between(shipped, extracted) / F.lit(_DAY_MICROS))
    bucket = (
        F.when(shipped.isNull(), "unknown")
        .when(lag <= 1, "0-1")
        .when(lag <= 14, "2-14")
        .when(lag <= 60, "15-60")
        .otherwise("61+")
    )
    return (
        raw.select(month_start(extracted).alias("extract_month"), bucket.alias("lag_bucket"), "order_item_id")
        .groupBy("extract_month", "lag_bucket")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"),
             F.count_distinct("order_item_id").cast("long").alias("distinct_lines"))
        .orderBy("extract_month", "lag_bucket")
    )


def arrives_within(lateness_days: int) -> Column:
    """Whether a staged row has an order time and arrives by the end of the order day plus the lateness."""
    deadline = F.date_add(F.to_date("order_date"), 1 + lateness_days).cast("timestamp_ntz")
    return F.col("order_date").isNotNull() & (utc_wall_clock("extracted_at") < deadline)


def late_arrival_revision(staged: DataFrame, lateness_days: int = 30) -> DataFrame:
    """How each order day's late rate moves once rows beyond the allowed lateness are admitted.

    Each line counts once on either side, by its earliest admitted row.  Both
    rows are found in one aggregate, so repeated lines shrink before the shuffle.
    """
    row = F.struct("extracted_at", "src_pos", F.to_date("order_date").alias("day"), d.is_late().alias("late"))
    earliest = staged.where(F.col("order_date").isNotNull()).groupBy("order_item_id").agg(
        F.min(F.when(arrives_within(lateness_days), row)).alias("timely"), F.min(row).alias("any"))
    sides = F.explode(F.array(*[
        F.struct(F.col(f"{c}.day").alias("order_day"), F.col(f"{c}.late").alias("late"), F.lit(c).alias("side"))
        for c in ("timely", "any")
    ]))
    days = earliest.select(sides.alias("s")).where("s.order_day IS NOT NULL").groupBy("s.order_day").agg(*[
        f.alias(f"{side}_{name}") for side in ("timely", "any") for name, f in {
            "lines": F.count_if(F.col("s.side") == side),
            "late": F.count_if((F.col("s.side") == side) & (F.col("s.late") == 1))}.items()
    ])
    rates = days.select(
        "order_day", F.col("timely_lines").alias("lines"),
        pct(F.col("timely_late"), F.col("timely_lines")).alias("late_pct"),
        F.col("any_lines").alias("all_lines"), pct(F.col("any_late"), F.col("any_lines")).alias("all_late_pct"),
    )
    return rates.withColumn("late_pct_change", F.round(F.col("all_late_pct") - F.col("late_pct"), 2))
