"""Model inputs: labels, the training set, the seeded split, scaling, encoding and request checks."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.functions.delivery import DELIVERED_STATUSES, LATE
from ontrack.functions.numeric import pct
from ontrack.operators.dedup import first_per_key
from ontrack.operators.sequence import dense_sequence
from ontrack.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

UNKNOWN = "UNKNOWN"

# Inclusive bounds a scoring request's numbers must respect.
REQUEST_BOUNDS = {
    "days_for_shipping_scheduled": (0, 10),
    "order_item_quantity": (1, 50),
    "sales": (0, 10000),
    "order_profit_per_order": (-500, 2000),
    "order_item_discount_rate": (0, 1),
    "order_month": (1, 12),
    "order_day_of_week": (1, 7),
    "is_international": (0, 1),
}
# Request column -> allowed-value domain.
REQUEST_DOMAINS = {
    "shipping_mode_name": "shipping_modes",
    "customer_segment": "segments",
    "category_name": "categories",
    "origin_market": "markets",
    "payment_type": "payment_types",
}


def late_label(lines: DataFrame) -> DataFrame:
    """Delivered lines (exact status among late, advance, on time) with ``is_late``."""
    return lines.where(F.col("delivery_status").isin(*DELIVERED_STATUSES)).select(
        "order_item_id", "delivery_status",
        F.when(F.col("delivery_status") == LATE, 1).otherwise(0).alias("is_late"),
    )


def international_flag(origin: str = "origin_market", destination: str = "destination_market") -> Column:
    """1 when both markets are known and differ, else 0 (also when either is NULL)."""
    return F.when(F.col(origin) != F.col(destination), 1).otherwise(0)


def cross_market_flag(denorm: DataFrame) -> DataFrame:
    return denorm.select("order_item_id", "origin_market", "destination_market",
                         international_flag().alias("is_international"))


def training_set(denorm: DataFrame) -> DataFrame:
    """Delivered lines of the flattened star as 15 features plus the late label."""
    rows = denorm.where(F.col("delivery_status").isin(*DELIVERED_STATUSES))
    return rows.select(
        "order_item_id",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_FEATURES],
        "days_for_shipping_scheduled", "order_item_quantity", "sales", "order_profit_per_order",
        "order_item_discount_rate", "order_item_discount", "order_day_of_week", "order_month", "order_quarter",
        international_flag().alias("is_international"),
        F.when(F.col("delivery_status") == LATE, 1).otherwise(0).alias("is_late"),
    )


def class_balance(training: DataFrame) -> DataFrame:
    agg = training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_late") == 1).alias("late_rows"),
        F.count_if(F.col("is_late") == 0).alias("on_time_rows"),
        F.sum("is_international").alias("_intl"),
    )
    return agg.select(
        F.col("rows").cast("long"), F.col("late_rows").cast("long"), F.col("on_time_rows").cast("long"),
        pct(F.col("late_rows"), F.col("rows")).alias("late_pct"),
        pct(F.col("_intl"), F.col("rows")).alias("international_pct"),
    )


def class_weights(training: DataFrame, label: str = "is_late") -> DataFrame:
    """Balanced weights per class: all rows ÷ (2 × rows of the class)."""
    counts = training.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the window over the class counts stays tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        label, F.col("rows").cast("long"),
        (total.cast("double") / (F.col("rows") * 2)).alias("weight"),
    ).orderBy(label)


def split_hash(seed: int, key: str = "order_item_id") -> Column:
    """Seeded pseudo-random 60-bit number of a key: the first 15 hex digits of md5('seed:key')."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def stratified_split(training: DataFrame, seed: int = 42, test_share: float = 0.2, label: str = "is_late",
                     key: str = "order_item_id") -> DataFrame:
    """Exactly round(test_share × n) rows of each class are 'test' (half rounded up), the rest 'train'.

    Rows are ordered within their class by a seeded hash of the key, so the
    split depends only on the seed, the keys and the class sizes: never on row
    order, partitioning or cluster size.  The ordering is a distributed dense
    numbering (no single-task window over the rows).
    """
    share = Fraction(test_share).limit_denominator(10**6)
    h = training.select(key, label, split_hash(seed, key).alias("_h"))
    numbered = dense_sequence(
        h, [label, "_h", key], "_pos",
        bucket_key=F.col(label).cast("double") * F.lit(2.0 ** 61) + F.col("_h"),
    )
    # One row per class, so the running total and the broadcast stay tiny.
    sizes = h.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1))
    want = F.call_function(
        "div", F.col("_n") * (2 * share.numerator) + share.denominator, F.lit(2 * share.denominator))
    sizes = sizes.select(label, F.coalesce(before, F.lit(0)).alias("_before"), want.alias("_want"))
    in_class = F.col("_pos") - F.col("_before")
    return numbered.join(F.broadcast(sizes), label).select(
        key, label, F.when(in_class <= F.col("_want"), "test").otherwise("train").alias("split")
    )


def fit_scaler(training: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over its non-NULL values (one aggregate)."""
    row = training.agg(*[
        F.struct(F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))).alias(c) for c in columns
    ]).first()
    return {c: (row[c][0], row[c][1]) for c in columns}


def scaled_column(column: str, mean: float | None, sd: float | None) -> Column:
    """z = (x − mean) ÷ sd, or x − mean where sd is 0; NULL stays NULL."""
    x = F.col(column).cast("double")
    m = F.lit(mean if mean is not None else 0.0)
    if sd:
        return (x - m) / F.lit(sd)
    return x - m


def standard_scale(training: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    stats = fit_scaler(training, columns)
    return training.select(
        "order_item_id", *[scaled_column(c, *stats[c]).alias(f"{c}_z") for c in columns]
    )


def category_slots(training: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, slot, width): training values per feature numbered 0.. in code-point order."""
    values = None
    for c in columns:
        part = training.select(F.lit(c).alias("feature"), F.col(c).alias("value")).where(
            F.col("value").isNotNull()).distinct()
        values = part if values is None else values.unionByName(part)
    by_feature = Window.partitionBy("feature")
    return values.select(
        "feature", "value",
        (F.row_number().over(by_feature.orderBy("value")) - 1).cast("int").alias("slot"),
        F.count(F.lit(1)).over(by_feature).cast("int").alias("width"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated requests are identical client retries)."""
    return first_per_key(requests, ["request_id"], ["requested_at"])


def one_hot_encode(training: DataFrame, requests: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per (request, feature): the value after NULL → 'UNKNOWN', its slot (NULL if unseen) and the width."""
    slots = category_slots(training, columns)
    widths = slots.select("feature", "width").distinct()
    reqs = distinct_requests(requests)
    stacked = reqs.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("value")) for c in columns
    ])).alias("kv")).select("request_id", "kv.feature", "kv.value")
    return (
        stacked.join(slots.select("feature", "value", "slot"), ["feature", "value"], "left")
        .join(widths, "feature", "left")
        .select("request_id", "feature", "value", "slot", F.coalesce("width", F.lit(0)).cast("int").alias("width"))
    )


def request_features(requests: DataFrame) -> DataFrame:
    """Quarter of the month (even out of range) and the exact discount amount of each request."""
    reqs = distinct_requests(requests)
    return reqs.select("request_id", *request_feature_columns().values())


def request_feature_columns() -> dict[str, Column]:
    quarter = (F.floor((F.col("order_month") - 1) / 3) + 1).cast("int")
    amount = F.round(
        F.col("sales").cast("decimal(20,6)") * F.col("order_item_discount_rate").cast("decimal(12,8)"), 2
    ).try_cast("decimal(12,2)")
    return {"order_quarter": quarter.alias("order_quarter"), "order_item_discount": amount.alias("order_item_discount")}


def request_validation(requests: DataFrame, domains: DataFrame, bounds: dict = REQUEST_BOUNDS,
                       categorical: dict = REQUEST_DOMAINS) -> DataFrame:
    """Per request: the sorted broken rules and whether it is valid.

    A categorical breaks '<column>_unknown' when NULL or not exactly an
    allowed value; a number breaks '<column>_out_of_range' when NULL or
    outside its inclusive bounds.
    """
    reqs = distinct_requests(requests)
    for col, domain in categorical.items():
        allowed = domains.where(F.col("domain") == domain).select(
            F.col("value").alias(f"_ok_{col}"), F.lit(True).alias(f"_hit_{col}")).distinct()
        reqs = reqs.join(allowed, reqs[col] == allowed[f"_ok_{col}"], "left")
    rules = [F.when(F.col(f"_hit_{c}").isNull(), F.lit(f"{c}_unknown")) for c in categorical]
    rules += [
        F.when(F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi), F.lit(f"{c}_out_of_range"))
        for c, (lo, hi) in bounds.items()
    ]
    failed = F.array_sort(F.filter(F.array(*rules), lambda x: x.isNotNull()))
    return reqs.select("request_id", failed.alias("failed_rules")).withColumn(
        "is_valid", F.size("failed_rules") == 0)
