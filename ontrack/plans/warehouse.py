"""The delivery star schema: five dimensions and the order-line fact.

All members and keys come from one staged feed.  "First" always means the
lowest ``src_pos``: a member's attributes come from its first row, and
surrogate keys number members in first-seen order.  Dimensions are built
from every feed row (resends and repeats included), the fact from the first
row of each order line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontrack import schemas
from ontrack.functions.times import calendar_columns, date_key
from ontrack.operators.audit import fact_violations, repeated_keys, row_counts
from ontrack.operators.dedup import first_per_key
from ontrack.operators.lookup import null_safe_lookup
from ontrack.operators.sequence import dense_sequence
from ontrack.sources import versioned
from ontrack.sources.tables import written

POS = "src_pos"
GEO_KEYS = ["city", "state", "country", "market"]


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fact_lines(staged: DataFrame) -> DataFrame:
    """The first row (lowest src_pos) of every order line, all columns unchanged."""
    return first_per_key(staged, ["order_item_id"], [POS])


def dim_date(staged: DataFrame) -> DataFrame:
    """Every calendar day on which some row was ordered or shipped; gaps are not filled."""
    days = (
        staged.select(F.to_date("order_date").alias("d"))
        .unionByName(staged.select(F.to_date("shipping_date").alias("d")))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    return _conform(days.select(*[c.alias(n) for n, c in calendar_columns("d").items()]), schemas.DIM_DATE)


def _first_members(staged: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    firsts = first_per_key(staged.select(key, POS, *attrs).where(F.col(key).isNotNull()), [key], [POS])
    return firsts


def dim_customer(staged: DataFrame) -> DataFrame:
    """One member per customer from the customer's first row, numbered in first-seen order."""
    attrs = ["customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode"]
    members = _first_members(staged, "customer_id", attrs)
    return _conform(dense_sequence(members, [POS], "customer_key"), schemas.DIM_CUSTOMER)


def dim_product(staged: DataFrame) -> DataFrame:
    """One member per product from the product's first row, numbered in first-seen order."""
    attrs = ["product_name", "product_price", "product_status", "category_id", "category_name",
             "department_id", "department_name"]
    members = _first_members(staged, "product_card_id", attrs)
    return _conform(dense_sequence(members, [POS], "product_key"), schemas.DIM_PRODUCT)


def dim_shipping_mode(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL modes (exact text), numbered by each mode's first row."""
    modes = (
        staged.where(F.col("shipping_mode_name").isNotNull())
        .groupBy("shipping_mode_name")
        .agg(F.min(POS).alias(POS))
    )
    return _conform(dense_sequence(modes, [POS], "shipping_mode_key"), schemas.DIM_SHIPPING_MODE)


def dim_geography(staged: DataFrame) -> DataFrame:
    """Places of both roles, unique on (city, state, country, market) with NULL equal to NULL.

    Order places come first (in src_pos order), then customer places not
    already present; keys number members in that candidate order.  Each
    member takes the coordinates of the first row with both coordinates for
    its (city, country) as an order place.
    """
    order_places = first_per_key(
        staged.select(
            F.col("order_city").alias("city"), F.col("order_state").alias("state"),
            F.col("order_country").alias("country"), "market",
            F.col("order_region").alias("region"), POS,
        ),
        GEO_KEYS, [POS],
    ).withColumn("_role", F.lit(0))
    customer_places = first_per_key(
        staged.select(
            F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
            F.col("customer_country").alias("country"), "market", POS,
        ),
        GEO_KEYS, [POS],
    )
    known = order_places.select(*[F.col(k).alias(f"_o_{k}") for k in GEO_KEYS])
    cond = None
    for k in GEO_KEYS:
        c = customer_places[k].eqNullSafe(known[f"_o_{k}"])
        cond = c if cond is None else cond & c
    new_places = (
        customer_places.join(known, cond, "left_anti")
        .withColumn("region", F.lit(None).cast("string"))
        .withColumn("_role", F.lit(1))
    )
    members = order_places.unionByName(new_places)
    # Role first, then position: the bucket key only has to be non-decreasing in that order.
    numbered = dense_sequence(
        members, ["_role", POS], "geography_key",
        bucket_key=F.col("_role") * F.lit(1.0e19) + F.col(POS),
    )
    coords = first_per_key(
        staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            F.col("order_city").alias("city"), F.col("order_country").alias("country"),
            "latitude", "longitude", POS,
        ),
        ["city", "country"], [POS],
    )
    with_coords = null_safe_lookup(
        numbered, coords, [("city", "city"), ("country", "country")],
        [("latitude", "latitude"), ("longitude", "longitude")],
    )
    return _conform(with_coords, schemas.DIM_GEOGRAPHY)


def _candidates(staged: DataFrame) -> DataFrame:
    """What each row may add to a dimension: kind, natural key, place in first-seen order, and attributes.

    Places of orders (``role`` 0) come before those of customers (1).
    """
    none, text = F.lit(None), T.StringType()

    def candidate(kind: str, *, number=none, texts=(), role: int = 0, given=None, **attributes) -> Column:
        texts = [*map(F.col, texts), *[none] * (len(GEO_KEYS) - len(texts))]
        parts = [F.lit(kind).alias("kind"), number.cast("long").alias("number"), *[t.cast(text).alias(k) for t, k in zip(texts, GEO_KEYS, strict=True)],
                 F.lit(role).alias("role"), *[attributes.get(n, none).cast(t).alias(n) for n, t in _ATTRIBUTES.items()]]
        row = F.struct(*parts)
        return row if given is None else F.when(given, row)

    day = lambda c: candidate("dim_date", number=F.unix_date(F.to_date(c)), given=F.col(c).isNotNull())
    own = lambda name, key, parts: candidate(
        name, number=F.col(key), given=F.col(key).isNotNull(), **{name: F.struct(*parts)})
    latitude, longitude = F.col("latitude"), F.col("longitude")
    found = F.array(
        day("order_date"), day("shipping_date"), own("dim_customer", "customer_id", _CUSTOMER), own("dim_product", "product_card_id", _PRODUCT),
        candidate("dim_shipping_mode", texts=["shipping_mode_name"], given=F.col("shipping_mode_name").isNotNull()),
        candidate("dim_geography", texts=["order_city", "order_state", "order_country", "market"], region=F.col("order_region")),
        candidate("dim_geography", texts=["customer_city", "customer_state", "customer_country", "market"], role=1),
        candidate("spot", texts=["order_city", "order_country"], latitude=latitude, longitude=longitude, given=latitude.isNotNull() & longitude.isNotNull()),
    )
    every = staged.select(POS, F.explode(F.array_compact(found)).alias("c")).select(POS, "c.*")
    # Rows repeat the same few members, so equal ones are merged before anything is sorted.
    return every.groupBy(*[c for c in every.columns if c != POS]).agg(F.min(POS).alias(POS))


_CUSTOMER = ["customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode"]
_PRODUCT = ["product_name", "product_price", "product_status", "category_id", "category_name", "department_id", "department_name"]
_ATTRIBUTES = {
    "dim_customer": T.StructType([schemas.STAGED[c] for c in _CUSTOMER]),
    "dim_product": T.StructType([schemas.STAGED[c] for c in _PRODUCT]),
    "region": T.StringType(), "latitude": schemas.COORD, "longitude": schemas.COORD,
}


def build_dimensions(staged: DataFrame) -> dict[str, DataFrame]:
    """All five dimensions from one reading of the feed.

    Every row gives its candidate members, one shuffle keeps the first of each,
    and members of all dimensions are numbered together.  Results equal those of
    the functions for single dimensions.
    """
    firsts = written(first_per_key(_candidates(staged), ["kind", "number", *GEO_KEYS], ["role", POS]), "members")
    numbered = written(dense_sequence(
        firsts.where(~F.col("kind").isin("spot", "dim_date")), ["role", POS], "key", groups=["kind"],
        bucket_key=F.col("role") * F.lit(1.0e19) + F.col(POS)), "numbered")
    members = lambda kind: numbered.where(F.col("kind") == kind)
    days = firsts.where(F.col("kind") == "dim_date").select(F.date_from_unix_date(F.col("number").cast("int")).alias("d"))
    spots = firsts.where(F.col("kind") == "spot").select(F.col("city"), F.col("state").alias("country"), "latitude", "longitude")
    places = null_safe_lookup(
        members("dim_geography").drop("latitude", "longitude"), spots, [("city", "city"), ("country", "country")],
        [("latitude", "latitude"), ("longitude", "longitude")])
    return {
        "dim_date": _conform(days.select(*[c.alias(n) for n, c in calendar_columns("d").items()]), schemas.DIM_DATE),
        "dim_customer": _conform(members("dim_customer").select(
            F.col("key").alias("customer_key"), F.col("number").alias("customer_id"), "dim_customer.*"), schemas.DIM_CUSTOMER),
        "dim_product": _conform(members("dim_product").select(
            F.col("key").alias("product_key"), F.col("number").alias("product_card_id"), "dim_product.*"), schemas.DIM_PRODUCT),
        "dim_geography": _conform(places.withColumnRenamed("key", "geography_key"), schemas.DIM_GEOGRAPHY),
        "dim_shipping_mode": _conform(members("dim_shipping_mode").select(
            F.col("key").alias("shipping_mode_key"), F.col("city").alias("shipping_mode_name")), schemas.DIM_SHIPPING_MODE),
    }


def fact_orders(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per order line from its first row, with its seven dimension keys.

    Lookups are left joins on unique dimension keys, so no line is dropped or
    added; a NULL or unmatched natural key leaves its key NULL.
    """
    f = fact_lines(staged).withColumns({
        "order_date_key": date_key("order_date"),
        "shipping_date_key": date_key("shipping_date"),
    })
    f = f.join(dims["dim_customer"].select("customer_id", "customer_key"), "customer_id", "left")
    f = f.join(dims["dim_product"].select("product_card_id", "product_key"), "product_card_id", "left")
    f = f.join(dims["dim_shipping_mode"].select("shipping_mode_name", "shipping_mode_key"),
               "shipping_mode_name", "left")
    geo = dims["dim_geography"]
    f = null_safe_lookup(
        f, geo,
        [("order_city", "city"), ("order_state", "state"), ("order_country", "country"), ("market", "market")],
        [("geography_key", "order_geography_key")],
    )
    f = null_safe_lookup(
        f, geo,
        [("customer_city", "city"), ("customer_state", "state"), ("customer_country", "country"),
         ("market", "market")],
        [("geography_key", "customer_geography_key")],
    )
    return _conform(f, schemas.FACT_ORDERS)


def write_dimensions(staged: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The five dimensions, written under ``folder`` and read back, so that lookups do not recompute them."""
    spark = staged.sparkSession
    dims = build_dimensions(staged)
    for name, df in dims.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return {n: spark.read.schema(schemas.STAR_TABLES[n]).parquet(f"{folder}/{n}") for n in dims}


def write_star(staged: DataFrame, folder: str) -> dict[str, DataFrame]:
    """All six tables of the star, built from one staged feed, written under ``folder`` and read back."""
    dims = write_dimensions(staged, folder)
    fact_orders(staged, dims).write.mode("errorifexists").parquet(f"{folder}/fact_orders")
    return read_star(staged.sparkSession, folder)


_FACT_FKS = [
    ("order_date_key", "dim_date", "date_key"),
    ("shipping_date_key", "dim_date", "date_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("product_key", "dim_product", "product_key"),
    ("order_geography_key", "dim_geography", "geography_key"),
    ("customer_geography_key", "dim_geography", "geography_key"),
    ("shipping_mode_key", "dim_shipping_mode", "shipping_mode_key"),
]

_PRIMARY_KEYS = {
    "fact_orders": "order_item_id",
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_geography": "geography_key",
    "dim_shipping_mode": "shipping_mode_key",
}


_NATURAL_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_product": ["product_card_id"],
    "dim_shipping_mode": ["shipping_mode_name"],
    "dim_date": ["full_date"],
    "dim_geography": GEO_KEYS,
}


def constraint_audit(star: dict[str, DataFrame]) -> DataFrame:
    """Violations per rule: primary keys, natural keys, not-null and foreign keys.

    A correct build reports 0 for all 19 rules.  A NULL foreign key is legal, and
    so are NULL parts of a place.  Each table is scanned once for all its own
    rules; the fact's references are looked up on the way.
    """
    keys = {
        t: {f"pk:{t}": [_PRIMARY_KEYS[t]], f"uk:{t}": natural} for t, natural in _NATURAL_KEYS.items()
    }
    dimensions = repeated_keys({t: (star[t], rules) for t, rules in keys.items()}, nullable=["uk:dim_geography"])
    fact = fact_violations(
        star["fact_orders"], "order_item_id", "pk:fact_orders", {"nn:fact_orders.order_id": "order_id"},
        {f"fk:fact_orders.{column}": (column, star[dim], key) for column, dim, key in _FACT_FKS})
    return dimensions.unionByName(fact)


def star_denormalize(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact line with its mode, segment, category, both markets and order-date parts.

    Left joins only: an unmatched or NULL key gives NULL attributes, never a lost line.
    """
    f = star["fact_orders"]
    mode = star["dim_shipping_mode"].select("shipping_mode_key", "shipping_mode_name")
    cust = star["dim_customer"].select("customer_key", "customer_segment")
    prod = star["dim_product"].select("product_key", "category_name")
    origin = star["dim_geography"].select(
        F.col("geography_key").alias("order_geography_key"), F.col("market").alias("origin_market"))
    dest = star["dim_geography"].select(
        F.col("geography_key").alias("customer_geography_key"), F.col("market").alias("destination_market"))
    day = star["dim_date"].select(
        F.col("date_key").alias("order_date_key"),
        F.col("day_of_week").alias("order_day_of_week"),
        F.col("month_number").alias("order_month"),
        F.col("quarter").alias("order_quarter"),
    )
    out = (
        f.join(mode, "shipping_mode_key", "left")
        .join(cust, "customer_key", "left")
        .join(prod, "product_key", "left")
        .join(origin, "order_geography_key", "left")
        .join(dest, "customer_geography_key", "left")
        .join(day, "order_date_key", "left")
    )
    return out.select(
        "order_item_id", "delivery_status", "days_for_shipping_scheduled", "order_item_quantity",
        "sales", "order_profit_per_order", "order_item_discount_rate", "order_item_discount",
        "payment_type", "shipping_mode_name", "customer_segment", "category_name",
        "origin_market", "destination_market", "order_day_of_week", "order_month", "order_quarter",
    )


TABLE_ORDER = ["dim_date", "dim_customer", "dim_product", "dim_geography", "dim_shipping_mode", "fact_orders"]


class AuditFailed(RuntimeError):
    """The built star breaks at least one constraint; nothing was published."""


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six tables of a written star version."""
    return {t: spark.read.schema(schemas.STAR_TABLES[t]).parquet(f"{folder}/{t}") for t in TABLE_ORDER}


def full_refresh(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """Rebuild the star from a staged feed and publish it as a new version of ``root``.

    Dimensions are written first and read back, so the fact's key lookups read
    files instead of recomputing the dimensions.  The written tables are then
    audited; only a clean audit publishes the version, all six tables at once.
    A failed read, build or audit leaves the previous version published.
    Returns the row count of each table.
    """
    version, folder = versioned.new_version(root)
    built = write_star(staged, folder)
    broken = [r for r in constraint_audit(built).collect() if r["violations"]]
    if broken:
        raise AuditFailed(f"star not published, constraint violations: {broken}")
    versioned.publish(spark, root, version)
    return row_counts({t: built[t] for t in ["fact_orders", *TABLE_ORDER[:-1]]})


def published_star(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The newest published star under ``root``, or None."""
    folder = versioned.latest(root, spark)
    return read_star(spark, folder) if folder else None
