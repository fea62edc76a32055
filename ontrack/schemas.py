"""Declared schemas of the feed, the staged feed, the star schema and the model inputs.

Nothing is inferred: every read states its schema, and every table the
warehouse writes is conformed to the types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
MONEY_10 = T.DecimalType(10, 2)
MONEY_12 = T.DecimalType(12, 2)
RATE = T.DecimalType(6, 4)
COORD = T.DecimalType(10, 6)
MONEY_SUM = T.DecimalType(22, 2)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The raw feed as the source system extracts it: one row per order line per extraction.
RAW_FEED = _struct([
    ("order_item_id", LONG), ("order_id", LONG),
    ("order_date_dateorders", STRING), ("shipping_date_dateorders", STRING),
    ("order_status", STRING), ("delivery_status", STRING), ("type", STRING),
    ("shipping_mode", STRING), ("days_for_shipping_real", INT),
    ("days_for_shipment_scheduled", INT), ("late_delivery_risk", INT),
    ("order_item_quantity", INT), ("order_item_product_price", DOUBLE),
    ("order_item_discount", DOUBLE), ("order_item_discount_rate", DOUBLE),
    ("order_item_total", DOUBLE), ("order_item_profit_ratio", DOUBLE),
    ("sales", DOUBLE), ("order_profit_per_order", DOUBLE), ("benefit_per_order", DOUBLE),
    ("sales_per_customer", DOUBLE), ("customer_id", LONG), ("order_customer_id", LONG),
    ("customer_fname", STRING), ("customer_lname", STRING), ("customer_email", STRING),
    ("customer_street", STRING), ("customer_segment", STRING), ("customer_city", STRING),
    ("customer_state", STRING), ("customer_country", STRING), ("customer_zipcode", STRING),
    ("product_card_id", LONG), ("product_category_id", LONG), ("product_name", STRING),
    ("product_price", DOUBLE), ("product_status", INT), ("product_description", STRING),
    ("product_image", STRING), ("category_id", LONG), ("category_name", STRING),
    ("department_id", LONG), ("department_name", STRING), ("market", STRING),
    ("order_region", STRING), ("order_country", STRING), ("order_state", STRING),
    ("order_city", STRING), ("order_zipcode", STRING), ("latitude", DOUBLE),
    ("longitude", DOUBLE), ("src_pos", LONG), ("extracted_at", T.TimestampType()),
])

# Feed column -> warehouse column, for the columns whose names change.
FEED_RENAMES = {
    "type": "payment_type",
    "shipping_mode": "shipping_mode_name",
    "days_for_shipment_scheduled": "days_for_shipping_scheduled",
    "order_date_dateorders": "order_date",
    "shipping_date_dateorders": "shipping_date",
}

# The staged feed: warehouse names and types, one row per feed row.
STAGED = _struct([
    ("order_item_id", LONG), ("order_id", LONG),
    ("order_date", T.TimestampNTZType()), ("shipping_date", T.TimestampNTZType()),
    ("order_status", STRING), ("delivery_status", STRING), ("payment_type", STRING),
    ("shipping_mode_name", STRING), ("days_for_shipping_real", INT),
    ("days_for_shipping_scheduled", INT), ("late_delivery_risk", INT),
    ("order_item_quantity", INT), ("order_item_product_price", MONEY_10),
    ("order_item_discount", MONEY_10), ("order_item_discount_rate", RATE),
    ("order_item_total", MONEY_12), ("order_item_profit_ratio", RATE),
    ("sales", MONEY_12), ("order_profit_per_order", MONEY_12),
    ("benefit_per_order", MONEY_12), ("sales_per_customer", MONEY_12),
    ("customer_id", LONG), ("customer_segment", STRING), ("customer_city", STRING),
    ("customer_state", STRING), ("customer_country", STRING), ("customer_zipcode", STRING),
    ("product_card_id", LONG), ("product_name", STRING), ("product_price", MONEY_10),
    ("product_status", INT), ("product_category_id", LONG), ("category_id", LONG),
    ("category_name", STRING), ("department_id", LONG), ("department_name", STRING),
    ("market", STRING), ("order_region", STRING), ("order_country", STRING),
    ("order_state", STRING), ("order_city", STRING), ("order_zipcode", STRING),
    ("latitude", COORD), ("longitude", COORD), ("src_pos", LONG),
    ("extracted_at", T.TimestampType()),
])

DIM_DATE = _struct([
    ("date_key", INT), ("full_date", T.DateType()), ("day_of_month", INT),
    ("day_of_week", INT), ("day_name", STRING), ("week_of_year", INT),
    ("month_number", INT), ("month_name", STRING), ("quarter", INT), ("year", INT),
    ("is_weekend", INT),
])

DIM_CUSTOMER = _struct([
    ("customer_key", LONG), ("customer_id", LONG), ("customer_segment", STRING),
    ("customer_city", STRING), ("customer_state", STRING), ("customer_country", STRING),
    ("customer_zipcode", STRING),
])

DIM_PRODUCT = _struct([
    ("product_key", LONG), ("product_card_id", LONG), ("product_name", STRING),
    ("product_price", MONEY_10), ("product_status", INT), ("category_id", LONG),
    ("category_name", STRING), ("department_id", LONG), ("department_name", STRING),
])

DIM_GEOGRAPHY = _struct([
    ("geography_key", LONG), ("city", STRING), ("state", STRING), ("country", STRING),
    ("market", STRING), ("region", STRING), ("latitude", COORD), ("longitude", COORD),
])

DIM_SHIPPING_MODE = _struct([("shipping_mode_key", LONG), ("shipping_mode_name", STRING)])

FACT_ORDERS = _struct([
    ("order_item_id", LONG), ("order_id", LONG), ("order_date_key", INT),
    ("shipping_date_key", INT), ("customer_key", LONG), ("product_key", LONG),
    ("order_geography_key", LONG), ("customer_geography_key", LONG),
    ("shipping_mode_key", LONG), ("order_status", STRING), ("delivery_status", STRING),
    ("payment_type", STRING), ("days_for_shipping_real", INT),
    ("days_for_shipping_scheduled", INT), ("late_delivery_risk", INT),
    ("order_item_quantity", INT), ("order_item_product_price", MONEY_10),
    ("order_item_discount", MONEY_10), ("order_item_discount_rate", RATE),
    ("order_item_total", MONEY_12), ("sales", MONEY_12), ("order_profit_per_order", MONEY_12),
    ("order_item_profit_ratio", RATE), ("benefit_per_order", MONEY_12),
    ("sales_per_customer", MONEY_12),
])

STAR_TABLES = {
    "fact_orders": FACT_ORDERS,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_geography": DIM_GEOGRAPHY,
    "dim_shipping_mode": DIM_SHIPPING_MODE,
}

SCORE_REQUESTS = _struct([
    ("request_id", LONG), ("requested_at", T.TimestampType()),
    ("shipping_mode_name", STRING), ("customer_segment", STRING), ("category_name", STRING),
    ("origin_market", STRING), ("payment_type", STRING),
    ("days_for_shipping_scheduled", INT), ("order_item_quantity", INT), ("sales", DOUBLE),
    ("order_profit_per_order", DOUBLE), ("order_item_discount_rate", DOUBLE),
    ("order_month", INT), ("order_day_of_week", INT), ("is_international", INT),
])

HOLDOUT_SCORES = _struct([
    ("order_item_id", LONG), ("model_name", STRING), ("is_late", INT), ("score", DOUBLE),
])

CUSTOMER_MARKETS = _struct([
    ("customer_id", LONG), ("customer_market", STRING), ("updated_at", T.TimestampType()),
])

# Model features, in the order the feature vector lays them out.
CATEGORICAL_FEATURES = [
    "shipping_mode_name", "customer_segment", "category_name", "origin_market", "payment_type",
]
NUMERIC_FEATURES = [
    "days_for_shipping_scheduled", "order_item_quantity", "sales", "order_profit_per_order",
    "order_item_discount_rate", "order_item_discount", "order_day_of_week", "order_month",
    "order_quarter", "is_international",
]
RAW_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
