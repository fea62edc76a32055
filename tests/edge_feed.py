"""A hand-made feed of eight rows with NULLs, a resend, a bad date and a cancelled line (made up for the tests)."""

from ontrack import schemas

_COLS = ["src_pos", "order_item_id", "order_id", "customer_id", "customer_segment", "shipping_mode",
         "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_status", "sales",
         "order_profit_per_order", "market", "order_state", "order_date_dateorders"]

ROWS = [
    (1, 1, 100, 1, "Consumer", "Standard Class", 3, 4, "Advance shipping", 100.0, 20.0, "Europe", "A", "12/31/2016 23:50"),
    (2, 2, 100, 1, "Consumer", "Standard Class", 4, 4, "Shipping on time", 50.0, 5.0, "Europe", "A", "12/31/2016 23:50"),
    (3, 3, 101, 2, "Corporate", "First Class", 2, 1, "Late delivery", 200.0, -30.0, "LATAM", None, "1/1/2017 0:05"),
    (4, 4, 102, 1, "Corporate", "Standard Class", 2, 4, "Shipping canceled", 80.0, 8.0, "Europe", "A", "1/2/2017 9:00"),
    (5, 5, 103, 3, "Home Office", "Same Day", 0, 0, "Shipping on time", 0.0, 0.0, "USCA", "B", "not a date"),
    (6, 6, 104, 2, "Corporate", None, 6, 2, "Late delivery", 70.0, 7.0, "LATAM", None, "2/1/2017 12:00"),
    (7, 3, 101, 2, "Corporate", "First Class", 2, 1, "Late delivery", 999.0, 99.0, "LATAM", None, "1/1/2017 0:05"),
    (8, 7, 105, 2, "Corporate", "Second Class", None, 2, None, 100.0, 10.0, "LATAM", None, "2/1/2017 12:00"),
]

_DEFAULTS = {
    "shipping_date_dateorders": "1/5/2017 10:00", "order_status": "COMPLETE", "type": "CARD",
    "late_delivery_risk": 0, "order_item_quantity": 1, "order_item_product_price": 10.0,
    "order_item_discount": 0.0, "order_item_discount_rate": 0.0, "order_item_total": 10.0,
    "order_item_profit_ratio": 0.1, "benefit_per_order": 1.0, "sales_per_customer": 10.0,
    "order_customer_id": 1, "customer_city": "Springfield", "customer_country": "Freedonia",
    "customer_state": "S1", "customer_zipcode": "00725", "product_card_id": 11, "product_category_id": 3,
    "product_name": "Widget", "product_price": 10.0, "product_status": 0, "category_id": 3,
    "category_name": "Tools", "department_id": 1, "department_name": "Hardware",
    "order_region": "North", "order_country": "Freedonia", "order_city": "Capital",
    "order_zipcode": None, "latitude": 1.5, "longitude": 2.5,
}


def edge_feed(spark):
    import datetime as dt

    rows = []
    for r in ROWS:
        d = dict(zip(_COLS, r))
        d["extracted_at"] = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=d["src_pos"])
        full = {**_DEFAULTS, **d}
        rows.append(tuple(full.get(f.name) for f in schemas.RAW_FEED.fields))
    return spark.createDataFrame(rows, schemas.RAW_FEED)
