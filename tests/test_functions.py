import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ontrack.functions.numeric import pct, rounded_ratio
from ontrack.functions.times import calendar_columns, date_key, parse_feed_time


def test_parse_feed_time_accepts_only_the_feed_format(spark):
    texts = ["1/2/2016 3:05", "12/31/2016 23:50", "13/1/2016 1:00", "2/30/2017 1:00", "31/31/2016 1:00",
             "1/1/2016 24:00", "1/1/2016 1:60", "1/1/2016 1:5", " 1/1/2016 1:05", "", "N/A", None,
             "2016-01-01 01:05", "1/1/2016 1:05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_time("t")).collect()]
    assert got[0] == dt.datetime(2016, 1, 2, 3, 5)
    assert got[1] == dt.datetime(2016, 12, 31, 23, 50)
    assert got[2:] == [None] * (len(texts) - 2)


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/13/2016 2:30",)], "t string")  # a wall-clock time that DST skips
        assert df.select(parse_feed_time("t")).first()[0] == dt.datetime(2016, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_uses_monday_first_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date")
    row = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).first()
    assert row["day_of_week"] == 7 and row["week_of_year"] == 52 and row["year"] == 2017
    assert row["day_name"] == "Sunday" and row["month_name"] == "January" and row["is_weekend"] == 1
    assert row["date_key"] == 20170101


def test_date_key_ignores_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 12, 31, 23, 59),)], "t timestamp_ntz")
    assert df.select(date_key("t")).first()[0] == 20161231


def test_rounded_ratio_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (0, 0), (5, 2000)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.13, -0.13, 0.33, 0.67, None, 0.0]
    pcts = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert pcts == [12.5, -12.5, 33.33, 66.67, None, 0.25]


def test_rounded_ratio_on_decimals(spark):
    df = spark.createDataFrame([(Decimal("20.00"), Decimal("600.00"))], "p decimal(22,2), s decimal(22,2)")
    assert df.select(pct(F.col("p"), F.col("s"))).first()[0] == 3.33
