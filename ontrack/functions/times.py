"""Feed time parsing, date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order and shipping times arrive as text "M/d/yyyy H:mm": month, day and hour
# with one or two digits, minutes with two, no seconds.
FEED_TIME_REGEX = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(text: str | Column) -> Column:
    """Wall-clock timestamp_ntz of a feed time; NULL for any text that is not a real time.

    The text must match the whole pattern; impossible dates and times (month 13,
    31/31, 24:00, minute 60) give NULL instead of failing the job, and no time
    zone is involved, so the result does not depend on the session zone.
    """
    t = _col(text)
    # A text that matches is cut at its signs, which costs far less than matching it again for each part.
    clock = F.substring_index(t, "/", -1)
    parts = [
        F.left(clock, F.lit(4)), F.substring_index(t, "/", 1), F.substring_index(F.substring_index(t, "/", 2), "/", -1),
        F.substring_index(F.substring_index(clock, " ", -1), ":", 1), F.right(t, F.lit(2)),
    ]
    return F.when(t.rlike(FEED_TIME_REGEX), F.try_make_timestamp_ntz(*[p.try_cast("int") for p in parts], F.lit(0)))


def date_key(ts: str | Column) -> Column:
    """yyyyMMdd integer key of a time's calendar date; NULL for a NULL time."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def calendar_columns(day: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date, named as the date dimension names them.

    Weekdays run Monday = 1 to Sunday = 7; the week is the ISO week, shown
    beside the calendar (not ISO) year; names are full English names.
    """
    d = _col(day)
    dow = (F.weekday(d) + 1).cast("int")
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "month_number": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": F.when(dow.isin(6, 7), 1).otherwise(0),
    }


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a time or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(instant: str | Column) -> Column:
    """A timestamp (an instant) as its UTC wall-clock timestamp_ntz, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def micros_between(start_ntz: str | Column, end_ntz: str | Column) -> Column:
    """Microseconds from one wall-clock time to another."""
    return F.timestamp_diff("MICROSECOND", _col(start_ntz), _col(end_ntz))
