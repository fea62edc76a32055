"""Staging the raw feed: warehouse names, parsed times and warehouse types.

Every feed row is kept (repeats included); nothing is trimmed or re-cased.
Values that do not fit a declared type become NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack import schemas
from ontrack.functions.time_formats import TimeFormat, parse_time
from ontrack.functions.times import date_key, parse_feed_time

TIME_COLUMNS = ("order_date_dateorders", "shipping_date_dateorders")
_TIME_SOURCES = {"order_date": "order_date_dateorders", "shipping_date": "shipping_date_dateorders"}


def stage_feed(raw: DataFrame, formats: Sequence[TimeFormat] = ()) -> DataFrame:
    """Raw feed rows in warehouse names and types (one output row per input row).

    Times are read in the feed's own format, or in the first of ``formats`` that fits.
    """
    sources = {v: k for k, v in schemas.FEED_RENAMES.items()}
    cols = []
    for field in schemas.STAGED.fields:
        name = field.name
        if name in _TIME_SOURCES:
            text = _TIME_SOURCES[name]
            cols.append((parse_time(text, formats) if formats else parse_feed_time(text)).alias(name))
            continue
        src = F.col(sources.get(name, name))
        if raw.schema[sources.get(name, name)].dataType != field.dataType:
            src = src.try_cast(field.dataType)
        cols.append(src.alias(name))
    return raw.select(*cols)


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """src_pos, order_item_id and both parsed times of every feed row."""
    return raw.select(
        "src_pos",
        "order_item_id",
        parse_feed_time("order_date_dateorders").alias("order_date"),
        parse_feed_time("shipping_date_dateorders").alias("shipping_date"),
    )


def date_keys(raw: DataFrame) -> DataFrame:
    """src_pos and the yyyyMMdd keys of both parsed times of every feed row."""
    return raw.select(
        "src_pos",
        date_key(parse_feed_time("order_date_dateorders")).alias("order_date_key"),
        date_key(parse_feed_time("shipping_date_dateorders")).alias("shipping_date_key"),
    )
