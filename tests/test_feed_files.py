"""Feed files of different layouts, written by these tests as plain text."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from ontrack import jobs
from ontrack.functions.time_formats import AmbiguousFormats, format_counts, parse_time, time_formats
from ontrack.operators.dedup import first_per_key

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("city", T.StringType()), T.StructField("n", T.IntegerType())])


def write(folder, **files):
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="latin-1")
    return str(folder)


def test_times_are_read_in_the_first_format_that_fits(spark):
    formats = time_formats(["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm"])
    texts = ["3/4/2017 1:05", "2017-03-04 01:05", "2017-3-4 01:05", "13/1/2017 1:05", "2017-02-30 01:05", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    time = dt.datetime(2017, 3, 4, 1, 5)
    assert [r[0] for r in df.select(parse_time("t", formats)).collect()] == [time, time, None, None, None, None, None]
    counts = {r["pattern"]: r["rows"] for r in format_counts(df, ["t"], formats).collect()}
    assert counts == {"M/d/yyyy H:mm": 1, "yyyy-MM-dd HH:mm": 1, None: 4}


def test_formats_that_contradict_each_other_are_refused():
    for pair in (["M/d/yyyy H:mm", "d/M/yyyy H:mm"], ["dd.MM.yyyy", "MM.dd.yyyy"]):
        with pytest.raises(AmbiguousFormats):
            time_formats(pair)
    assert len(time_formats(["M/d/yyyy", "d.M.yyyy", "yyyy-MM-dd HH:mm:ss"])) == 3


def test_a_feed_loads_with_few_columns(spark, tmp_path):
    folder = write(tmp_path, a=["market,order_date_dateorders,order_item_id,sales", "Ostria,2016-01-31 00:00,5,12.345", "N/A,1/31/2016 0:00,6,NaN"])
    rows = jobs.load_feed_files(spark, folder).orderBy("src_pos").collect()
    assert [(r["order_item_id"], r["market"], str(r["order_date"]), r["src_pos"]) for r in rows] == [
        (5, "Ostria", "2016-01-31 00:00:00", 1), (6, None, "2016-01-31 00:00:00", 2)]
    assert [str(r["sales"]) for r in rows] == ["12.35", "None"] and rows[0]["order_zipcode"] is None
