import datetime as dt

from pyspark.sql import functions as F
from ontrack.sources import appends, upsert


def test_appends_form_a_multiset_union(spark, scratch):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(2, "y")], "k long, v string")
    assert appends.read_table(spark, scratch, a.schema).count() == 0
    appends.append_batch(spark, scratch, a)
    appends.append_batch(spark, scratch, b)
    assert sorted(tuple(r) for r in appends.read_table(spark, scratch, a.schema).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    schema = "k long, t timestamp, pos long, v string"
    t0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t0, 1, "a"), (1, t0 + dt.timedelta(days=1), 2, "b"), (2, t0, 3, "c"), (2, t0, 4, "d")]
    df = spark.createDataFrame(rows, schema)
    upsert.merge_increment(spark, scratch, df.where("pos >= 2"), ["k"], ["t", "pos"])
    upsert.merge_increment(spark, scratch, df.where("pos < 2"), ["k"], ["t", "pos"])
    upsert.merge_increment(spark, scratch, df.where("pos < 2"), ["k"], ["t", "pos"])
    want = [(1, "b"), (2, "d")]
    got = upsert.read_latest(spark, scratch, df.schema, ["k"], ["t", "pos"])
    assert sorted((r["k"], r["v"]) for r in got.collect()) == want
    upsert.compact(spark, scratch, df.schema, ["k"], ["t", "pos"])
    upsert.merge_increment(spark, scratch, df.where("pos = 1"), ["k"], ["t", "pos"])
    got = upsert.read_latest(spark, scratch, df.schema, ["k"], ["t", "pos"])
    assert sorted((r["k"], r["v"]) for r in got.collect()) == want


def test_only_rows_whose_key_occurs_again_are_picked_from(spark, scratch, monkeypatch):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit(1).alias("t"), F.lit("old").alias("v"))
    newer = rows.where("k < 3").withColumns({"t": F.lit(2), "v": F.lit("new")})
    upsert.merge_increment(spark, scratch, rows, ["k"], ["t"])
    upsert.merge_increment(spark, scratch, newer, ["k"], ["t"])
    picked, latest = [], upsert.latest_per_key

    def noted(several, *args):
        picked.append(several.count())
        return latest(several, *args)

    monkeypatch.setattr(upsert, "latest_per_key", noted)
    got = upsert.read_latest(spark, scratch, rows.schema, ["k"], ["t"])
    assert {r["k"] for r in got.where("v = 'new'").collect()} == {0, 1, 2} and got.count() == 1000
    assert 6 <= picked[0] < 100
