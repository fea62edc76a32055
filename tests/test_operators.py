import random

from pyspark.sql import functions as F

from ontrack.operators.dedup import first_per_key, latest_per_key
from ontrack.operators.lookup import null_safe_lookup
from ontrack.operators.ranking import roc_auc
from ontrack.operators.sequence import dense_sequence


def test_first_and_latest_per_key(spark):
    rows = [(1, 10, "a"), (1, 5, "b"), (1, 5, "b"), (2, 7, "c"), (2, 9, "d")]
    df = spark.createDataFrame(rows, "k long, pos long, v string").repartition(3)
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["pos"]).collect()) == [(1, 5, "b"), (2, 7, "c")]
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["pos"]).collect()) == [(1, 10, "a"), (2, 9, "d")]


def test_dense_sequence_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(10**12), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r["k"]: r["n"] for r in dense_sequence(df, ["k"], "n", ranges=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_dense_sequence_within_groups_and_offset(spark):
    rows = [(g, p) for g in ("a", "b") for p in range(50)]
    df = spark.createDataFrame(rows, "g string, p long")
    got = {(r["g"], r["p"]): r["n"] for r in dense_sequence(df, ["p"], "n", groups=["g"], start=3, ranges=4).collect()}
    assert all(got[(g, p)] == p + 3 for g, p in rows)


def test_null_safe_lookup_matches_null_and_adds_no_rows(spark):
    left = spark.createDataFrame([("x", None), ("y", "s"), ("z", "q")], "city string, state string")
    right = spark.createDataFrame([("x", None, 1), ("y", "s", 2)], "city string, state string, key long")
    out = null_safe_lookup(left, right, [("city", "city"), ("state", "state")], [("key", "key")])
    assert sorted((r["city"], r["key"]) for r in out.collect()) == [("x", 1), ("y", 2), ("z", None)]


def test_roc_auc_counts_ties_half(spark):
    # (label, score) pairs with one tie between a positive and a negative at 0.7.
    pairs = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.4), (1, 0.3), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame([("m", l, s) for l, s in pairs], "g string, is_late int, score double")
    row = roc_auc(df, ["g"], "is_late", "score").first()
    assert row["roc_auc"] == 0.78125 and row["rows"] == 8 and row["positives"] == 4


def test_roc_auc_matches_brute_force(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(0, 1), rnd.randint(0, 30) / 30) for _ in range(400)]
    df = spark.createDataFrame([("m", l, s) for l, s in pairs], "g string, is_late int, score double")
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(roc_auc(df, ["g"], "is_late", "score").first()["roc_auc"] - brute) < 1e-12


def test_ranked_rows_are_scored_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def score(x):
        scored.add(1)
        return x / 7

    rows = spark.range(50).select(F.lit("m").alias("g"), (F.col("id") % 2).alias("is_late"),
                                  F.udf(score, "double").asNondeterministic()("id").alias("score"))
    assert roc_auc(rows, ["g"]).first()["rows"] == 50
    assert scored.value == 50


def test_percentile_sketches_are_no_finer_than_the_ranges(spark, monkeypatch):
    asked, real = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda c, fractions, accuracy: asked.append(accuracy) or real(c, fractions, accuracy))
    rows = dense_sequence(spark.range(1000).withColumnRenamed("id", "k"), ["k"], "n", ranges=10)
    assert sorted(r["n"] - r["k"] for r in rows.collect()) == [1] * 1000
    assert max(asked) <= 1000  # one task merges all sketches, each of a size in proportion to this
