"""Label spellings, tables stored in parts, and the audit, on small rows."""

from pyspark.sql import functions as F

from ontrack.operators.audit import fact_violations, repeated_keys
from ontrack.operators.labels import label_spellings, with_labels
from ontrack.sources import parts


def test_the_most_frequent_spelling_stands_for_its_label(spark):
    spellings = ["Late delivery"] * 3 + ["late delivery ", "LATE DELIVERY", "Late  delivery", " Late delivery", None, "Café", "cafe", "Caf-e"]
    df = spark.createDataFrame([(i, s, "x") for i, s in enumerate(spellings)], "id int, status string, other string")
    found = label_spellings(df, ["status", "other"])
    assert {r["spelling"]: (r["label"], r["rows"]) for r in found.where("attribute = 'status'").collect()} == {
        "Late delivery": ("Late delivery", 3), "late delivery ": ("Late delivery", 1), "LATE DELIVERY": ("Late delivery", 1),
        "Late  delivery": ("Late  delivery", 1), " Late delivery": (" Late delivery", 1), "Café": ("Café", 1), "cafe": ("Café", 1), "Caf-e": ("Caf-e", 1),
    }
    unified = with_labels(df, found, ["status", "other"])
    assert unified.columns == df.columns and unified.count() == df.count()
    assert unified.where("status = 'Late delivery'").count() == 5 and unified.where("status IS NULL").count() == 1
    assert label_spellings(unified, ["status"]).where("spelling <> label").isEmpty()


def test_one_part_is_replaced_and_the_others_stay(spark, scratch):
    rows = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(10)], "n int, name string")
    assert parts.read(spark, scratch, rows.schema).count() == 0
    parts.store(spark, scratch, rows, F.col("name"))
    before = parts.folders(spark, scratch)
    parts.replace(spark, scratch, "a", rows.where("n = 4"))
    after = parts.folders(spark, scratch)
    assert after["b"] == before["b"] and after["a"] != before["a"]
    assert sorted(r["n"] for r in parts.read(spark, scratch, rows.schema).collect()) == [1, 3, 4, 5, 7, 9]
    assert [r["n"] for r in parts.read(spark, scratch, rows.schema, ["a", "unknown"]).collect()] == [4]
    # What was there before can still be read by those who have started.
    assert spark.read.schema(rows.schema).parquet(before["a"]).count() == 5


def test_keys_and_references_are_audited_together(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "a"), (2, None), (None, "b")], "k int, name string")
    found = repeated_keys({"p": (parent, {"pk": ["k"], "uk": ["name"], "loose": ["name"]})}, nullable=["loose"])
    assert {r["rule"]: r["violations"] for r in found.collect()} == {"pk": 3, "uk": 3, "loose": 2}
    assert {r["violations"] for r in repeated_keys({"p": (parent.limit(0), {"pk": ["k"]})}).collect()} == {0}
    fact = spark.createDataFrame([(1, 1, None), (1, 2, "x"), (2, 3, "x"), (None, None, "x")], "id int, ref int, needed string")
    found = fact_violations(fact, "id", "pk", {"nn": "needed"}, {"fk": ("ref", parent, "k")})
    assert {r["rule"]: r["violations"] for r in found.collect()} == {"pk": 3, "nn": 1, "fk": 1}
    assert {r["violations"] for r in fact_violations(fact.limit(0), "id", "pk", {}, {}).collect()} == {0}
