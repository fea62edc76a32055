"""Constraint and row-count audits, re-aimed from database enforcement to counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(tables: Mapping[str, tuple[DataFrame, Mapping[str, Sequence[str]]]], nullable: Sequence[str] = ()) -> DataFrame:
    """For each rule of each table, the rows whose key occurs more than once, or is NULL.

    A rule names the columns of a key.  Each table is scanned once and all keys are
    counted in one shuffle, as text.  Grouping treats NULL as equal to NULL;
    for the ``nullable`` rules a NULL by itself is no violation.
    """
    parts = []
    for df, rules in tables.values():
        keys = [F.struct(F.lit(rule).alias("rule"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key")) for rule, columns in rules.items()]
        parts.append(df.select(F.explode(F.array(*keys)).alias("k")).select("k.*"))
    counts = union_all(parts).groupBy("rule", "key").agg(F.count("*").alias("n"))
    bad = (F.col("n") > 1) | (F.exists("key", lambda k: k.isNull()) & ~F.col("rule").isin(list(nullable)))
    found = counts.groupBy("rule").agg(F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("found"))
    names = [rule for _, rules in tables.values() for rule in rules]
    every = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("rule"))
    return every.join(found, "rule", "left").select("rule", F.coalesce("found", F.lit(0)).cast("long").alias("violations"))


def fact_violations(df: DataFrame, key: str, key_rule: str, required: Mapping[str, str],
                    references: Mapping[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows of ``df`` that break each rule, from one scan.

    ``key`` must be unique and not NULL, the ``required`` columns not NULL, and each
    reference (column, parent, parent's key) NULL or present in its parent.
    """
    rows = df.select(key, *[F.col(c).isNull().alias(rule) for rule, c in required.items()], *[
        F.col(c).alias(f"_{i}") for i, (c, _, _) in enumerate(references.values())])
    for i, (rule, (_, parent, parent_key)) in enumerate(references.items()):
        known = parent.select(F.col(parent_key).alias(f"_{i}")).distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, f"_{i}", "left").withColumn(rule, F.col(f"_{i}").isNotNull() & F.col("_known").isNull()).drop(f"_{i}", "_known")
    rules = [*required, *references]
    by_key = rows.groupBy(key).agg(F.count("*").alias("_n"), *[F.count_if(F.col(f"`{r}`")).alias(r) for r in rules])
    repeated = F.sum(F.when((F.col("_n") > 1) | F.col(key).isNull(), F.col("_n")).otherwise(0))
    totals = by_key.agg(repeated.alias(key_rule), *[F.sum(f"`{r}`").alias(r) for r in rules])
    found = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("long").alias("violations")) for r in (key_rule, *rules)]
    return totals.select(F.explode(F.array(*found)).alias("v")).select("v.*")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count."""
    return union_all([
        t.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, t in tables.items()
    ])
