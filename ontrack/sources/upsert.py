"""A keyed table kept at the latest version of every key, merged on read.

Each increment is written once to its own folder and committed with a marker
(see ``appends``).  The table's content is, per key, the row that is last in
the version order (for example latest extraction time, then highest
position) over all committed increments.  Taking the latest is idempotent
and order-free, so re-running an increment, splitting rows differently or
resuming after a stop gives the same table.  ``compact`` folds the committed
increments into one new base so later reads scan one folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontrack.operators.dedup import latest_per_key
from ontrack.operators.key_marks import mark_known
from ontrack.sources import appends, fs, versioned
from ontrack.sources.tables import written

_AGAIN = "_key_again"


def latest_of_stored(rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]) -> DataFrame:
    """The latest row per key of ``rows`` read from files.

    Few keys have several versions.  Keys alone are counted first, and only rows
    whose key occurs again are shuffled whole.
    """
    again = written(rows.groupBy(*keys).agg(F.count("*").alias(_AGAIN)).where(F.col(_AGAIN) > 1).select(*keys), "repeated_keys")
    marked = mark_known(rows, keys, again, _AGAIN)
    once, several = marked.where(~F.col(_AGAIN)).drop(_AGAIN), marked.where(_AGAIN).drop(_AGAIN)
    return once.unionByName(latest_per_key(several, keys, version_cols))


def merge_increment(spark: SparkSession, root: str, increment: DataFrame, keys: Sequence[str],
                    version_cols: Sequence[str], name: str | None = None) -> str:
    """Commit an increment, already reduced to its latest row per key."""
    rows = latest_of_stored(written(increment, "increment"), keys, version_cols)
    return appends.append_batch(spark, f"{root}/increments", rows, name)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                version_cols: Sequence[str]) -> DataFrame:
    """The table: latest row per key over the newest compacted base and every committed increment."""
    parts = appends.read_table(spark, f"{root}/increments", schema)
    base = versioned.latest(f"{root}/base", spark)
    if base is not None:
        covered = set(fs.read_text(spark, f"{base}/covers.txt").split())
        names = [n for n in appends.committed_batches(spark, f"{root}/increments") if n not in covered]
        parts = spark.read.schema(schema).parquet(f"{base}/rows")
        if names:
            parts = parts.unionByName(
                spark.read.schema(schema).parquet(*[f"{root}/increments/batches/{n}" for n in names]))
    return latest_of_stored(parts, keys, version_cols)


class ContentChanged(RuntimeError):
    """A compacted table does not hold what the table held before."""


def _exact_text(field: T.StructField) -> Column:
    """A value as text that no other value of its column has, after its length; "-" for NULL."""
    value = F.col(f"`{field.name}`")
    match field.dataType:
        case T.TimestampType():
            text = F.unix_micros(value).cast("string")
        case T.BinaryType():
            text = F.hex(value)
        case T.StructType() | T.ArrayType():
            micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
            text = F.when(value.isNotNull(), F.to_json(F.struct(value), {"ignoreNullFields": "false", **micros}))
        case _:
            text = value.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _row_digest(schema: T.StructType) -> Column:
    """SHA-256 of all values of a row."""
    return F.unhex(F.sha2(F.concat(*map(_exact_text, schema.fields)), 256))


def same_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> bool:
    """Whether two tables with one row per key hold the same rows, value by value.

    Rows are compared by a digest of all their values, so that only keys and digests are shuffled.
    """
    a = before.select(*[F.col(k).alias(f"a_{k}") for k in keys], _row_digest(before.schema).alias("before"))
    b = after.select(*[F.col(k).alias(f"b_{k}") for k in keys], _row_digest(before.schema).alias("after"))
    match = reduce(and_, [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys])
    return a.join(b, match, "full").where(~F.col("before").eqNullSafe(F.col("after"))).isEmpty()


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
            version_cols: Sequence[str]) -> DataFrame:
    """Fold every committed increment into a new base; returns that base, read back.

    The base is published only if each key's row equals the one read before.
    Until then, and after a stop midway, readers keep the old base and increments.
    """
    names = appends.committed_batches(spark, f"{root}/increments")
    current = read_latest(spark, root, schema, keys, version_cols)
    version, folder = versioned.new_version(f"{root}/base")
    current.write.mode("errorifexists").parquet(f"{folder}/rows")
    base = spark.read.schema(schema).parquet(f"{folder}/rows")
    if not same_rows(current, base, keys):
        raise ContentChanged(f"the compacted base in {folder} differs from the table; it was not published")
    fs.create_text(spark, f"{folder}/covers.txt", "\n".join(names))
    versioned.publish(spark, f"{root}/base", version)
    return base
