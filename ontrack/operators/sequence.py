"""Dense 1..n numbering in a global order, without one giant task.

A window with no partition moves every row into a single task.  Instead the
rows are cut into ranges of the ordering key (bounds from an approximate
percentile, so ranges hold about the same number of rows), each range is
counted, the few counts are accumulated into offsets, and rows are numbered
inside their range plus the range's offset.  The rows are written out first,
so these three passes do not repeat the work behind them.  Only the range bounds reach the
driver, and only the offsets table (one row per range) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.sources.tables import written

_PER_RANGE = 20  # a range is off by at most a tenth of its rows
_KEY, _BUCKET, _COUNT, _OFFSET = "_seq_key", "_seq_bucket", "_seq_count", "_seq_offset"


def in_ranges(df: DataFrame, bounds: list[float], key: str, out_col: str) -> DataFrame:
    """Add the number of the range between ``bounds`` that ``key`` falls in; without bounds there is one range."""
    if not bounds:
        return df.withColumn(out_col, F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=splits, inputCol=key, outputCol=out_col).transform(df)


def dense_sequence(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str,
    *,
    start: int = 1,
    bucket_key: Column | None = None,
    groups: Sequence[str] = (),
    ranges: int | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Add ``out_col`` numbering rows ``start, start+1, ...`` in ascending ``order_cols``.

    ``order_cols`` must be unique per row (within its group) and non-NULL.
    ``bucket_key`` is a numeric column that never decreases along that order
    (default: the first order column); it only decides which range a row
    falls in.  With ``groups``, numbering restarts at ``start`` in each group;
    the offsets table then has one row per (group, range), so the number of
    groups must stay small.  One task merges the percentile sketches of all
    others, and they grow with ``accuracy``: by default it is just fine enough
    for ranges of about equal size.
    """
    spark = df.sparkSession
    n_ranges = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = (bucket_key if bucket_key is not None else F.col(order_cols[0])).cast("double")
    keyed = written(df.withColumn(_KEY, key), out_col)
    if n_ranges > 1:
        fractions = [i / n_ranges for i in range(1, n_ranges)]
        row = keyed.select(F.percentile_approx(_KEY, fractions, accuracy or _PER_RANGE * n_ranges)).first()
        bounds = sorted({b for b in (row[0] or []) if b is not None})
    else:
        bounds = []
    bucketed = in_ranges(keyed, bounds, _KEY, _BUCKET)
    counts = bucketed.groupBy(*groups, _BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, _BUCKET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    in_range = Window.partitionBy(*groups, _BUCKET).orderBy(*[F.col(c).asc() for c in order_cols])
    return (
        bucketed.join(F.broadcast(offsets), [*groups, _BUCKET])
        .withColumn(out_col, (F.row_number().over(in_range) + F.col(_OFFSET) + F.lit(start - 1)).cast("long"))
        .drop(_KEY, _BUCKET, _OFFSET)
    )
