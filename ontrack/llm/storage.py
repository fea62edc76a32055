"""Input tables and intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.config import fresh_dir
from ontrack.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared working root and read it back.

    Later steps then start from files every executor sees, so a lost executor
    costs only its running tasks, and the work behind ``df`` is done once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hinted(df: DataFrame, rows: int = 500_000, weight: str = "1") -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast if it has at most ``rows`` rows.

    A larger one is left to a shuffle join.  ``weight`` counts a row with an
    array as several.
    """
    total = df.agg(F.sum(F.expr(weight))).first()[0]
    return F.broadcast(df) if (total or 0) <= rows else df


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` in a stream that is sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(borders, borders[1:], strict=False):
            if start == end:
                continue
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """A stream sorted by ``key`` in tables that each hold all rows of their keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        border = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if border or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            done = [*held, batch.slice(0, border)]
            yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(border))
    if held:
        yield pa.Table.from_batches(held)
