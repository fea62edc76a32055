"""An append-only table whose batches land whole or not at all.

Each batch is written to its own new folder and then committed by creating
one marker file; readers only see committed batches.  A batch interrupted
before its marker is invisible, and earlier batches are never touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ontrack.sources import fs

_MARKERS = "_committed"


def append_batch(spark: SparkSession, root: str, batch: DataFrame, batch_name: str | None = None) -> str:
    """Append one batch; returns its committed name."""
    name = f"{batch_name or 'batch'}-{uuid.uuid4().hex[:12]}"
    batch.write.mode("errorifexists").parquet(f"{root}/batches/{name}")
    fs.create_text(spark, f"{root}/{_MARKERS}/{name}", name)
    return name


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, f"{root}/{_MARKERS}") if not n.startswith(".")]


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed batches as one table (empty, with the schema, before the first append)."""
    names = committed_batches(spark, root)
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batches/{n}" for n in names])
