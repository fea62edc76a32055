"""A table stored in parts that are read and replaced one by one.

Each part (a month, say) has its own folder.  A small list says which folder
holds which part; publishing a new list replaces a part at once.  Until then,
and after a stop midway, readers see the old one, and files of other parts are
never touched.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ontrack.sources import fs, versioned

_PART = "_part"


def _publish(spark: SparkSession, root: str, folders: Mapping[str, str]) -> None:
    version, folder = versioned.new_version(root)
    fs.create_text(spark, f"{folder}/parts.json", json.dumps(folders, sort_keys=True))
    versioned.publish(spark, root, version)


def folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part; empty before anything is stored."""
    newest = versioned.latest(root, spark)
    return json.loads(fs.read_text(spark, f"{newest}/parts.json")) if newest else {}


def store(spark: SparkSession, root: str, rows: DataFrame, part: Column) -> None:
    """Store ``rows`` anew, one folder for each value of ``part`` (text without "/").

    Rows of a part are brought together before writing; a large part is spread over several files.
    """
    _, folder = versioned.new_version(f"{root}/rows")
    rows.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(_PART).mode("errorifexists").parquet(folder)
    prefix = f"{_PART}="
    _publish(spark, root, {n.removeprefix(prefix): f"{folder}/{n}" for n in fs.list_names(spark, folder) if n.startswith(prefix)})


def replace(spark: SparkSession, root: str, name: str, rows: DataFrame) -> None:
    """Put ``rows`` in place of the part ``name``."""
    known = folders(spark, root)
    _, folder = versioned.new_version(f"{root}/rows")
    rows.write.mode("errorifexists").parquet(folder)
    _publish(spark, root, known | {name: folder})


def read(spark: SparkSession, root: str, schema: StructType, names: Sequence[str] | None = None) -> DataFrame:
    """The whole table, or only the parts ``names``."""
    known = folders(spark, root)
    chosen = [known[n] for n in (known if names is None else names) if n in known]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)
