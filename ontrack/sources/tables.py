"""The input tables, read from a folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ontrack import config, schemas

FEED = "order_lines_raw"
SCORE_REQUESTS = "score_requests"
HOLDOUT_SCORES = "holdout_scores"
CUSTOMER_MARKETS = "customer_markets"

_SCHEMAS = {
    FEED: schemas.RAW_FEED,
    SCORE_REQUESTS: schemas.SCORE_REQUESTS,
    HOLDOUT_SCORES: schemas.HOLDOUT_SCORES,
    CUSTOMER_MARKETS: schemas.CUSTOMER_MARKETS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(schema or _SCHEMAS[name]).parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared working root and read back.

    Steps that read their input several times then compute it once, and a lost
    executor costs only its running tasks.
    """
    path = config.fresh_dir(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_REQUESTS)


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLDOUT_SCORES)


def read_customer_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_MARKETS)
