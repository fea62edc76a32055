"""Reading warehouse tables or query results over JDBC with partitioned parallel reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table (or a query) over JDBC.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel, one per task; filters and column selections
    on the result are pushed into those queries.  Bounds only shape the
    ranges: rows outside them are still read, by the first and last range.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        source = table if table is not None else f"({query}) AS q"
        reader = (
            reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    elif table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    return reader.load()
