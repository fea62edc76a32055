"""First or latest whole row per key.

Both run as one shuffle on the key.  ``row_number() == 1`` lets Spark plan a
partial ``WindowGroupLimit`` before the exchange, so every map task already
keeps a single row per key: a key repeated in a third of all rows costs no
more shuffle than any other.  The order columns must make the choice unique
(or the tied rows identical), so the result never depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_row_in_key"


def _ordering(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row first in ``order`` (ascending column names or sort Columns)."""
    w = Window.partitionBy(*keys).orderBy(*_ordering(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row last in ``order``, i.e. highest on the first column, then the next."""
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in order])
