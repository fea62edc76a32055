"""Telling rows whose key occurs elsewhere from all others, without shuffling the rows.

Each key sets one bit, by its hash, in bitmaps small enough to broadcast: four
bytes a key.  A row whose bit is not set has a key of its own.  Of such rows
about one in thirty shares its bit with some key by chance, so rows that may
match still go through an exact step; those are few enough to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 32
_BITMAP = 1 << 15  # bits in one bitmap of Spark's bitmap functions
_MOST_BITS = 1 << 30  # 128 MB; beyond that more rows match by chance
_NUMBER, _BITS, _PLACE = "_bitmap_number", "_bitmap", "_bit_place"


def _place(columns: Sequence[str], size: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(size))


def mark_known(df: DataFrame, columns: Sequence[str], keys: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: false only where the values of ``columns`` are not in ``keys``.

    ``keys`` has the same columns in the same types and is read twice.  NULL equals NULL.
    """
    size = min(_MOST_BITS, max(_BITMAP, keys.count() * _BITS_PER_KEY))
    place = keys.select(_place(columns, size).alias(_PLACE))
    bitmaps = place.groupBy(F.shiftright(_PLACE, 15).alias(_NUMBER)).agg(
        F.bitmap_construct_agg(F.col(_PLACE) % _BITMAP).alias(_BITS))
    inside = F.col(_PLACE) % _BITMAP
    byte = F.conv(F.hex(F.substring(F.col(_BITS), F.shiftright(inside, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = df.withColumn(_PLACE, _place(columns, size)).withColumn(_NUMBER, F.shiftright(_PLACE, 15))
    return placed.join(F.broadcast(bitmaps), _NUMBER, "left").withColumn(
        out_col, F.coalesce(F.getbit(byte, (inside % 8).cast("int")) == 1, F.lit(False))).drop(_NUMBER, _BITS, _PLACE)
