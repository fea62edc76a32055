"""Exact rounding of ratios and means, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, places: int = 2, factor: int = 1) -> Column:
    """``round(factor * num / den, places)``, half away from zero, as a double.

    ``num`` and ``den`` are exact numbers (integers or decimals).  The quotient is
    rounded with integer division, never through a binary float or a decimal
    division of limited scale, so halves always round the same way.  NULL when
    ``den`` is 0 or either side is NULL.
    """
    scale = 10 ** places
    abs_num = F.abs(num) * F.lit(2 * factor * scale)
    abs_den = F.abs(den)
    k = F.call_function("div", abs_num + abs_den, abs_den * F.lit(2))
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (k * sign).cast("double") / F.lit(float(scale))
    return F.when(den != 0, value)


def pct(count: Column, total: Column, places: int = 2) -> Column:
    """Percentage ``100 * count / total`` rounded half away from zero; NULL on a zero total."""
    return rounded_ratio(count, total, places, factor=100)


def mean_rounded(total: Column, count: Column, places: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return rounded_ratio(total, count, places)
