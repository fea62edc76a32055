"""Key lookups against dimension-like tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def null_safe_lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    take: Sequence[tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Join ``right`` to ``left`` on column pairs where NULL matches NULL.

    ``take`` lists (right column, output name) pairs to carry over.  ``right``
    must be unique on its key columns, so the lookup never adds rows.  Spark
    still plans this as an equi-join (hash or sort-merge, or broadcast when
    adaptive execution measures the right side as small).
    """
    r = right.select(
        *[right[rc].alias(f"_lk_{i}") for i, (_, rc) in enumerate(on)],
        *[right[src].alias(dst) for src, dst in take],
    )
    cond = reduce(
        lambda a, b: a & b,
        [left[lc].eqNullSafe(r[f"_lk_{i}"]) for i, (lc, _) in enumerate(on)],
    )
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_lk_{i}" for i in range(len(on))])
