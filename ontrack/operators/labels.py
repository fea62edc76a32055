"""One spelling for labels that differ only in case, accents or trailing spaces.

Spark's collated strings decide which spellings are equal, so a comparison is
the one that a database with such a collation makes.  The most frequent
spelling of a label stands for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Root order of the Unicode collation at its primary level, trailing spaces left out.
SAME_LABEL = "UNICODE_CI_AI_RTRIM"


def label_spellings(df: DataFrame, attributes: Sequence[str], collation: str = SAME_LABEL) -> DataFrame:
    """Each spelling of each attribute: ``rows`` that hold it, and ``label``, the spelling to use.

    That is the one with the most rows, on a tie the first in code-point order.
    Rows are counted by their combination of attributes first, so that few are
    left when attributes are taken apart.  NULL is no spelling.
    """
    together = df.groupBy(*attributes).agg(F.count("*").alias("_n"))
    apart = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("spelling")) for a in attributes]))
    spellings = together.select(apart.alias("s"), "_n").where("s.spelling IS NOT NULL").groupBy("s.attribute", "s.spelling").agg(
        F.sum("_n").alias("rows"))
    equal = Window.partitionBy("attribute", F.collate("spelling", collation)).orderBy(F.col("rows").desc(), "spelling")
    return spellings.select("attribute", "spelling", F.first("spelling").over(equal).alias("label"), "rows")


def with_labels(df: DataFrame, spellings: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """``df`` with each attribute in the spelling to use, all else unchanged."""
    changes = spellings.where("spelling <> label")
    out = df
    for a in attributes:
        own = changes.where(F.col("attribute") == a).select(F.col("spelling").alias("_from"), F.col("label").alias("_to"))
        out = out.join(own, out[a] == F.col("_from"), "left").withColumn(a, F.coalesce("_to", a)).drop("_from", "_to")
    return out.select(df.columns)
