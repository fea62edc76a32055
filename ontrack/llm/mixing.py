"""Sampling documents so that sources, languages and topics get their target weights.

Token mass is summed over cells (source, language, topic).  Iterative
proportional fitting scales the cells to each margin's targets in turn until
all hold at once; a document is then drawn as often as its cell's weight asks,
more than once where a cell has too few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.llm.storage import hinted, stored

MARGINS = ["source", "lang", "topic"]
_SWEEPS = 4  # between two written states


def n_words(text: Column) -> Column:
    """Words of a text, counted by the white space between them; a cheap stand-in for tokens."""
    solid = text
    for space in " \n\t":
        solid = F.replace(solid, F.lit(space), F.lit(""))
    return F.octet_length(text) - F.octet_length(solid) + 1


def topic(text: Column) -> Column:
    """What kind of text it is: empty, table, markup, shouting, note (under 60 words) or prose."""
    share = lambda characters: F.octet_length(F.regexp_replace(text, f"[^{characters}]+", "")) / F.length(text)
    return (
        F.when(F.length(F.trim(text)) == 0, "empty")
        .when(share("|") > 0.03, "table")
        .when(share("*#$%&<>{}") > 0.05, "markup")
        .when(share("A-Z") > 0.4, "shouting")
        .when(n_words(text) < 60, "note")
        .otherwise("prose")
    )


def raked(cells: DataFrame, *, flatten: float = 0.7, tolerance: float = 0.001, sweeps: int = 40) -> DataFrame:
    """``cells`` (the margins and mass) with ``weight``, whose margins meet their targets.

    A value's target is its share of the mass to the power ``flatten``, scaled
    to sum to 1 over its margin: at 1 nothing changes, at 0 all values weigh
    the same.  Targets that no weights can meet end at the closest state after
    ``sweeps`` rounds.
    """
    state = cells.withColumn("weight", F.col("mass") / F.sum("mass").over(Window.partitionBy()))
    for margin in MARGINS:
        totals = cells.groupBy(margin).agg(F.pow(F.sum("mass"), F.lit(flatten)).alias("part"))
        totals = totals.withColumn(f"{margin}_target", F.col("part") / F.sum("part").over(Window.partitionBy()))
        other = totals.select(F.col(margin).alias("value"), f"{margin}_target")
        state = state.join(other, F.col(margin).eqNullSafe(F.col("value"))).drop("value")
    state = stored(state, "cells")
    for _ in range(0, sweeps, _SWEEPS):
        for _ in range(_SWEEPS):
            for margin in MARGINS:
                total = F.sum("weight").over(Window.partitionBy(margin))
                state = state.withColumn("weight", F.col("weight") * F.col(f"{margin}_target") / total)
        state = stored(state, "cells")
        off = [F.abs(F.sum("weight").over(Window.partitionBy(m)) / F.col(f"{m}_target") - 1) for m in MARGINS]
        if (state.select(F.greatest(*off).alias("off")).agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return state


def sampling_weights(docs: DataFrame, *, keep: float = 0.8, flatten: float = 0.7, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its topic, n_words, probability, copies and whether the sample has it (kept).

    The sample holds about ``keep`` times the words of ``docs``, shared out by
    the raked weights.  A cell with fewer words than its weight asks for is
    repeated: ``probability`` is then above 1 and says how often a row comes on
    average, ``copies`` how often it does come.  Texts without words cannot
    carry weight; they are drawn with ``keep``.  The draw depends only on
    ``seed``, doc_id and text, so reruns agree and repeated rows share their
    fate.  Null sources and languages are values of their own, and a null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        F.struct("*").alias("row"), "source", "lang", topic(text).alias("topic"), n_words(text).cast("long").alias("n_words"),
        (F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
    )
    cells = stored(facts.where("topic <> 'empty'").groupBy(*MARGINS).agg(F.sum("n_words").alias("mass")), "cells")
    total = cells.agg(F.sum("mass")).first()[0] or 1
    chances = stored(raked(cells, flatten=flatten).select(
        *[F.col(m).alias(f"cell_{m}") for m in MARGINS], (F.col("weight") / F.col("mass") * (keep * total)).alias("chance")
    ), "chances")
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    drawn = facts.join(hinted(chances), same[0] & same[1] & same[2], "left").withColumn("probability", F.coalesce("chance", F.lit(keep)))
    drawn = drawn.withColumn("copies", F.ceil(F.col("probability") - F.col("draw")).cast("int"))
    return drawn.select("row", "topic", "n_words", "probability", "copies", (F.col("copies") > 0).alias("kept"))


def sample(docs: DataFrame, **settings: float) -> DataFrame:
    """The rows of ``docs`` that ``sampling_weights`` draws, each as often as it says."""
    drawn = sampling_weights(docs, **settings).where("kept")
    return drawn.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
