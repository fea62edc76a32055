"""Benchmark passages inside training documents, found by spaced seeds.

A seed hashes the words that a fixed mask keeps from a short window; the words
it skips may differ.  Seeds of documents and benchmark items are joined, hits
on the same alignment are put together, and all words that lie side by side on
it are then compared one by one.  Items too short for a seed are looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.llm.storage import hinted, stored

#: Word offsets that each mask keeps, within eight words.
MASKS = {0: (0, 1, 3, 4, 6, 7), 1: (0, 2, 3, 5, 6, 7)}
SPAN = 8


def words(text: Column) -> Column:
    """Hashes of a text's lower-case words; punctuation and white space separate them."""
    return F.transform(F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _placed(df: DataFrame, name: str, masks: dict[int, tuple[int, ...]]) -> DataFrame:
    """``name``, position and seed, one row for each mask and position at which it fits into ``words``."""
    n = F.size("words")
    least = min(mask[-1] for mask in masks.values())

    def seed(m: int, mask: tuple[int, ...], i: Column) -> Column:
        value = F.xxhash64(F.lit(m), *[F.get("words", i + k) for k in mask])
        return value if mask[-1] == least else F.when(i + mask[-1] < n, value)

    seeds = F.transform(F.sequence(F.lit(0), n - 1 - least), lambda i: F.array(*[seed(m, mask, i) for m, mask in masks.items()]))
    at = df.select(name, F.posexplode(F.when(n > least, seeds)).alias(f"{name}_at", "seeds"))
    return at.select(name, f"{name}_at", F.explode("seeds").alias("seed")).where("seed IS NOT NULL")


def _passages(same: Column, n_words: Column, least_words: int, percent: int) -> Column:
    """Passages among the matching positions ``same`` of an item of ``n_words``: first, last (exclusive), matched.

    Each starts and ends with a match and reaches as far as ``percent`` % of
    its words match; the next one is sought behind it.
    """
    kind = "array<struct<first:int,last:int,matched:int>>"

    def search(at: Column) -> Column:
        def step(state: Column, a: Column) -> Column:
            length = lambda b: F.get(at, b) - F.get(at, a) + 1
            ends = F.filter(F.sequence(a, F.size(at) - 1), lambda b: (b - a + 1) * 100 >= length(b) * percent)
            reached = F.transform(F.array(F.array_max(ends)), lambda b: F.struct(
                F.get(at, a).alias("first"), (F.get(at, b) + 1).alias("last"), (b - a + 1).alias("matched")
            ))
            enough = lambda p: (p["last"] - p["first"] >= least_words) | (p["matched"] * 100 >= n_words * percent)
            behind = F.coalesce(F.get(state, F.size(state) - 1)["last"], F.lit(0)) <= F.get(at, a)
            return F.when(behind, F.concat(state, F.filter(reached, enough).cast(kind))).otherwise(state)

        return F.aggregate(F.sequence(F.lit(0), F.size(at) - 1), F.array().cast(kind), step)

    return F.flatten(F.transform(F.filter(F.array(same), lambda at: F.size(at) > 0), search))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, least_words: int = 13, percent: int = 80) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, ``leaks`` (item_id, start, end, matched) and ``contaminated``.

    A passage counts if, on one alignment, it has at least ``least_words``
    words of which ``percent`` % match, or if ``percent`` % of the whole item
    match.  Offsets count words.  Items of fewer than eight words count only
    where all their words stand; they are reported, but since any text may say
    "yes", they alone do not make a document ``contaminated``.  Null and empty texts hold nothing.  Rows
    without an id are left out, since they cannot be named; repeated rows are
    checked once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), words(F.col("text")).alias("words"))
    items = stored(items.where("item IS NOT NULL AND size(words) > 0").distinct(), "items")
    whole = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), "text")
    texts = whole.select("doc", words(F.col("text")).alias("words"))
    short = {-r[0]: tuple(range(r[0])) for r in items.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect()}
    seeds = _placed(items, "item", MASKS)
    for m, mask in short.items():
        seeds = seeds.unionByName(_placed(items.where(F.size("words") == len(mask)), "item", {m: mask}))
    seeds = hinted(stored(seeds.distinct(), "seeds"))
    hits = _placed(texts, "doc", MASKS | short).join(seeds, "seed")
    hits = stored(hits.select("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(), "hits")
    named = hinted(stored(hits.select("doc").distinct(), "leaking"))
    hits = hits.join(items.withColumnRenamed("words", "item_words"), "item")
    near = whole.join(named, "doc").select("doc", words(F.col("text")).alias("words")).distinct().join(hits, "doc")
    size = F.size("item_words")
    same = F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.get("words", i + F.col("shift")) == F.get("item_words", i))
    found = near.select("doc", "item", "shift", (size >= SPAN).alias("telling"), F.explode(_passages(same, size, least_words, percent)).alias("p"))
    leak = F.struct(
        F.col("item").alias("item_id"), (F.col("p.first") + F.col("shift")).alias("start"),
        (F.col("p.last") + F.col("shift")).alias("end"), F.col("p.matched").alias("matched"),
    )
    return found.groupBy(F.col("doc").alias("doc_id")).agg(
        F.sort_array(F.collect_set(leak)).alias("leaks"), F.bool_or("telling").alias("contaminated"))
