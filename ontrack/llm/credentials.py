"""Spans of texts that look like credentials: known shapes, and high entropy.

Known shapes are an assignment to a telling name, an access key, and a long
hexadecimal string.  Beside them, any long run of key characters is a
candidate, unless it has no digits and its letters are those of ordinary words; a window slides over it, and if its Shannon entropy reaches
the threshold of the run's character class, the run is reported unless the
allow-list covers it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds and patterns in the order of equal starts; the last group's length decides an assignment.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_ASSIGNED = 12
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*+[A-Za-z0-9])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Character classes, first match first, and the bits per character that a window must reach.
#: About 99 of 100 random keys of 20 characters reach the limit of their class.
CLASSES = [
    (r"^[0-9]+$", 2.45),
    (r"^[0-9A-Fa-f]+$", 2.9),
    (r"^([^A-Z0-9]+|[^a-z0-9]+)$", 3.2),  # letters of one case
    (r"^[^0-9]+$", 3.55),  # letters of both cases
    (r"^([^A-Z]+|[^a-z]+)$", 3.34),  # digits and letters of one case
    (r"", 3.64),
]
#: Runs without digits read like words if so many percent of their letters are among the commonest; random ones have 46 %.
COMMON, WORDY = "etaoinsrhldu", 70
#: Public or harmless strings: UUIDs, placeholders, and paths of plain words.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|placeholder|x{6}|^/?([a-z]++[/_-])+[a-z]*[0-9]{0,4}$"
_BLOCK = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _sums_before(lengths: Column) -> Column:
    """For each entry the sum of those before it; whole blocks are summed first, so long arrays stay cheap."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(lengths) / _BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: _total(F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))))
    ends = F.aggregate(sums, F.array(F.lit(0)), lambda a, x: F.array_append(a, F.element_at(a, -1) + x))
    return _let(ends, lambda e: F.transform(
        lengths,
        lambda _, i: F.get(e, F.floor(i / _BLOCK).cast("int")) + _total(F.slice(lengths, i - i % _BLOCK + 1, i % _BLOCK)),
    ))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Non-overlapping matches from the left: start, end (code points, exclusive) and the group's text."""
    nothing = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def place(m: Column) -> Column:
        steps = F.transform(m["found"], lambda x, i: F.length(F.get(m["between"], i)) + F.length(x))
        return _let(steps, lambda s: _let(_sums_before(s), lambda before: F.transform(m["found"], lambda x, i: F.struct(
            (F.get(before, i) + F.length(F.get(m["between"], i))).alias("start"),
            (F.get(before, i) + F.get(s, i)).alias("end"),
            F.get(m["group"], i).alias("text"),
        ))))

    found = F.struct(
        F.split(text, pattern).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"),
    )
    return F.when(text.rlike(pattern), _let(found, place)).otherwise(nothing)


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters in a row.

    The sum of c * log2(c) over the window's character counts c changes only
    by the character that leaves and the one that enters.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    empty = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(chars: Column, weights: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            first = F.greatest(i - window, F.lit(0))
            held = F.slice(chars, first + 1, i - first)
            kept = F.when(i >= window, F.slice(chars, first + 2, F.lit(window - 1))).otherwise(held)
            count = lambda where, x: F.size(F.filter(where, lambda y: y == x))
            return _let(F.struct(
                F.when(i >= window, count(held, F.get(chars, first))).otherwise(F.lit(0)).alias("leaving"),
                count(kept, F.get(chars, i)).alias("entering"),
            ), lambda n: _let(
                state["sum"] - F.get(weights, n["leaving"]) + F.get(weights, F.greatest(n["leaving"] - 1, F.lit(0)))
                + F.get(weights, n["entering"] + 1) - F.get(weights, n["entering"]),
                lambda total: F.struct(total.alias("sum"), F.greatest(
                    state["best"], F.when(i >= window - 1, math.log2(window) - total / window).otherwise(F.lit(0.0))
                ).alias("best")),
            ))

        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), empty, step)["best"]

    return _let(F.split(text, ""), lambda chars: _let(weight, lambda weights: slide(chars, weights)))


def _reads_like_words(text: Column) -> Column:
    letters = F.regexp_replace(F.lower(text), "[^a-z]+", "")
    common = F.length(F.regexp_replace(letters, f"[^{COMMON}]+", ""))
    return ~text.rlike("[0-9]") & (common * 100 >= F.length(letters) * WORDY)


def find_secrets(docs: DataFrame, *, allowed: str = ALLOWED) -> DataFrame:
    """One row per document: doc_id and ``spans`` (start, rank, kind, end), ordered by start and kind.

    Kinds are assign, access, hex and entropy; ``allowed`` suppresses only the
    last.  Offsets count code points.  A null or empty text has no spans,
    repeated rows stay, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def needed(x: Column) -> Column:
        bits = F.lit(CLASSES[-1][1])
        for pattern, value in reversed(CLASSES[:-1]):
            bits = F.when(x.rlike(pattern), F.lit(value)).otherwise(bits)
        return bits

    kinds = [
        ("assign", F.filter(_matches(text, ASSIGN, 1), lambda m: F.length(m["text"]) >= LEAST_ASSIGNED)),
        ("access", _matches(text, ACCESS)),
        ("hex", _matches(text, HEX)),
        ("entropy", F.filter(
            _matches(text, CANDIDATE),
            lambda m: ~m["text"].rlike(allowed) & ~_reads_like_words(m["text"]) & (peak_entropy(m["text"]) >= needed(m["text"])),
        )),
    ]

    def labelled(rank: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
        ))

    spans = [labelled(rank, kind, found) for rank, (kind, found) in enumerate(kinds)]
    return docs.select(F.col("doc_id").cast("long"), F.sort_array(F.concat(*spans)).alias("spans"))
