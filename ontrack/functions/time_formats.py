"""Times written in one of several known formats.

Formats are tried in order, and each time is read by the first that fits it.
Two formats that would read one text as different times (``3/4/2017`` by month
or by day) are refused together, since no order of them could be right.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_TIME, ISO_TIME = "M/d/yyyy H:mm", "yyyy-MM-dd HH:mm"
_PARTS = {"yyyy": 0, "MM": 1, "M": 1, "dd": 2, "d": 2, "HH": 3, "H": 3, "mm": 4, "ss": 5}
_LETTERS = re.compile(r"([A-Za-z])\1*")
# Times whose parts can stand for each other, with one digit and with two.
_PROBES = ((2001, 2, 3, 4, 5, 6), (2012, 11, 10, 9, 8, 7), (2010, 10, 11, 12, 12, 11))


class AmbiguousFormats(ValueError):
    """Two time formats read the same text as different times."""


class TimeFormat:
    """A format such as ``M/d/yyyy H:mm``: one letter stands for one or two digits, several for as many."""

    def __init__(self, pattern: str):
        self.pattern = pattern
        self.parts = [m[0] for m in _LETTERS.finditer(pattern)]
        if unknown := set(self.parts) - set(_PARTS):
            raise ValueError(f"unknown parts in time format {pattern!r}: {sorted(unknown)}")
        if not {0, 1, 2} <= {_PARTS[p] for p in self.parts}:
            raise ValueError(f"time format {pattern!r} needs a year, a month and a day")

    @cached_property
    def regex(self) -> str:
        digits = {p: r"(\d{1,2})" if len(p) == 1 else rf"(\d{{{len(p)}}})" for p in self.parts}
        between = map(re.escape, _LETTERS.sub("\0", self.pattern).split("\0"))
        return "^" + "".join(text + digit for text, digit in zip(between, [*map(digits.get, self.parts), r"\z"], strict=True))

    def parse(self, text: Column) -> Column:
        """The wall-clock time, or NULL where the text does not fit or is no real time."""
        part = [F.lit(0)] * 6
        for i, name in enumerate(self.parts, 1):
            part[_PARTS[name]] = F.regexp_extract(text, self.regex, i).cast("int")
        return F.when(text.rlike(self.regex), F.try_make_timestamp_ntz(*part))

    def written(self, time: Sequence[int]) -> str:
        return _LETTERS.sub(lambda m: str(time[_PARTS[m[0]]]).zfill(len(m[0])), self.pattern)

    def read(self, text: str) -> tuple[int, ...] | None:
        if not (found := re.match(self.regex.replace(r"\z", r"\Z"), text)):
            return None
        time = [0] * 6
        for name, digits in zip(self.parts, found.groups(), strict=True):
            time[_PARTS[name]] = int(digits)
        return tuple(time)


def time_formats(patterns: Sequence[str]) -> list[TimeFormat]:
    """The formats in order; fails if one text could be read in two ways."""
    formats = [TimeFormat(p) for p in patterns]
    for one, other in permutations(formats, 2):
        for time in _PROBES:
            text = one.written(time)
            if other.read(text) not in (None, one.read(text)):
                raise AmbiguousFormats(f"{text!r} is a different time in {one.pattern!r} and {other.pattern!r}")
    return formats


def parse_time(text: str | Column, formats: Sequence[TimeFormat]) -> Column:
    """The time in the first format that fits; NULL where none does."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[f.parse(text) for f in formats])


def format_counts(df: DataFrame, columns: Sequence[str], formats: Sequence[TimeFormat]) -> DataFrame:
    """How many times of each column each format read, and how many texts none could read (``pattern`` is NULL)."""
    first = lambda c: F.coalesce(*[F.when(f.parse(F.col(c)).isNotNull(), F.lit(f.pattern)) for f in formats])
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), first(c).alias("pattern"), F.col(c).isNotNull().alias("given")) for c in columns]))
    return df.select(texts.alias("t")).where("t.given").groupBy("t.column", "t.pattern").agg(F.count("*").alias("rows"))
