"""Runs of words that repeat with a fixed period, found in one pass over each text.

A word that occurred ``lag`` words earlier matches on the diagonal of that
lag.  Going through the text, the earlier occurrences of each position raise
the match lengths of their diagonals; a diagonal that no occurrence raises has
ended, and is reported at once if it was long enough.

A run of period p matches on p words or more in a row, so occurrences of single
words say little about long lags.  The scan therefore looks up stretches of
words: the shortest for short lags, twice as long ones for each doubling of the
lag.  Most texts repeat no stretch at all and need no scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:long,length:long,period:long>>"


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the stretches made of a left one and the right one that starts ``shift`` words later."""
    n = len(right) - shift
    if n <= 0:
        return np.zeros(0, np.int64)
    return np.unique(left[:n] * (right.max() + 1) + right[shift:], return_inverse=True)[1]


def _stretches(words: np.ndarray, size: int) -> np.ndarray:
    """Numbers of all stretches of ``size`` words; equal stretches share a number."""
    if size == 1:
        return words
    half = size // 2
    return _joined(_stretches(words, half), _stretches(words, size - half), half)


def _scan(stretches: np.ndarray, size: int, lags: range, least: int, found: dict[tuple[int, int], int]) -> None:
    """Add to ``found`` the period by start and length of each run whose period is in ``lags``."""
    order = np.argsort(stretches, kind="stable")
    same = stretches[order[1:]] == stretches[order[:-1]]
    before = np.full(len(stretches), -1)
    before[order[1:][same]] = order[:-1][same]
    near = np.flatnonzero((before >= 0) & (np.arange(len(before)) - before < lags.stop))
    earlier, first = before.tolist(), {}
    active: dict[int, int] = {}

    def close(last: int) -> None:
        for lag, count in active.items():
            matched = count + size - 1
            if matched >= lag and matched + lag >= least:
                run = (last + size - matched - lag, matched + lag)
                found[run] = min(lag, found.get(run, lag))

    last = -2
    for i in near.tolist():
        if i != last + 1:
            close(last)
            active = {}
        raised = {}
        j = earlier[i]
        step = i - j
        if step in lags:
            raised[step] = active.pop(step, 0) + 1
        if step <= size:
            # Occurrences one step apart lie in a single run; multiples of its period would only find it again.
            first[i] = (first[j][0], step) if first.get(j, (0, 0))[1] == step else (j, step)
            j = first[i][0]
        j = earlier[j]
        while j >= 0 and i - j < lags.stop:
            if i - j in lags:
                raised[i - j] = active.pop(i - j, 0) + 1
            j = earlier[j]
        close(last)
        active, last = raised, i
    close(last)


def find_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each maximal run of ``least`` words and two periods or more, in order."""
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    size, low, found = (least + 1) // 2, 1, {}
    if len(words) < least or len(number) == len(words):
        return []
    stretches = _stretches(numbers, size)
    while 2 * low <= len(words) and len(stretches) and stretches.max() + 1 < len(stretches):
        _scan(stretches, size, range(low, 2 * size), least, found)
        stretches, low, size = _joined(stretches, stretches, size), 2 * size, 2 * size
    return [(start, length, period) for (start, length), period in sorted(found.items())]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period left of each run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def periodic_runs(docs: DataFrame, *, least: int = 12) -> DataFrame:
    """doc_id, n_words, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are split at ASCII white space.  A run is a longest possible stretch
    of at least ``least`` words in which words one period apart are equal, and
    which holds its smallest period twice or more.  ``collapsed`` has the words
    outside runs and the first period of each, one space between them.  Null
    and empty texts have no words and no runs, repeated rows stay, and other
    columns are ignored.  Texts are never cut.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                runs = find_runs(words, least)
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                texts.append(b" ".join(collapse(words, runs) if runs else words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return whole.mapInArrow(search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
