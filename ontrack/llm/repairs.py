"""Cheapest repair of conversations with blank, repeated, cut-off, missing or misplaced turns.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn, or nothing at all.  A turn is kept, given another role or
deleted, and empty turns are inserted where one is missing.

The cost of the cheapest way to finish depends on the turns still ahead, so it
is computed backwards, while edits are chosen forwards.  Only every n-th vector
of costs is stored, n being the square root of the number of turns; each block
between two of them is computed again when the forward pass comes to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE_COST, INSERT_COST, RENAME_COST, CUT_COST = 3, 2, 2, 1
# What was said last (nothing, or a turn of SPEAKERS), and who speaks next; a system turn may only open a conversation.
SPEAKERS = ("", "system", "user", "assistant")
_NEXT = (2, 2, 3, 2)
# Cost of finishing after the last turn: nothing is missing at the start and after an answer.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# A turn in one number: its speaker, and whether it is cut off or must go.
_CUT, _GONE = 4, 8

REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, speaker string"
_NAMES = REPAIRED.replace(",", "").split()[::2]


@lru_cache(maxsize=100_000)
def _before(after: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """Least cost of finishing from each state when ``turn`` comes next, given the costs after it."""
    speaker, cut = turn & 3, CUT_COST * bool(turn & _CUT)
    costs = [cost + DELETE_COST for cost in after]
    if not turn & _GONE:
        for state, following in enumerate(_NEXT):
            costs[state] = min(costs[state], after[following] + cut + RENAME_COST * (speaker != following))
        if speaker == 1:
            costs[0] = min(costs[0], after[1] + cut)
    for _ in range(2):
        costs = [min(cost, costs[following] + INSERT_COST) for cost, following in zip(costs, _NEXT, strict=True)]
    return tuple(costs)


def edits(turns: bytes) -> Iterator[tuple[str, int]]:
    """The cheapest edits and the speaker after each: K(eep), R(ename), D(elete) and I(nsert).

    Of equally cheap ones, those whose letters come first in ASCII order.
    """
    n = len(turns)
    size = isqrt(n) + 1
    stored, costs = {n: _END}, _END
    for i in range(n - 1, -1, -1):
        costs = _before(costs, turns[i])
        if i % size == 0:
            stored[i] = costs
    state = 0
    for start in range(0, n, size):
        end = min(start + size, n)
        block = [stored[end]]
        for i in range(end - 1, start - 1, -1):
            block.append(_before(block[-1], turns[i]))
        for i in range(start, end):
            now, after = block.pop(), block[-1]
            turn = turns[i]
            speaker, cut = turn & 3, CUT_COST * bool(turn & _CUT)
            while True:
                following = _NEXT[state]
                if now[state] == after[state] + DELETE_COST:
                    yield "D", 0
                elif now[state] == now[following] + INSERT_COST:
                    state = following
                    yield "I", state
                    continue
                elif speaker == 1 and state == 0 and now[0] == after[1] + cut:
                    state = 1
                    yield "K", state
                else:
                    state = following
                    yield "K" if speaker == following else "R", state
                break
    while _END[state]:
        state = _NEXT[state]
        yield "I", state


class _Conversation:
    """The turns of one conversation: first what decides their edits, then the turns themselves."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.turns = b""
        self.plan: Iterator[tuple[str, int]] | None = None
        self.done = 0

    def decide(self) -> None:
        """Mark repeated turns and choose the edits."""
        digests, codes = (np.concatenate(part) for part in zip(*self.parts, strict=True))
        repeated = np.ones(len(codes), np.uint8)
        repeated[np.unique(digests, return_index=True)[1]] = 0
        self.turns, self.parts = (codes | repeated * _GONE).astype(np.uint8).tobytes(), []
        self.plan = edits(self.turns)

    def rest(self) -> list[tuple[str, int]]:
        return list(self.plan or ())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation, each conversation given twice: without its texts, then with them."""
    current: object = object()
    talk = _Conversation()
    for batch in chain(batches, [None]):
        out: list[tuple] = []

        def inserted(state: int) -> None:
            out.append((current, None, None, "", None, "I", SPEAKERS[state]))

        if batch is None:
            for _, state in talk.rest():
                inserted(state)
        else:
            ids, again, code = (batch.column(c).to_pylist() for c in ("conv_id", "again", "code"))
            turn, role, text = (batch.column(c).to_pylist() for c in ("turn", "role", "text"))
            digest = np.empty(len(ids), [("a", np.int64), ("b", np.int64)])
            digest["a"], digest["b"] = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            codes = np.array(code, np.uint8)
            start = 0
            for i, owner in enumerate(ids):
                if owner != current:
                    for _, state in talk.rest():
                        inserted(state)
                    talk, current, start = _Conversation(), owner, i
                if not again[i]:
                    if i + 1 == len(ids) or again[i + 1] or ids[i + 1] != owner:
                        talk.parts.append((digest[start : i + 1], codes[start : i + 1]))
                    continue
                if talk.plan is None:
                    talk.decide()
                for edit, state in talk.plan:
                    if edit != "I":
                        break
                    inserted(state)
                gone = talk.turns[talk.done] & _GONE
                talk.done += 1
                fault = "blank" if code[i] & _GONE else "duplicate" if gone else "truncated" if code[i] & _CUT else None
                speaker = {"D": None, "K": role[i]}.get(edit, SPEAKERS[state])
                out.append((owner, turn[i], role[i], text[i], fault, edit, speaker))
            start = 0
        if out:
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], _NAMES)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with their faults and edits, and those to insert.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Each conversation's rows stand together in order of ``turn`` (null first;
    then role and text), with inserted turns, which have no ``turn`` and no
    ``role``, where they belong.  ``fault`` is the first that applies:

    - blank: no character but ASCII white space;
    - duplicate: role and text were seen earlier in the conversation;
    - truncated: the last character is not one of ``.!?``.

    ``edit`` is K(eep), R(ename), D(elete) or I(nsert), and ``speaker`` the role
    after it, null for deleted turns.  Blank and duplicate turns are always
    deleted.  Null roles and texts count as empty.  Rows without a conversation
    form one, and without rows there is no result.

    Tasks hold some 20 bytes for each turn of one conversation, never its texts.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    seen = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    whole = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    fault = F.when(seen == "", _GONE).when(~F.substring(seen, -1, 1).isin(".", "!", "?"), _CUT).otherwise(0)
    known = whole.withColumns({
        "code": speaker + fault, "a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "text", "role"),
        "again": F.explode(F.array(F.lit(False), F.lit(True))),
    })
    order = ["conv_id", "again", F.col("turn").asc_nulls_first(), "role", "text"]
    ordered = known.repartition("conv_id").sortWithinPartitions(*order)
    return ordered.withColumn("text", F.when(F.col("again"), F.col("text"))).mapInArrow(_repair, REPAIRED)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_FOLLOWS = frozenset(("su", "ua", "au"))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each conversation, from its rows in order."""
    current: object = object()
    count: dict[str, int] = {}
    trail, digest, least, last, numbers, before, first = bytearray(), sha256(), None, None, 0, None, True
    for batch in chain(batches, [None]):
        out: list[tuple] = []

        def finish() -> None:
            if trail:
                gaps = last - least + 1 - numbers if numbers else 0
                faults = [count.get(k, 0) for k in ("blank", "duplicate", "truncated", "illegal", "cost")]
                out.append((current, gaps, *faults, trail.decode(), digest.hexdigest()))

        for owner, turn, role, text, fault, edit, speaker in zip(*batch.to_pydict().values(), strict=True) if batch else ():
            if owner != current:
                finish()
                current, count, trail, digest = owner, {}, bytearray(), sha256()
                least, last, numbers, before, first = None, None, 0, None, True
            trail += edit.encode()
            if fault:
                count[fault] = count.get(fault, 0) + 1
            price = {"D": DELETE_COST, "I": INSERT_COST, "R": RENAME_COST, "K": 0}[edit] + CUT_COST * (edit != "D" and fault == "truncated")
            count["cost"] = count.get("cost", 0) + price
            if edit != "I":
                if before is not None and before + role[:1] not in _FOLLOWS:
                    count["illegal"] = count.get("illegal", 0) + 1
                before = role[:1]
                if turn is not None and turn != last:
                    least, last, numbers = turn if least is None else least, turn, numbers + 1
            if speaker is not None:
                digest.update(f"{'' if first else chr(10)}{speaker}:{text}".encode())
                first = False
        if batch is None:
            finish()
        if out:
            kinds = [pa.int64()] * 7 + [pa.string()] * 2
            names = REPORT.replace(",", "").split()[::2]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose rows must still stand in its order.

    ``gaps`` counts turn numbers missing between the lowest and the highest,
    ``illegal`` neighbouring turns whose speakers cannot follow each other, and
    ``blank``, ``duplicate`` and ``truncated`` the turns with each fault.  ``cost`` is that of all edits, ``audit`` their
    letters, and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    return repaired.mapInArrow(_report, REPORT)
