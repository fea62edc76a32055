"""Repair of small conversations made up for these tests."""

import hashlib
import random
from functools import lru_cache

from ontrack.llm import repairs

FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and letters of the best edits among all, by trying each edit at each turn."""

    @lru_cache(None)
    def rest(i, last, added):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if i < len(turns):
            speaker, cut, gone = "xsua"[turns[i] & 3], (turns[i] >> 2) & 1, turns[i] & 8
            ways = [("D", 3, last)]
            if not gone:
                ways += [("R", 2 + cut, FOLLOWING[last])]
                ways += [("K", cut, speaker)] if speaker == FOLLOWING[last] or (speaker, last) == ("s", "") else []
            found += [(cost + more[0], edit + more[1]) for edit, cost, now in ways if (more := rest(i + 1, now, 0))]
        if added < 4 and (more := rest(i, FOLLOWING[last], added + 1)):
            found.append((2 + more[0], "I" + more[1]))
        return min(found, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(3000):
        turns = bytes(draw.randrange(16) for _ in range(draw.randint(0, 11)))
        assert "".join(e for e, _ in repairs.edits(turns)) == cheapest(turns)[1]


def test_turns_are_repaired_in_place(spark):
    rows = [
        (1, 2, "assistant", "Hello."), (1, 1, "user", "Hi!"), (1, 4, "user", "And"), (1, 5, "user", " \t"), (1, 1, "user", "Hi!"),
        (2, None, None, None), (None, 0, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    found = {}
    for r in repairs.repair_conversations(turns).collect():
        found.setdefault(r["conv_id"], []).append(tuple(r)[1:])
    assert found[1] == [
        (1, "user", "Hi!", None, "K", "user"), (1, "user", "Hi!", "duplicate", "D", None), (2, "assistant", "Hello.", None, "K", "assistant"),
        (4, "user", "And", "truncated", "D", None), (5, "user", " \t", "blank", "D", None),
    ]
    assert found[2] == [(None, "", "", "blank", "D", None)] and [r[4] for r in found[None]] == ["I", "K"]
    report = {r["conv_id"]: r for r in repairs.repair_report(repairs.repair_conversations(turns)).collect()}
    kept = "user:Hi!\nassistant:Hello."
    assert tuple(report[1])[1:] == (1, 1, 1, 1, 2, 9, "KDKDD", hashlib.sha256(kept.encode()).hexdigest())
    assert repairs.repair_report(repairs.repair_conversations(turns.limit(0))).count() == 0


def test_one_conversation_may_fill_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turns = spark.range(500).selectExpr("id div 400 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
        report = repairs.repair_report(repairs.repair_conversations(turns)).orderBy("conv_id").collect()
        assert [(r["cost"], r["audit"]) for r in report] == [(0, "K" * 400), (0, "K" * 100)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
