"""Periodic runs of words, against a search of every period."""

import random

from ontrack.llm.periodic import collapse, find_runs, periodic_runs


def all_runs(words, least):
    """Every longest stretch by its smallest period, trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i) + 1
    return [(start, length, period) for (start, length), period in sorted(found.items())]


def test_runs_equal_those_of_all_periods():
    draw = random.Random(3)
    for _ in range(1500):
        words, kinds, least = [], draw.choice([1, 2, 3]), draw.choice([2, 5, 12, 19])
        while len(words) < draw.randint(0, 90):
            back = draw.randint(1, max(1, min(len(words), 30)))
            for _ in range(draw.randint(1, 40)):
                words.append(words[-back] if words and draw.random() < 0.98 else draw.randrange(kinds))
        words = [b"%d" % w for w in words]
        assert find_runs(words, least) == all_runs(words, least)


def test_long_runs_take_little_time():
    words = [b"%d" % (i % 700) for i in range(60_000)]
    assert find_runs(words) == [(0, 60_000, 700)] and collapse(words, find_runs(words)) == words[:700]
    assert find_runs([b"a"] * 60_000) == [(0, 60_000, 1)]


def test_texts_keep_one_period_of_each_run(spark):
    texts = [(1, "so \t" + "la di da " * 5 + "end"), (1, None), (2, ""), (3, " \n"), (4, "a b " * 12), (None, "é " * 12)]
    docs = spark.createDataFrame([(*t, 7) for t in texts], "doc_id long, text string, runs int")
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    assert found == [
        (1, 17, [(1, 15, 3)], "so la di da end"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
        (4, 12, [(0, 12, 1)], "a b"), (None, 12, [(0, 12, 1)], "é"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
