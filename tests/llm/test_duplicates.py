"""Near duplicates and repeats against brute force, on small made-up rows."""

import random

import numpy as np
import pytest

from ontrack.llm import jaccard, repeats
from ontrack.llm.jaccard import similar_documents, token_classes
from ontrack.llm.repeats import cut_repeats
from ontrack.llm.shingles import shingle_sets, word_hashes
from ontrack.llm.vectors import near_vectors

DOCS = "doc_id long, text string, size int, mark string"


def made_up_texts() -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  TWO", "x"]
    for n in (20, 70, 150):
        base = draw.choices(words, k=n)
        for edits in (0, 0, 1, 2, 5, 12):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(n)] = draw.choice(words)
            texts.append(" ".join(copy))
    texts.append(texts[-1] + " " + texts[-7])
    return list(enumerate(texts))


def lowest_reached(ids: list[int], linked) -> dict[int, int]:
    lowest = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, words, percent):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        k = min(words, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    linked = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], DOCS)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, words=words, percent=percent).collect()}
    reached = lowest_reached(list(sets), linked)
    assert found == {i: (len(s), reached[i]) for i, s in sets.items()}
    assert similar_documents(docs.limit(0)).count() == 0


def test_similar_documents_are_found_by_pairs_of_common_tokens(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_FEW", 1)  # tokens of five documents are common then
    test_similar_documents_equal_all_pairs(spark, 3, 90)


def test_common_tokens_are_told_from_rare_ones_by_exact_counts(spark):
    texts = [("shared " if i < 40 else "") + " ".join(f"w{i}x{j}" for j in range(50)) for i in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    classes = np.frombuffer(token_classes(docs, 1, 50), np.uint8)
    shared, *others = (shingle_sets([w], 1)[0][0] for w in ("shared", "w0x1", "w7x3", "w199x49"))
    at = [int(t) % len(classes) for t in (shared, *others)]
    assert [int(classes[i]) for i in at] == [2, 0, 0, 0] and (classes > 0).sum() == 1


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [5000, 3, 0])
def test_repeats_are_cut_as_by_brute_force(spark, monkeypatch, keep_first, crowded):
    monkeypatch.setattr(repeats, "_CROWDED", crowded)
    rows, length = made_up_texts(), 100
    texts = [(t or "").encode() for _, t in rows]
    seen: dict[bytes, list[tuple[int, int]]] = {}
    for i, text in enumerate(texts):
        for p in range(len(text) - length + 1):
            seen.setdefault(text[p : p + length], []).append((i, p))
    kept = {}
    for i, text in enumerate(texts):
        gone = set()
        for p in range(len(text) - length + 1):
            places = seen[text[p : p + length]]
            if len(places) > 1 and not (keep_first and places[0] == (i, p)):
                gone.update(range(p, p + length))
        kept[i] = bytes(c for p, c in enumerate(text) if p not in gone)
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], DOCS)
    found = cut_repeats(docs, length=length, keep_first=keep_first).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == kept
    assert cut_repeats(docs.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:10] + draw.normal(size=(10, 16)) * 0.08, base[:3] * 7])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    reached = lowest_reached(list(range(len(unit))), lambda a, b: near[a, b])
    expected = {i: (int(near[i].sum()) - 1, reached[i], reached[i] == i) for i in range(len(unit))}
    assert found == expected | {i: (0, i, True) for i, *_ in odd}
    assert near_vectors(table.limit(0)).count() == 0


def test_a_word_of_any_length_is_one_word():
    for size in (1 << 20, (1 << 20) + 5, (5 << 19) + 1):
        word = bytes(97 + i * i % 26 for i in range(size))
        alone, changed = word_hashes(word + b" end"), word_hashes(word[:-1] + b"! end")
        assert len(alone) == 2 and alone[1] == word_hashes(b"end")[0] and alone[0] != changed[0]
        assert word_hashes(b"a " + word + b"\nend").tolist()[1:] == alone.tolist()


def test_counted_tokens_take_a_few_bytes_each_and_are_counted_rightly(spark, monkeypatch):
    tokens = np.random.default_rng(1).integers(0, 2**63, 1 << 20, np.uint64)
    assert jaccard._packed([tokens[:1000], tokens[1000:]]).nbytes < 3 * len(tokens)
    monkeypatch.setattr(jaccard, "_HELD", 10)  # so that each task passes on several parts
    texts = spark.createDataFrame([(f"all {'few ' * (i < 17)}{i}",) for i in range(40)] + [(None,)], "text string")
    found = jaccard.common_tokens(texts, 1, 50).collect()
    assert sorted(r["n"] for r in found) == [17, 40]
