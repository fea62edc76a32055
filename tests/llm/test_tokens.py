"""Token shards and counts against the tokenizer library itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ontrack.llm.token_counts import count_tokens
from ontrack.llm.vocabulary import tokenizer_file
from ontrack.llm.wavelet import WaveletMatrix, read_documents, write_tokens

# Made-up texts with odd characters, special strings and repeated rows.
TEXTS = [
    (1, "The cat's mat, THE END."), (2, None), (2, ""), (3, "a <|endoftext|>b c\td ΣΑΣ é ² 中文 🙂"),
    (5, "word " * 5000), (5, "word " * 5000), (None, "no id"), (9, "x" * 3000),
]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "clash") for i, t in TEXTS], "doc_id long, text string, part int, matrix string")


def expected(spec):
    library = Tokenizer.from_str(spec)
    return [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]


def test_counts_equal_the_library(docs, spec):
    found = sorted(((r["doc_id"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, spec).collect()), key=str)
    assert found == sorted(((i, len(ids), len(ids) > 2048) for i, ids in expected(spec)), key=str)


def test_shards_give_back_all_tokens_in_order(spark, docs, spec):
    found = sorted(read_documents(spark, write_tokens(docs, spec, shard_tokens=1000)).collect(), key=lambda r: r["start"])
    sums = [(i, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())) for i, ids in expected(spec)]
    assert sorted(((r["doc_id"], r["ids_crc32"]) for r in found), key=str) == sorted(sums, key=str)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    named = [r["doc_id"] for r in found if r["doc_id"] is not None]
    assert named == sorted(named)


def test_no_documents_have_no_tokens(spark, docs, spec):
    assert read_documents(spark, write_tokens(docs.limit(0), spec)).count() == count_tokens(docs.limit(0), spec).count() == 0


@pytest.mark.parametrize("top", [1, 2, 700, 70_000])
def test_wavelet_matrix_answers_like_a_list(top):
    ids = np.random.default_rng(top).integers(0, top, 1500)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert (matrix.tokens() == ids).all()
    for i in (0, 511, 512, 1499):
        token = int(ids[i])
        places = np.flatnonzero(ids == token)
        assert matrix[i] == token and matrix.rank(token, i) == (places < i).sum()
        assert matrix.select(token, len(places) - 1) == places[-1] and matrix.select(token, len(places)) == -1


def test_vocabulary_folder_is_a_parameter(spec):
    assert tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]) == spec
