"""From raw documents to token shards: quality, near duplicates, leaks, mixing, tokens.

Each stage takes the session, the documents its predecessor kept and the folder
of the input tables; all but the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.jaccard import similar_documents
from ontrack.llm.leaks import find_leaks
from ontrack.llm.mixing import sample
from ontrack.llm.quality import score_quality
from ontrack.llm.queries import VOCABULARY
from ontrack.llm.storage import hinted, read, stored
from ontrack.llm.vocabulary import tokenizer_file
from ontrack.llm.wavelet import read_documents, write_tokens


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``ids``; rows without an id stay."""
    gone = hinted(stored(ids.select(F.col("doc_id").alias("gone")).distinct(), "gone"), 2_000_000)
    return docs.join(gone, docs["doc_id"] == F.col("gone"), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what the quality classifier rejects."""
    return _without(docs, score_quality(docs, read(spark, sf_dir, "labels")).where("predicted = 0"))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of each doc_id."""
    first = _without(docs, similar_documents(docs).where("doc_id <> component_id"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return first
    return _without(first, repeated).unionByName(first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return _without(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")).where("contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics are balanced; scarce kinds are repeated."""
    return sample(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token shards; returns each document's place in them."""
    return read_documents(spark, write_tokens(docs, tokenizer_file(VOCABULARY)))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", different_documents),
    ("benchmark decontamination", unleaked_documents),
    ("source mixing", mixed_documents),
    ("token shards", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written out before the next one starts."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
