"""The text operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm import chat, credentials, jaccard, leaks, mixing, pages, periodic, quality, repairs, repeats, token_counts, vectors, wavelet
from ontrack.llm.storage import read
from ontrack.llm.vocabulary import tokenizer_file

VOCABULARY = "word_bpe_49k.json"


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the written shards, and their checksum."""
    path = wavelet.write_tokens(read(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))
    return wavelet.read_documents(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, read back from the formatted text and its loss mask."""
    read = chat.format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("segments")).alias("loss"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of likely credentials in each document, with counts and a checksum of those of known shape."""
    found = credentials.find_secrets(read(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles that overlap by 90 %."""
    return jaccard.similar_documents(read(spark, data_dir, "documents"), words=3, percent=90)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by links at a cosine of 0.95 or more."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the benchmark items of which it holds a passage, where, and whether they tell of a leak."""
    docs = read(spark, data_dir, "documents")
    found = leaks.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("contaminated", F.lit(False)).alias("contaminated"), F.coalesce("leaks", F.array()).alias("leaks")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a sample with balanced sources, languages and topics should hold each document, and how often it does."""
    drawn = mixing.sampling_weights(read(spark, data_dir, "documents"))
    return drawn.select("row.doc_id", "row.source", "row.lang", "topic", "n_words", "probability", "copies", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores learned from four fifths of the labels; the other fifth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, data_dir, "labels").where(~held_out)
    scored = quality.score_quality(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any passage of 200 bytes that occurs twice."""
    cut = repeats.cut_repeats(read(spark, data_dir, "documents"), keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def periodic_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each text, its longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic.periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.rank")).alias("length"), "longest.period",
        F.expr("-longest.rank * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, and its length in characters."""
    return pages.extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def conversation_repairs(turns: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired checksum of each conversation in ``known``, without turns too."""
    found = repairs.repair_report(repairs.repair_conversations(turns))
    empty = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    texts = {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))}
    return known.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left").withColumns(empty | texts)
