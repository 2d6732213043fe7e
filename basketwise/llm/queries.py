"""Corpus queries over a folder of tables, one function of (session, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.context_tree import score_texts
from basketwise.llm.decontaminate import benchmark_leaks
from basketwise.llm.fill_in_middle import fill_in_middle, restore
from basketwise.llm.filter_audit import audit_filters, failing_ids
from basketwise.llm.language import identify_language
from basketwise.llm.mixing import mix_sources
from basketwise.llm.near_dedup import near_duplicates
from basketwise.llm.quality import score_quality
from basketwise.llm.sharding import assign_shards
from basketwise.llm.substring_dedup import substring_dedup
from basketwise.llm.suffix_dedup import suffix_dedup
from basketwise.llm.toxicity import score_toxicity
from basketwise.llm.vectors import near_vectors


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(of: int) -> Column:
    """The held-out fold of a document: a checksum of its id, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    docs = documents(spark, folder)
    out = identify_language(docs.select("doc_id", "text"), docs.where(fold(4) != 2))
    return out.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    out = mix_sources(documents(spark, folder).select("doc_id", "text", "source"), [5, 2, 1])
    return out.select("doc_id", "source", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to, named by its smallest id."""
    out = near_duplicates(documents(spark, folder).select("doc_id", "text"))
    return out.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or reworded, with the items they contain."""
    out = benchmark_leaks(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return out.select(F.col("id").alias("doc_id"), "item_id", "coverage")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and from the record of its source and language there."""
    docs = documents(spark, folder).select("doc_id", "text", "source", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = score_quality(docs, docs.where(fold(5) != 1), labels, F.col("source"), F.col("lang"))
    return out.select("doc_id", (fold(5) == 1).alias("held_out"), "evidence", "host_quality", "path_quality", "score", (F.col("score") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels, with the offending spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    out = score_toxicity(docs, docs.where(fold(5) != 0), spark.read.parquet(f"{folder}/labels.parquet"))
    return out.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a byte model and under word frequencies, learned from six sevenths."""
    out = score_texts(documents(spark, folder).select("doc_id", "text"), fold(7) != 2)
    return out.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding, how many others have a cosine of 0.95 or more, and the group they link."""
    out = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return out.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def _removed() -> Column:
    return F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])


def repeated_word_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 13-word sequences of earlier documents."""
    out = substring_dedup(documents(spark, folder).select("doc_id", "text"), words=13)
    return out.select("doc_id", "n_words", _removed().alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier documents."""
    out = suffix_dedup(documents(spark, folder).select("doc_id", "text"), length=50)
    return out.select("doc_id", "n_bytes", _removed().alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with checksums of the result and of what it restores to."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    out = fill_in_middle(documents(spark, folder).select("doc_id", "text"), "character", seed=1, plain_percent=10, spm_percent=20)
    return out.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                      digest(F.col("output")).alias("output_sha256"), digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per source, at each step of every order in which they can run."""
    docs, labels = documents(spark, folder).select("doc_id", "text", "source"), spark.read.parquet(f"{folder}/labels.parquet")
    marked = {"good": labels.where("quality = 1"), "toxic": labels.where("toxic = 1")}
    return audit_filters(docs, failing_ids(docs), {name: t.select(F.col("doc_id").alias("id")) for name, t in marked.items()},
                         F.coalesce("source", F.lit("")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with equal texts together, and each document's place in its shard."""
    out = assign_shards(documents(spark, folder).select("doc_id", "text"), shards=40, overhead=16)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
