"""Stages of the corpus pipeline: each takes (session, documents, folder) and returns documents.

Every stage keeps the columns of its input, whatever their names, and brings ``n_chars`` up to date where it
changes texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.columns import col, row_of
from basketwise.llm.decontaminate import benchmark_leaks
from basketwise.llm.language import UNKNOWN, has_letter, identify_language
from basketwise.llm.mixing import mix_sources
from basketwise.llm.near_dedup import keep_one
from basketwise.llm.suffix_dedup import suffix_dedup


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The text and the ``used`` columns of each document beside one struct of all but the text, which no operator touches."""
    return docs.select(row_of(docs, ["text"]).alias("document"), "text", *used)


def unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from the struct, except those that were ``changed``."""
    changed = {"text": F.col("text")} | changed
    return found.select(*(changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, and set ``lang`` where it is null.

    If no document has a language to learn from, ``lang`` stays null.
    """
    found = identify_language(packed(docs.where(has_letter(F.col("text"))), "lang"), docs)
    return unpacked(found, docs, lang=F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN))))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 50 bytes and more that an earlier document has; drop documents left without text.

    What a cut leaves of a multi-byte character is removed as well, as are replacement characters in
    texts that were cut.
    """
    cut = suffix_dedup(packed(docs, "doc_id"))
    text = F.replace(F.make_valid_utf8(F.expr("cast(kept as string)")), F.lit("\ufffd"), F.lit(""))
    whole = F.when(F.size("removed") == 0, F.expr("cast(kept as string)")).otherwise(text)
    size = F.when(F.size("removed") == 0, F.col("document").getField("n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else F.lit(None)
    return unpacked(cut.withColumn("text", whole).where((F.size("removed") == 0) | (F.trim("text") != "")), docs, n_chars=size)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*(col(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources come near their weights; repeats are repeated rows."""
    out = mix_sources(packed(docs, "doc_id", "source"), [5, 2, 1])
    return unpacked(out.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))), docs)
