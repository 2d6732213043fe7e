"""The corpus pipeline: from raw documents to a deduplicated and rebalanced training mix.

Language identification drops what has no known language, near-duplicate detection keeps one
document of each group, repeated strings are cut from later documents, documents with
benchmark items go, and the sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwise.llm import stages
from basketwise.session import materialize

STAGES = [
    ("language identification", stages.known_languages),
    ("near-duplicate removal", stages.without_near_copies),
    ("repeated string removal", stages.without_repeated_strings),
    ("benchmark decontamination", stages.without_benchmarks),
    ("source mixing", stages.mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
