"""Purchase loads read as a stream, in the order they landed.

A landing folder receives one or more Parquet files per nightly load, with the raw purchase
columns (``loaded_at`` included), in any folder layout below it. The file source hands
files to micro-batches oldest first (by modification time, so loads must land in
``loaded_at`` order), at most ``files_per_batch`` files per batch, and records in its
checkpoint which files were taken, so a restarted query neither skips nor repeats a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.sources import schemas
from basketwise.sources.tables import typed_purchases

FILES_PER_BATCH = 1000


def purchase_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Typed purchase rows of a landing folder with their ``source_file``, as a streaming DataFrame."""
    raw = (
        spark.readStream.schema(schemas.PURCHASES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    return typed_purchases(raw, F.col("_metadata.file_path").alias("source_file"))
