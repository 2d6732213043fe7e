"""Keyed tables that streams keep current by adding rows only.

Every micro-batch carries complete current rows for the keys it changed. ``add_rows`` appends them with
the number of their batch, and ``current_rows`` reads the table as it stands: of each key, the row
of its last batch. Nothing is ever rewritten, so a stop in the middle of a write loses no row; the
restarted stream repeats the batch under its number, and rows that were added twice count once.

A batch adds at most one row per purchase in it, so the table never outgrows the purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER_BUCKETS = 64


def customer_bucket(col: str = "customer_id", buckets: int = CUSTOMER_BUCKETS) -> Column:
    """A stable hash bucket of a customer id, for partitioning customer-keyed tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def add_rows(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the current rows of the keys that micro-batch ``batch_id`` changed.

    Batch numbers must rise for as long as the table is kept, as those of one stream checkpoint do.
    """
    batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last row added for each of the ``keys`` (null is a key too)."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    # One number per column, unlike a struct of them, is aggregated by hashing, without a sort of the table.
    return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
