"""Screening of nightly purchase loads, so that one bad row does not stop training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise import DEFAULT_AS_OF
from basketwise.sources.tables import DATE_PATTERN


def purchase_faults(as_of: str = DEFAULT_AS_OF) -> Column:
    """What is wrong with a raw purchase row, as an array that is empty for a good one.

    Rows without day, customer or article would be dropped silently, and a day that is no ``YYYY-MM-DD`` date or
    lies after ``as_of`` would fail the job.
    """
    day = F.when(F.col("t_dat").rlike(DATE_PATTERN), F.try_to_date("t_dat", "yyyy-MM-dd"))
    faults = {
        "missing_day": F.col("t_dat").isNull(),
        "missing_customer": F.col("customer_id").isNull(),
        "missing_article": F.col("article_id").isNull(),
        "unreadable_day": F.col("t_dat").isNotNull() & day.isNull(),
        "future_day": day > F.lit(as_of).cast("date"),
    }
    return F.array_compact(F.array(*(F.when(found, name) for name, found in faults.items())))


def screen_purchases(raw: DataFrame, out_path: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Write the faulty rows of ``raw`` with their ``reasons``, and the others unchanged, as two tables under ``out_path``.

    Returns both as read back. Together they hold exactly the rows of ``raw``, and the accepted ones pass every check of
    the training job. A rerun with the same path replaces both.
    """
    marked = raw.withColumn("reasons", purchase_faults(as_of))
    tables = {"rejected": marked.where(F.size("reasons") > 0), "accepted": marked.where(F.size("reasons") == 0).drop("reasons")}
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{out_path}/{name}")
    rejected, accepted = (raw.sparkSession.read.schema(rows.schema).parquet(f"{out_path}/{name}") for name, rows in tables.items())
    return rejected, accepted
