"""The incremental jobs: each reads purchase loads as a stream and keeps a table current.

* ``daily_stats_stream``   -- priced units and spend per customer, article and day. A
  native streaming aggregation without a watermark, so a row counts however late it comes
  and a purchase dated ahead cannot push others out; the price is one small state entry per
  group.
* ``decayed_scores_stream`` -- recency-weighted raw score per customer and article. The
  square of same-day repeats makes the score non-additive across batches, so a native
  aggregation keeps the rows and priced rows of each pair and day, and reading adds up the days.
* ``recent_articles_stream`` -- each buyer's latest rows. The state holds the
  current top ``n`` of each buyer only, so it stays bounded however much a buyer purchases.
* ``weekly_sales_stream``  -- units, revenue and buyers per purchase week and channel.
  Distinct buyers are not additive, so the stream keeps (week, channel, customer) groups
  and the report rolls them up, which is exact and reads a table far smaller than purchases.
* ``merge_rating_loads``   -- the ratings table merged load by load (see its docstring).

Each streaming job checkpoints its progress and state, so a stopped query resumes where
it stopped, and only adds full current rows (see ``sink``), so a stop during a write loses nothing
and replaying an uncommitted batch is harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from basketwise import DEFAULT_AS_OF
from basketwise.functions.columns import not_after
from basketwise.operators.purchases import DAY_KEYS, valid_purchases
from basketwise.operators.ratings import ScoreFence, rate, score_fence
from basketwise.streaming.sink import add_rows, current_rows, customer_bucket

PAIR_KEYS = ["customer_id", "article_id"]
WEEK_KEYS = ["week_start", "sales_channel_id", "customer_id"]


def _start(stream: DataFrame, write, checkpoint: str, output_mode: str = "update",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def await_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, and raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- day groups ---------------------------------------------------------------------------

def daily_stats_stream(arrivals: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep (customer_id, article_id, t_dat, day_count, day_spend) current in ``table_path``."""
    groups = (
        valid_purchases(arrivals)
        .groupBy(*DAY_KEYS)
        .agg(F.count("price").alias("day_count"), F.sum("price").alias("day_spend"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch.select(*DAY_KEYS, "day_count", F.coalesce("day_spend", F.lit(0.0)).alias("day_spend")), batch_id, table_path)

    return _start(groups, write, checkpoint, available_now=available_now)


def read_daily_stats(spark: SparkSession, table_path: str) -> DataFrame:
    return current_rows(spark, table_path, DAY_KEYS)


# ---- recency scores -----------------------------------------------------------------------

def decayed_scores_stream(arrivals: DataFrame, table_path: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the rows and priced rows per customer, article and age in days at ``as_of`` current in ``table_path``."""
    groups = (
        valid_purchases(arrivals).where(not_after("t_dat", as_of))
        .groupBy(*PAIR_KEYS, F.datediff(F.lit(as_of).cast("date"), F.col("t_dat")).alias("age"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, batch_id, table_path)

    return _start(groups, write, checkpoint, available_now=available_now)


def read_decayed_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """(customer_id, article_id, raw_score), summed over the days of each pair."""
    return current_rows(spark, table_path, [*PAIR_KEYS, "age"]).groupBy(*PAIR_KEYS).agg(
        F.sum(F.col("rows") * F.col("priced") / (F.col("age") + 1)).alias("raw_score"))


# ---- latest purchases ---------------------------------------------------------------------

BUYER_GROUPS = 4096
_RECENT_STATE = "customers array<string>, days array<int>, articles array<bigint>"
_RECENT_OUT = "customer_id string, rank int, article_id bigint, t_dat date"


def _latest_rows(n_recent: int):
    def latest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["customer_id", "day", "article_id"], ascending=[True, False, True], ignore_index=True)
        rows["rank"] = rows.groupby("customer_id").cumcount() + 1
        return rows[rows["rank"] <= n_recent]

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        columns = ["customer_id", "day", "article_id"]
        kept = pd.DataFrame(dict(zip(columns, state.get))) if state.exists else None
        touched: set[str] = set()
        for pdf in batches:
            touched.update(pdf["customer_id"])
            kept = latest(pdf[columns] if kept is None else pd.concat([kept[columns], pdf[columns]]))
        state.update(tuple(kept[c].tolist() for c in columns))
        out = kept[kept["customer_id"].isin(touched)]
        yield pd.DataFrame({
            "customer_id": out["customer_id"].to_numpy(),
            "rank": out["rank"].to_numpy(np.int32),
            "article_id": out["article_id"].to_numpy(np.int64),
            "t_dat": pd.to_datetime(out["day"].to_numpy(np.int64), unit="D").date,
        })
    return update


def recent_articles_stream(arrivals: DataFrame, table_path: str, checkpoint: str, n_recent: int = 10,
                           available_now: bool = True) -> StreamingQuery:
    """Keep each buyer's latest ``n_recent`` rows (t_dat desc, article_id asc) in ``table_path``.

    Buyers share ``BUYER_GROUPS`` states, each updated for all its buyers at once.
    """
    rows = valid_purchases(arrivals).select(
        customer_bucket(buckets=BUYER_GROUPS).alias("buyers"),
        "customer_id", "article_id", F.datediff(F.col("t_dat"), F.lit("1970-01-01").cast("date")).alias("day"))
    latest = rows.groupBy("buyers").applyInPandasWithState(
        _latest_rows(n_recent), _RECENT_OUT, _RECENT_STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, batch_id, table_path)

    return _start(latest, write, checkpoint, available_now=available_now)


def read_recent_articles(spark: SparkSession, table_path: str) -> DataFrame:
    # A buyer's list never gets shorter, so the last row of each rank belongs to the last list.
    return current_rows(spark, table_path, ["customer_id", "rank"])


# ---- weekly channel sales -----------------------------------------------------------------

def weekly_sales_stream(arrivals: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep units, priced units and revenue per (week_start, channel, customer) in ``table_path``."""
    groups = (
        arrivals.where(F.col("t_dat").isNotNull())
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("t_dat"))))
        .groupBy(*WEEK_KEYS)
        .agg(F.count(F.lit(1)).alias("units"), F.count("price").alias("priced_units"),
             F.sum("price").alias("revenue"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch.select(*WEEK_KEYS, "units", "priced_units", F.coalesce("revenue", F.lit(0.0)).alias("revenue")), batch_id, table_path)

    return _start(groups, write, checkpoint, available_now=available_now)


def read_weekly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """Roll the (week, channel, customer) groups up to one row per week and channel."""
    return current_rows(spark, table_path, WEEK_KEYS).groupBy("week_start", "sales_channel_id").agg(
        F.sum("units").alias("units"), F.sum("priced_units").alias("priced_units"),
        F.sum("revenue").alias("revenue"), F.count("customer_id").alias("buyers"),
    )


# ---- ratings merged load by load ----------------------------------------------------------

def merge_rating_loads(batch: DataFrame, store: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Merge purchase rows, with the ``source_file`` that each came from, into the ratings of ``store``.

    The store holds ``day_groups`` (customer, article, day, source file, rows, priced rows) and
    ``raw_scores`` (customer, article, raw score), both partitioned by customer bucket, and a
    one-row ``fence``. Day groups are only ever added. Groups of the same source file are one
    group, so merging a file again changes nothing, while a load may arrive in any number
    of files, in any order and over several merges. A file must be merged as a whole, as file
    streams do. Raw scores of the touched buckets are recomputed from their day groups (every
    day of a pair lies in the pair's bucket), so a merge that was interrupted anywhere is
    repaired by running it again. The fence is recomputed from all raw scores, and ratings
    are rated on read with it, so a moved cap or range is reflected in every pair without
    rewriting the table.
    """
    spark = batch.sparkSession
    days_path, raw_path, fence_path = f"{store}/day_groups", f"{store}/raw_scores", f"{store}/fence"
    rows = valid_purchases(batch).where(not_after("t_dat", as_of)).withColumn("bucket", customer_bucket())
    buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
    if not buckets:
        return
    # Dealt out by bucket, rows need no further shuffle for any grouping within it, and written in the order of
    # customers, their long ids take little room.
    added = (
        rows.select("bucket", *DAY_KEYS, "source_file", "price").repartition("bucket")
        .groupBy("bucket", *DAY_KEYS, "source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced"))
    )
    added.sortWithinPartitions("bucket", *DAY_KEYS).write.mode("append").partitionBy("bucket").parquet(days_path)
    merged = (
        spark.read.parquet(days_path).where(F.col("bucket").isin(buckets)).repartition("bucket", "customer_id")
        .groupBy("bucket", *DAY_KEYS, "source_file").agg(F.max("rows").alias("rows"), F.max("priced").alias("priced"))
        .groupBy("bucket", *DAY_KEYS).agg(F.sum("rows").alias("rows"), F.sum("priced").alias("priced"))
    )
    age = F.datediff(F.lit(as_of).cast("date"), F.col("t_dat")) + 1
    raw = merged.groupBy("bucket", *PAIR_KEYS).agg(F.sum(F.col("rows") * F.col("priced") / age).alias("raw_score"))
    (raw.sortWithinPartitions("bucket", *PAIR_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(raw_path))
    fence = score_fence(spark.read.parquet(raw_path).select(*PAIR_KEYS, "raw_score"))
    fence.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(fence_path)


def rating_loads_stream(arrivals: DataFrame, store: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                        available_now: bool = True) -> StreamingQuery:
    """Merge every landed load into the ratings store, resuming after the last merged one."""
    return _start(arrivals, lambda b, i: merge_rating_loads(b, store, as_of), checkpoint,
                  output_mode="append", available_now=available_now)


def read_ratings(spark: SparkSession, store: str) -> DataFrame:
    """The stored ratings: raw scores rated with the stored fence."""
    row = spark.read.parquet(f"{store}/fence").first()
    fence = ScoreFence(**row.asDict())
    return rate(spark.read.parquet(f"{store}/raw_scores").select(*PAIR_KEYS, "raw_score"), fence)
