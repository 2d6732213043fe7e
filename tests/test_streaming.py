"""Incremental jobs: after a stop and a restart they equal the batch operators; merges are idempotent.

The purchase rows are made up for the test: repeated same-day units split across loads,
a late row newer than a buyer's kept rows, null keys and a null price.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.operators.purchases import daily_purchase_stats, recent_articles
from basketwise.operators.ratings import decayed_scores, interaction_ratings
from basketwise.sources import schemas
from basketwise.sources.tables import typed_purchases
from basketwise.streaming import jobs
from basketwise.streaming.arrivals import purchase_arrivals
from tests.helpers import assert_same_rows

ARROW = pa.schema([("t_dat", pa.string()), ("customer_id", pa.string()), ("article_id", pa.int64()),
                   ("price", pa.float64()), ("sales_channel_id", pa.int32()), ("loaded_at", pa.timestamp("us"))])


def _loads() -> list[pd.DataFrame]:
    def load(night: str, rows):
        at = dt.datetime.fromisoformat(night) + dt.timedelta(hours=2)
        return pd.DataFrame([(d, c, a, p, ch, at) for d, c, a, p, ch in rows], columns=ARROW.names)

    return [
        load("2024-03-02", [("2024-03-01", "c1", 11, 0.1, 1), ("2024-03-01", "c1", 11, 0.1, 1),
                            ("2024-03-01", "c2", 12, None, 2), (None, "c2", 13, 0.2, 2)]),
        load("2024-03-03", [("2024-03-01", "c1", 11, 0.1, 1), ("2024-03-02", "c1", 12, 0.3, 2),
                            ("2024-03-02", None, 12, 0.3, 2), ("2024-03-02", "c3", 14, 0.05, 1)]),
        load("2024-03-20", [("2024-03-19", "c1", 15, 0.2, 1), ("2024-03-19", "c2", 11, 0.1, 1),
                            ("2024-03-19", "c3", 14, 0.05, 1)]),
        load("2024-04-10", [("2024-03-25", "c3", 16, 0.4, 2), ("2024-04-09", "c1", 11, 0.1, 1),
                            ("2024-02-28", "c2", 14, 0.1, 2), ("2024-04-09", "c2", None, 0.1, 2)]),
    ]


def _land(folder: str, frames: list[pd.DataFrame], first: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, pdf in enumerate(frames, start=first):
        path = os.path.join(folder, f"load-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(pdf, schema=ARROW, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _batch(spark, frames):
    pdf = pd.concat(frames, ignore_index=True)
    return typed_purchases(spark.createDataFrame(pa.Table.from_pandas(pdf, schema=ARROW, preserve_index=False).to_pandas(),
                                                 schema=schemas.PURCHASES))


def _from_files(spark, files: dict[str, pd.DataFrame]):
    return reduce(DataFrame.union, [_batch(spark, [pdf]).withColumn("source_file", F.lit(name)) for name, pdf in files.items()])


def test_streams_survive_a_restart_and_equal_the_batch_result(spark, tmp_path):
    loads = _loads()
    landing, out = str(tmp_path / "landing"), str(tmp_path)
    runs = [
        (jobs.daily_stats_stream, "daily"), (jobs.decayed_scores_stream, "decayed"),
        (jobs.recent_articles_stream, "recent"), (jobs.weekly_sales_stream, "weekly"),
        (jobs.rating_loads_stream, "ratings"),
    ]
    for first, part in ((0, loads[:2]), (2, loads[2:])):
        _land(landing, part, first)
        for start, name in runs:
            q = start(purchase_arrivals(spark, landing, files_per_batch=1), f"{out}/{name}", f"{out}/{name}_ckpt")
            jobs.await_caught_up(q)
    batch = _batch(spark, loads)
    assert_same_rows(jobs.read_daily_stats(spark, f"{out}/daily").toPandas(), daily_purchase_stats(batch).toPandas())
    assert_same_rows(jobs.read_decayed_scores(spark, f"{out}/decayed").toPandas(), decayed_scores(batch).toPandas())
    assert_same_rows(jobs.read_recent_articles(spark, f"{out}/recent").toPandas(), recent_articles(batch, 10).toPandas())
    ratings, _ = interaction_ratings(batch)
    assert_same_rows(jobs.read_ratings(spark, f"{out}/ratings").toPandas(), ratings.toPandas())
    weekly = jobs.read_weekly_sales(spark, f"{out}/weekly").toPandas().sort_values(["week_start", "sales_channel_id"])
    assert weekly["units"].sum() == 14 and weekly["priced_units"].sum() == 13
    first_week = weekly[(weekly["week_start"] == dt.date(2024, 2, 26)) & (weekly["sales_channel_id"] == 1)].iloc[0]
    assert (first_week["units"], first_week["buyers"]) == (4, 2)  # c1 three units, c3 one


def test_a_stop_in_the_middle_of_a_write_loses_no_row(spark, tmp_path, monkeypatch):
    landing, loads, add = str(tmp_path / "landing"), _loads(), jobs.add_rows
    _land(landing, loads, 0)
    runs = {jobs.daily_stats_stream: (jobs.read_daily_stats, daily_purchase_stats), jobs.decayed_scores_stream: (jobs.read_decayed_scores, decayed_scores),
            jobs.recent_articles_stream: (jobs.read_recent_articles, recent_articles)}

    def stop_halfway(batch, batch_id, path):
        add(batch.where("crc32(customer_id) % 2 = 0") if batch_id == 2 else batch, batch_id, path)
        if batch_id == 2:
            raise InterruptedError("stopped for the test")

    for start, (read, expected) in runs.items():
        table, checkpoint = str(tmp_path / start.__name__), str(tmp_path / f"{start.__name__}-progress")
        monkeypatch.setattr(jobs, "add_rows", stop_halfway)
        with pytest.raises(StreamingQueryException):
            jobs.await_caught_up(start(purchase_arrivals(spark, landing, files_per_batch=1), table, checkpoint))
        monkeypatch.setattr(jobs, "add_rows", add)
        jobs.await_caught_up(start(purchase_arrivals(spark, landing, files_per_batch=1), table, checkpoint))
        assert_same_rows(read(spark, table).toPandas(), expected(_batch(spark, loads)).toPandas())


def test_merging_a_load_twice_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    loads = _loads()
    files = {f"load-{i}": pdf for i, pdf in enumerate(loads)}
    for name, pdf in files.items():
        jobs.merge_rating_loads(_from_files(spark, {name: pdf}), store)
    once = jobs.read_ratings(spark, store).toPandas()
    jobs.merge_rating_loads(_from_files(spark, {"load-1": loads[1]}), store)
    jobs.merge_rating_loads(_from_files(spark, {"load-2": loads[2], "load-3": loads[3]}), store)
    assert_same_rows(jobs.read_ratings(spark, store).toPandas(), once)
    ratings, _ = interaction_ratings(_batch(spark, loads))
    assert_same_rows(once, ratings.toPandas())


def test_a_load_over_several_files_and_merges_counts_in_full(spark, tmp_path):
    store, loads = str(tmp_path / "store"), _loads()
    # The first two rows of this load are equal units of one purchase, in different files.
    parts = {"late": loads[3], "first-a": loads[0][:1], "first-b": loads[0][1:], "second": loads[1], "third": loads[2]}
    for name, pdf in parts.items():
        jobs.merge_rating_loads(_from_files(spark, {name: pdf}), store)
    ratings, _ = interaction_ratings(_batch(spark, loads))
    assert_same_rows(jobs.read_ratings(spark, store).toPandas(), ratings.toPandas())


def test_scores_are_kept_by_a_native_aggregation(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, _loads(), 0)
    scores = jobs.decayed_scores_stream(purchase_arrivals(spark, landing), str(tmp_path / "scores"), str(tmp_path / "progress"))
    jobs.await_caught_up(scores)
    assert scores.lastProgress["stateOperators"][0]["operatorName"] == "stateStoreSave"


def test_buyers_share_states(spark, tmp_path, monkeypatch):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "recent")
    _land(landing, _loads(), 0)
    monkeypatch.setattr(jobs, "BUYER_GROUPS", 1)
    recent = jobs.recent_articles_stream(purchase_arrivals(spark, landing, files_per_batch=1), table, str(tmp_path / "progress"), 2)
    jobs.await_caught_up(recent)
    assert recent.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert_same_rows(jobs.read_recent_articles(spark, table).toPandas(), recent_articles(_batch(spark, _loads()), 2).toPandas())


def test_merged_loads_are_written_in_the_order_of_customers(spark, tmp_path):
    store = str(tmp_path / "store")
    # Made-up purchases of many customers who take turns.
    pdf = pd.concat([_loads()[0][:1].assign(customer_id=f"c{i % 300:03d}", article_id=i) for i in range(1200)], ignore_index=True)
    jobs.merge_rating_loads(_from_files(spark, {"load": pdf}), store)
    for table in ("day_groups", "raw_scores"):
        files = [pq.ParquetFile(f).read(["customer_id"])["customer_id"].to_pylist() for f in (tmp_path / "store" / table).rglob("*.parquet")]
        assert sum(map(len, files)) == 1200 and all(ids == sorted(ids) for ids in files)
