"""Typed reading of raw purchases and the rating formulas, on small tables the tests build.

All rows are made up for the tests; they include repeated units, null keys, a NaN price,
a zero price and an unparsable day.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketwise.operators import purchases as P
from basketwise.operators.ratings import decayed_scores, interaction_ratings
from basketwise.sources.tables import read_purchases, read_shoppers

AT = dt.datetime(2024, 6, 2, 2, 0)
ROWS = [
    ("2024-06-01", "a", 1, 0.1, 1, AT), ("2024-06-01", "a", 1, 0.1, 1, AT), ("2024-06-01", "a", 1, None, 1, AT),
    ("2024-05-01", "a", 2, 0.0, 2, AT), ("2024-05-02", "a", 2, float("nan"), 2, AT),
    ("2024-06-01", "b", 1, 0.3, 2, AT), (None, "b", 3, 0.2, 1, AT), ("2024-06-01", None, 3, 0.2, 1, AT),
    ("2024-03-03", "b", 2, 0.05, 1, AT),
]


def _write(path, rows, drop: str | None = None):
    cols = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id", "loaded_at"]
    types = [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.int32(), pa.timestamp("us")]
    table = pa.table({c: pa.array([r[i] for r in rows], type=t) for i, (c, t) in enumerate(zip(cols, types))})
    if drop:
        table = table.drop_columns([drop])
    pq.write_table(table, path)
    return str(path)


def test_purchases_keep_every_row_and_type_it(spark, tmp_path):
    df = read_purchases(spark, _write(tmp_path / "p.parquet", ROWS))
    assert df.count() == len(ROWS)
    assert dict(df.dtypes)["t_dat"] == "date"
    assert df.where(F.col("price").isNull()).count() == 2  # the null and the NaN price
    assert df.where(F.col("price") == 0).count() == 1


def test_missing_column_and_bad_day_fail(spark, tmp_path):
    with pytest.raises(ValueError):
        read_purchases(spark, _write(tmp_path / "nocol.parquet", ROWS, drop="price"))
    bad = read_purchases(spark, _write(tmp_path / "bad.parquet", ROWS + [("2024-13-45", "c", 1, 0.1, 1, AT)]))
    with pytest.raises(Exception):
        bad.collect()


def test_day_groups_and_recency_scores_follow_the_formula(spark, tmp_path):
    df = read_purchases(spark, _write(tmp_path / "p.parquet", ROWS))
    stats = {(r["customer_id"], r["article_id"], str(r["t_dat"])): (r["day_count"], r["day_spend"])
             for r in P.daily_purchase_stats(df).collect()}
    assert stats[("a", 1, "2024-06-01")] == (2, pytest.approx(0.2))
    assert stats[("a", 2, "2024-05-02")] == (0, 0.0)
    assert len(stats) == 5  # rows with a null day or customer are not valid
    enriched = P.enriched_transactions(df, "2025-01-01")
    assert enriched.count() == 7
    spend = {r["customer_id"]: r["total_spend"] for r in P.monthly_spend(enriched).collect()}
    assert spend["a"] == pytest.approx(3 * 0.2)  # three rows of the day group each carry its spend

    scores = {(r["customer_id"], r["article_id"]): r["raw_score"] for r in decayed_scores(df, "2025-01-01").collect()}
    # a's three units of article 1 on one day, two of them priced: weight 3 rows x 2 priced
    assert scores[("a", 1)] == pytest.approx(3 * 2 / age("2024-06-01"))
    assert scores[("a", 2)] == pytest.approx(1 * 1 / age("2024-05-01") + 1 * 0 / age("2024-05-02"))
    ratings, fence = interaction_ratings(df, "2025-01-01")
    got = sorted(r["score"] for r in ratings.collect())
    assert got[0] == pytest.approx(1.0) and got[-1] == pytest.approx(10.0)
    assert fence.pairs == len(scores)


def age(day: str) -> int:
    """Days from ``day`` to 2025-01-01, plus one."""
    return (dt.date(2025, 1, 1) - dt.date.fromisoformat(day)).days + 1


def test_purchase_after_as_of_fails(spark, tmp_path):
    df = read_purchases(spark, _write(tmp_path / "p.parquet", ROWS))
    with pytest.raises(Exception):
        P.enriched_transactions(df, "2024-05-15").collect()
    with pytest.raises(Exception):
        decayed_scores(df, "2024-05-15").collect()


def test_results_do_not_depend_on_input_partitioning(spark, tmp_path):
    df = read_purchases(spark, _write(tmp_path / "p.parquet", ROWS))
    a = P.recent_articles(df, 3).collect()
    b = P.recent_articles(df.repartition(5), 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ra, _ = interaction_ratings(df, "2025-01-01")
    rb, _ = interaction_ratings(df.repartition(4, "article_id"), "2025-01-01")
    assert sorted((r[0], r[1], round(r[2], 9)) for r in ra.collect()) == sorted((r[0], r[1], round(r[2], 9)) for r in rb.collect())


def test_shopper_defaults_fill_only_nulls(spark, tmp_path):
    table = pa.table({
        "customer_id": ["s1", "s2", "s3"], "FN": pa.array([1, None, None], pa.int32()),
        "Active": pa.array([None, 1, None], pa.int32()), "club_member_status": [None, "LEFT CLUB", "ACTIVE"],
        "fashion_news_frequency": ["None", None, "NONE"], "age": pa.array([None, 30, 17], pa.int32()),
        "postal_code": ["x", "y", "z"],
    })
    pq.write_table(table, tmp_path / "s.parquet")
    rows = {r["customer_id"]: r for r in read_shoppers(spark, str(tmp_path / "s.parquet")).collect()}
    assert rows["s1"]["club_member_status"] == "ACTIVE" and rows["s1"]["fashion_news_frequency"] == "None"
    assert rows["s2"]["fashion_news_frequency"] == "NONE" and rows["s2"]["club_member_status"] == "LEFT CLUB"
    assert rows["s1"]["age"] is None
    assert rows["s2"]["age"] == 30
