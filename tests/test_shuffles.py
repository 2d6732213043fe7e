"""Purchases are shuffled once for all that is grouped by buyer and article, and tables are compared in one pass."""

from __future__ import annotations

import pytest

from basketwise.operators import cells
from basketwise.operators.factorize import article_embeddings
from basketwise.operators.purchases import enriched_transactions
from basketwise.operators.ratings import decayed_scores
from basketwise.sources.tables import parse_day


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line for line in plan.splitlines())


def test_scores_and_day_groups_need_one_shuffle(spark):
    rows = [("a", 1, "2024-01-01", 0.5, 1), ("a", 1, "2024-01-01", None, 2), ("b", 2, "2024-12-31", 0.25, 1)]
    purchases = spark.createDataFrame(rows, "customer_id string, article_id long, t_dat string, price double, sales_channel_id int")
    purchases = purchases.withColumn("t_dat", purchases["t_dat"].cast("date"))
    scores = decayed_scores(purchases)
    assert _exchanges(scores) == 1 and _exchanges(enriched_transactions(purchases)) == 1
    assert {(r["customer_id"], r["article_id"], r["raw_score"]) for r in scores.collect()} == {("a", 1, 2 / 367), ("b", 2, 0.5)}


def test_days_are_read_without_a_pattern_and_as_strictly(spark):
    """Made-up days, most of which a plain cast would accept."""
    good = spark.createDataFrame([("2024-02-29",), ("1999-12-31",), (None,)], "day string")
    parsed = good.select(parse_day("day").alias("day"))
    assert "RLIKE" not in parsed._jdf.queryExecution().executedPlan().toString()
    assert [str(r.day) for r in parsed.collect()] == ["2024-02-29", "1999-12-31", "None"]
    for day in ("2023-02-29", "2024-1-01", "2024-1-1 5", "2024-1-1T5", "2024-10-1T", "2024-10-1 ", " 2024-1-01", "12024-1-01", "2024-01-01 ", "2024-01", ""):
        with pytest.raises(Exception, match="unparsable purchase day"):
            spark.createDataFrame([(day,)], "day string").select(parse_day("day")).collect()


def test_similar_customers_are_sought_by_number(spark, monkeypatch):
    kinds, search = [], cells.cell_search
    monkeypatch.setattr(cells, "cell_search", lambda q, c, *a, **b: kinds.extend([q.schema["qid"], c.schema["cid"]]) or search(q, c, *a, **b))
    rows = spark.createDataFrame([("b", [1.0, 0.0]), ("a", [1.0, 0.0]), ("c", [1.0, 0.0]), ("d", [0.0, 1.0])], "customer_id string, vector array<double>")
    found = {(r.qid, r["rank"], r.cid) for r in cells.cell_top_k(rows, "customer_id", 2).collect()}
    assert found == {("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "a"), ("c", 2, "b"), ("d", 1, "a"), ("d", 2, "b")}
    assert {k.dataType.simpleString() for k in kinds} == {"bigint"}


def test_text_vectors_are_summed_where_the_weights_lie(spark):
    rows = [(a, f"term{t}", 1.0 + (a * t) % 3) for a in range(12) for t in range(6)]
    weights = spark.createDataFrame(rows, "article_id long, term string, weight double")
    vectors = article_embeddings(weights, weights.select("article_id").distinct(), 3)
    plan = vectors._jdf.queryExecution().sparkPlan().toString()
    assert any("BroadcastHashJoin [term" in line for line in plan.splitlines())
