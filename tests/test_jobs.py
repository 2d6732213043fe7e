"""End-to-end jobs: CSV round trips, the model store, failed training, approximate search recall."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketwise.operators import neighbors
from basketwise.plans import queries, serving
from basketwise.plans.training import ModelBuilder, train_models
from basketwise.sources.tables import load_raw_tables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_request_answers_follow_n_recs(spark, small_root):
    model = ModelBuilder(load_raw_tables(spark, small_root))
    buyer = model.interaction_ratings.select("customer_id").orderBy("customer_id").first()["customer_id"]
    requests = spark.createDataFrame(
        [(1, buyer, "cfmf", None), (2, buyer, "cf", 2), (3, "no-such-customer", "cbu", 3), (4, None, "cf", 3)],
        "request_id bigint, customer_id string, approach string, n_recs int")
    answers = serving.answer_requests(model, requests, model.clean_articles).toPandas()
    sizes = answers.groupby("request_id").size().to_dict()
    assert sizes == {1: 5, 2: 2}
    bad = spark.createDataFrame([(5, buyer, "CF", 1)], "request_id bigint, customer_id string, approach string, n_recs int")
    with pytest.raises(ValueError):
        serving.answer_requests(model, bad, model.clean_articles)


def _recall(exact, approx, key: str) -> float:
    found = exact.join(approx.select(key, "neighbor_id"), [key, "neighbor_id"], "left_semi")
    per_row = (exact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .join(found.groupBy(key).agg(F.count(F.lit(1)).alias("hit")), key, "left")
               .fillna(0, ["hit"]))
    return per_row.agg(F.avg(F.col("hit") / F.col("n"))).first()[0]


def test_approximate_neighbours_keep_recall(spark, mid_root):
    model = ModelBuilder(load_raw_tables(spark, mid_root))
    for vectors, exact, key in ((model.article_embeddings, model.item_neighbors_content, "article_id"),
                                (model.customer_vectors, model.customer_neighbors, "customer_id")):
        approx = neighbors.approx_vector_neighbors(vectors, key)
        assert approx.where(F.col(key) == F.col("neighbor_id")).count() == 0
        assert approx.groupBy(key, "neighbor_id").count().where(F.col("count") > 1).count() == 0
        recall = _recall(exact.select(key, "neighbor_id"), approx, key)
        assert recall >= 0.9, (key, recall)


def test_approximate_distinct_counts_stay_within_five_percent(spark, mid_root):
    # a coarse sketch would merge two of the three club statuses; few values must be exact
    exact = {(r["table_name"], r["column_name"]): r["n_distinct"] for r in queries.profile_raw_tables(spark, mid_root).collect()}
    approx = {(r["table_name"], r["column_name"]): r["n_distinct"] for r in queries.approx_distinct_counts(spark, mid_root).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) == (n == 0), key
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)
