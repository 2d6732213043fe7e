"""Ratings of similar customers are added up where these customers lie, and give the rows of adding up every pair."""

from __future__ import annotations

import numpy as np

from basketwise.operators.neighbors import customer_neighbors
from basketwise.operators.recommend import recommend_cbu

N = 6


def _tables(spark):
    """Made-up customers, some with equal vectors, some without ratings, and one who rated nearly everything."""
    rng = np.random.default_rng(3)
    vectors = np.round(np.abs(rng.normal(size=(90, 3))) + 0.1, 2)
    vectors[:25] = [1.0, 2.0, 3.0]
    ratings = np.where(rng.random((90, 40)) < 0.12, np.round(rng.uniform(1, 10, (90, 40)), 3), 0.0)
    ratings[7, 2:] = 4.0
    ratings[60:64] = 0
    ids = [f"c{i:02d}" for i in range(90)]
    return ratings, (spark.createDataFrame(list(zip(ids, vectors.tolist())), "customer_id string, vector array<double>"),
                     spark.createDataFrame([(ids[u], int(i) + 100, float(ratings[u, i])) for u, i in zip(*np.nonzero(ratings))],
                                           "customer_id string, article_id long, score double"))


def _rows(df):
    return {(r["customer_id"], r["rank"], r["article_id"], round(r["score"], 7)) for r in df.collect()}


def test_lists_are_those_of_the_full_matrix(spark):
    ratings, (vectors, rated) = _tables(spark)
    neighbors = customer_neighbors(vectors, 5).cache()
    used = np.flatnonzero(ratings.any(axis=0))
    means = ratings.sum(axis=1) / len(used)
    weights = np.zeros((90, 90))
    for r in neighbors.collect():
        weights[int(r.customer_id[1:]), int(r.neighbor_id[1:])] = r.similarity
    scores = means[:, None] + weights @ (ratings - means[:, None]) / weights.sum(axis=1)[:, None]
    expected = set()
    for u in range(90):
        free = [i for i in used if not ratings[u, i]]
        best = sorted(free, key=lambda i: (-round(scores[u, i], 9), i))[:N]
        expected |= {(f"c{u:02d}", rank, int(i) + 100, round(scores[u, i], 7)) for rank, i in enumerate(best, 1)}
    assert _rows(recommend_cbu(rated, neighbors, vectors, N)) == expected
