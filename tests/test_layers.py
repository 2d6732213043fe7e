"""Convex layers hold the best points of every direction, and recommendations from them equal scoring all articles."""

from __future__ import annotations

import numpy as np
import pytest
from basketwise.operators.recommend import recommend_cfmf


def test_recommendations_from_layers_equal_scoring_all_articles(spark):
    """Made-up customers, one of whom owns more than the layers allow for."""
    rng = np.random.default_rng(3)
    loadings = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(1500, 2)).tolist())], "article_id long, vector array<double>").repartition(2)
    owned = [(f"c{c}", int(a), float(rng.integers(1, 10))) for c in range(60) for a in rng.choice(1500, 300 if c == 7 else rng.integers(1, 60), replace=False)]
    ratings = spark.createDataFrame(owned, "customer_id string, article_id long, score double")
    every, some = (recommend_cfmf(ratings, loadings, 8, layers_from=at).toPandas().sort_values(["customer_id", "rank"], ignore_index=True) for at in (10**9, 0))
    assert len(some) == 60 * 8 and (some[["customer_id", "rank", "article_id"]] == every[["customer_id", "rank", "article_id"]]).all(axis=None)
    two = recommend_cfmf(ratings, loadings, 8, ratings.where("customer_id in ('c1', 'c7')").select("customer_id").distinct(), layers_from=0)
    assert two.count() == 16


def test_customers_without_factors_get_the_lowest_articles_they_lack(spark):
    """Made-up customers who only own articles that no factor holds; one owns the first 150 articles."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(900, 2))
    vectors[:300] = 0
    loadings = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "article_id long, vector array<double>")
    owned = [("few", a, 2.0) for a in (0, 2, 5)] + [("many", a, 3.0) for a in range(150)] + [("other", a, 1.0) for a in (1, 400, 500)]
    ratings = spark.createDataFrame(owned, "customer_id string, article_id long, score double")
    every, some = ({(r.customer_id, r["rank"], r.article_id) for r in recommend_cfmf(ratings, loadings, 4, layers_from=at).collect()} for at in (10**9, 0))
    assert some == every and {("few", 1, 1), ("few", 2, 3), ("many", 1, 150)} <= some and len(some) == 12
