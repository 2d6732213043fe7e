"""Shoppers who never bought, coverage of the approaches, published tables and summaries of many columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.functions.quantiles import exact_quantiles_of
from basketwise.operators.newcomers import recommend_newcomers
from basketwise.operators.purchases import recent_articles


def test_newcomers_get_what_buyers_of_their_age_rate_highest(spark):
    r = np.random.default_rng(3)
    ages = {f"b{i}": (None, 20, 20, 30, 31)[i % 5] for i in range(40)}
    ages["b99"] = 50  # an age whose buyer rated nothing
    rated = {(f"b{i}", int(a)): float(r.integers(1, 11)) for i in range(40) for a in r.choice(25, 3, replace=False)}
    rated["gone", 77] = 10.0  # not among the registered buyers, but the article is a candidate
    new = {"n1": 20, "n2": 31, "n3": 44, "n4": None, "n5": 50, "n6": 20}
    buyers = spark.createDataFrame(list(ages.items()), "customer_id string, age int")
    shoppers = buyers.union(spark.createDataFrame(list(new.items()), buyers.schema))
    purchases = spark.createDataFrame([(c, 1) for c in ages], "customer_id string, article_id long").withColumn("t_dat", F.current_date())
    purchases = purchases.unionByName(spark.createDataFrame([("n1", None, None)], "customer_id string, article_id long, t_dat date"))
    ratings = spark.createDataFrame([(c, a, s) for (c, a), s in rated.items()], "customer_id string, article_id long, score double")
    got = {}
    for row in recommend_newcomers(purchases, shoppers, ratings, buyers, 12).orderBy("rank").collect():
        got.setdefault(row.customer_id, []).append((row["rank"], row.article_id, pytest.approx(row.score)))
    expected = {}
    for c, age in new.items():
        peers = [b for b, a in ages.items() if a == age and age is not None] or list(ages)
        means = {a: sum(rated.get((b, a), 0.0) for b in peers) / len(peers) for _, a in rated}
        best = sorted(means.items(), key=lambda x: (-round(x[1], 9), x[0]))[:12]
        expected[c] = [(i + 1, a, s) for i, (a, s) in enumerate(best)]
    assert got == expected
    assert recommend_newcomers(purchases, shoppers, ratings, buyers.limit(0), 12).collect() == []


def test_quartiles_of_all_columns_share_their_passes(spark, monkeypatch):
    from basketwise.functions import quantiles

    monkeypatch.setattr(quantiles, "MAX_BRACKET", 20)
    monkeypatch.setattr(quantiles, "ACCURACY", 50)
    r = np.random.default_rng(5)
    data = {"a": r.normal(size=4000), "b": r.integers(0, 3, 4000).astype(float), "c": np.full(4000, 7.0), "d": r.pareto(1, 4000), "e": np.full(4000, np.nan)}
    data["d"][::3] = np.nan
    frame = spark.createDataFrame(list(zip(*(v.tolist() for v in data.values()), strict=True)), "a double, b double, c double, d double, e double")
    got = exact_quantiles_of(frame, list(data), [0.25, 0.5, 0.75])
    for c, v in data.items():
        v = v[~np.isnan(v)]
        assert got[c][0] == len(v)
        assert got[c][1] == ([None] * 3 if not len(v) else pytest.approx(np.quantile(v, [0.25, 0.5, 0.75]).tolist(), abs=1e-12)), c


def test_latest_purchases_reject_days_after_the_reference_day(spark):
    rows = spark.sql("select date'2025-03-01' as t_dat, 'a' as customer_id, 1L as article_id")
    assert recent_articles(rows).count() == 1
    with pytest.raises(Exception):
        recent_articles(rows, as_of="2025-01-01").collect()
