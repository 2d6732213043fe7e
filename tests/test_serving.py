"""Screened purchases, customer histories, unanswered requests and embeddings of small catalogs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.operators.factorize import article_embeddings
from basketwise.operators.purchases import enriched_transactions
from basketwise.operators.text import tfidf
from basketwise.plans import queries
from basketwise.plans.screening import screen_purchases
from basketwise.plans.serving import customer_history
from basketwise.session import scratch_path
from basketwise.sources import schemas
from basketwise.sources.tables import typed_purchases


def test_bad_purchases_are_set_aside(spark):
    """The rows are made up for the test, most of them deliberately faulty."""
    rows = [("2024-05-01", "a", 1, []), ("2024-05-01", "a", 1, []), ("2025-01-01", "b", 2, []), ("2024-02-30", "a", 1, ["unreadable_day"]),
            (" 2024-05-01", "a", 1, ["unreadable_day"]), ("", None, 1, ["missing_customer", "unreadable_day"]), ("2025-01-02", "a", 1, ["future_day"]),
            (None, None, None, ["missing_day", "missing_customer", "missing_article"]), ("2024-05-01\n", "a", 3, ["unreadable_day"]),
            ("2025-01-02", "a", 1, ["future_day"]), ("2025-03-01", "a", None, ["missing_article", "future_day"])]
    raw = spark.createDataFrame([(d, c, a) for d, c, a, _ in rows], "t_dat string, customer_id string, article_id long").select(
        "t_dat", "customer_id", "article_id", F.lit(None).cast("double").alias("price"), F.lit(1).alias("sales_channel_id"),
        F.lit("2024-06-01").cast("timestamp_ntz").alias("loaded_at"))
    rejected, accepted = screen_purchases(raw, scratch_path(spark, "screened"))
    got = sorted((str(r.t_dat), str(r.customer_id), str(r.article_id), r.reasons) for r in rejected.collect())
    assert got == sorted((str(d), str(c), str(a), f) for d, c, a, f in rows if f)
    assert accepted.columns == raw.columns and accepted.exceptAll(raw).count() == 0
    assert enriched_transactions(typed_purchases(accepted)).count() == accepted.count() == sum(not f for *_, f in rows)


def test_rejected_and_accepted_rows_are_all_rows(spark, small_root):
    raw = spark.read.schema(schemas.PURCHASES).parquet(f"{small_root}/purchases.parquet")
    rejected, accepted = screen_purchases(raw, scratch_path(spark, "screened"))
    both = rejected.drop("reasons").unionByName(accepted)
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0


def test_asking_twice_for_a_customer_changes_nothing(spark, small_root):
    purchases = queries.ingest_purchases(spark, small_root)
    who = purchases.where("customer_id is not null").select("customer_id").limit(3)
    texts = queries.article_descriptions(spark, small_root)
    once, twice = customer_history(who, purchases, texts), customer_history(who.union(who), purchases, texts)
    assert once.count() > 0 and once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("texts,k", [(["red wool scarf", "blue wool hat", "red cotton shirt with buttons"], 3), (["red", "red wool", ""] * 4, 2)])
def test_small_catalogs_have_short_vectors(spark, texts, k):
    articles = spark.createDataFrame(list(enumerate(texts)), "article_id long, description string")
    weights = tfidf(articles)
    got = {r.article_id: r.vector for r in article_embeddings(weights, articles).collect()}
    assert len(got) == len(texts) and {len(v) for v in got.values()} == {k}
    # All dimensions are kept, so dot products are those of the full term vectors.
    terms = {t: i for i, t in enumerate(sorted({r.term for r in weights.collect()}))}
    full = np.zeros((len(texts), len(terms)))
    for r in weights.collect():
        full[r.article_id, terms[r.term]] = r.weight
    found = np.array([got[i] for i in range(len(texts))])
    assert np.allclose(found @ found.T, full @ full.T)
