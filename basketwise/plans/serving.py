"""Serving: recommendations for request batches or for every customer, from model tables.

``recommendations(model, approach, n, customers)`` answers one approach for all customers
(or only those in ``customers``, a one-column frame of ids pushed into every join), from
either a ``ModelBuilder`` or a ``StoredModel`` loaded from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import features, purchases, recommend
from basketwise.operators.factorize import loadings_from_factors
from basketwise.sources.model_store import ModelStore

APPROACHES = ("cf", "cfmf", "cbi", "cbu", "cbup")
DEFAULT_REQUEST_N = 5


def _restrict(df: DataFrame, customers: DataFrame | None) -> DataFrame:
    return df if customers is None else df.join(customers, "customer_id", "left_semi")


def recommendations(model, approach: str, n: int = recommend.DEFAULT_N, customers: DataFrame | None = None) -> DataFrame:
    """One approach's (customer_id, rank, article_id, score) rows."""
    if approach not in APPROACHES:
        raise ValueError(f"unknown approach {approach!r}; expected one of {APPROACHES}")
    if approach in ("cf", "cbi"):
        seeds = purchases.seed_articles(purchases.recent_articles(_restrict(model.purchase_days, customers)))
        table = model.item_neighbors_cf if approach == "cf" else model.item_neighbors_content
        return recommend._from_seed(seeds, table, n)
    ratings = model.interaction_ratings
    if approach == "cfmf":
        return recommend.recommend_cfmf(ratings, loadings_from_factors(model.svd_factors), n, customers)
    if approach == "cbu":
        return recommend.recommend_cbu(ratings, model.customer_neighbors, model.customer_vectors, n, customers)
    profiles = features.customer_profiles(_restrict(ratings, customers), model.article_embeddings)
    return recommend.recommend_cbup(profiles, model.article_embeddings, _restrict(ratings, customers), n)


def check_approaches(requests: DataFrame) -> None:
    bad = requests.where(F.col("approach").isNull() | ~F.col("approach").isin(*APPROACHES)).select("approach").limit(1).collect()
    if bad:
        raise ValueError(f"unknown approach {bad[0]['approach']!r}; expected one of {APPROACHES}")


def answer_requests(model, requests: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each request's ranked articles (rank <= n_recs, default 5) with descriptions."""
    check_approaches(requests)
    req = requests.where(F.col("customer_id").isNotNull()).select(
        "request_id", "customer_id", "approach", F.coalesce("n_recs", F.lit(DEFAULT_REQUEST_N)).alias("n"))
    limits = {r["approach"]: r["n"] for r in req.groupBy("approach").agg(F.max("n").alias("n")).collect()}
    parts = []
    for approach in APPROACHES:
        if approach not in limits or limits[approach] <= 0:
            continue
        mine = req.where(F.col("approach") == approach)
        recs = recommendations(model, approach, int(limits[approach]), mine.select("customer_id").distinct())
        parts.append(mine.join(recs, "customer_id").where(F.col("rank") <= F.col("n")))
    if not parts:
        return req.sparkSession.createDataFrame(
            [], "request_id bigint, customer_id string, approach string, rank int, article_id bigint, score double, description string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(descriptions, "article_id", "left").select(
        "request_id", "customer_id", "approach", "rank", "article_id", "score", "description")


def recommend_batch(spark: SparkSession, model, requests: DataFrame, descriptions: DataFrame, out_root: str) -> DataFrame:
    """Answer a request batch and publish the answers as table ``answers`` of the store at ``out_root``.

    Until a run has written all its answers, readers of the store get those of the run before.
    """
    return ModelStore(spark, out_root).publish("answers", answer_requests(model, requests, descriptions))


def everyone(model, n: int = DEFAULT_REQUEST_N) -> DataFrame:
    """All five approaches for every customer, labelled by approach."""
    parts = [recommendations(model, a, n).select("customer_id", F.lit(a).alias("approach"), "rank", "article_id", "score")
             for a in APPROACHES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recommend_everyone(spark: SparkSession, model, out_root: str, n: int = DEFAULT_REQUEST_N) -> DataFrame:
    """Publish five recommendations from each approach for every customer as table ``everyone`` of the store at ``out_root``."""
    return ModelStore(spark, out_root).publish("everyone", everyone(model, n))


def request_history(requests: DataFrame, recent: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each request's customer's latest purchases, with descriptions."""
    req = requests.where(F.col("customer_id").isNotNull()).select("request_id", "customer_id")
    return (
        req.join(recent, "customer_id")
        .join(descriptions, "article_id", "left")
        .select("request_id", "customer_id", "rank", "article_id", "t_dat", "description")
    )


def customer_history(requests: DataFrame, purchases_table: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Every valid purchase of the customers that ``requests`` names, with descriptions.

    Repeated requests change nothing, repeated purchases all count, and an article outside the catalog has a
    null description.
    """
    asked = requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        purchases.valid_purchases(purchases_table).join(asked, "customer_id", "left_semi")
        .join(descriptions, "article_id", "left")
        .select("customer_id", "t_dat", "article_id", "price", "sales_channel_id", "description")
    )


def unanswered_requests(requests: DataFrame, answers: DataFrame, purchases_table: DataFrame, shoppers: DataFrame, vectors: DataFrame) -> DataFrame:
    """Requests without any answer, each with the first reason that applies."""
    check_approaches(requests)
    buyers = purchases.valid_purchases(purchases_table).select("customer_id", F.lit(True).alias("bought")).distinct()
    known = shoppers.select("customer_id", F.lit(True).alias("registered")).distinct()
    featured = vectors.select("customer_id", F.lit(True).alias("featured"))
    open_requests = requests.select("request_id", "customer_id", "approach").join(answers.select("request_id").distinct(), "request_id", "left_anti")
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("registered").isNull() & F.col("bought").isNull(), "unknown_customer")
        .when(F.col("bought").isNull(), "no_purchases")
        .when((F.col("approach") == "cbu") & F.col("featured").isNull(), "no_features")
        .otherwise("nothing_to_recommend")
    )
    return (
        open_requests.join(buyers, "customer_id", "left").join(known, "customer_id", "left").join(featured, "customer_id", "left")
        .select("request_id", "customer_id", "approach", reason.alias("reason"))
    )
