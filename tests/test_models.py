"""Factorisations against NumPy, and the vector recommenders against brute force in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.operators import factorize, neighbors, recommend
from basketwise.operators.purchases import recent_articles, seed_articles
from basketwise.plans.training import ModelBuilder
from basketwise.sources.tables import load_raw_tables


@pytest.fixture(scope="module")
def model(spark, small_root):
    return ModelBuilder(load_raw_tables(spark, small_root))


def _matrix(df, row, col, val):
    pdf = df.toPandas()
    rows, cols = sorted(pdf[row].unique()), sorted(pdf[col].unique())
    m = np.zeros((len(rows), len(cols)))
    m[pdf[row].map({r: i for i, r in enumerate(rows)}), pdf[col].map({c: j for j, c in enumerate(cols)})] = pdf[val]
    return m, rows, cols


def _top(scores: np.ndarray, ids, k: int, banned=None) -> list:
    order = sorted((-round(s, 9), i) for j, (s, i) in enumerate(zip(scores, ids)) if not (banned and i in banned))
    return [i for _, i in order[:k]]


def _unit(m):
    n = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, n, out=np.zeros_like(m), where=n > 0)


def test_ratings_are_read_from_the_written_scores(model):
    files = model.interaction_ratings.inputFiles()
    assert files and all("/decayed_scores-" in f for f in files)


def test_rating_svd_matches_numpy(model):
    r, customers, articles = _matrix(model.interaction_ratings, "customer_id", "article_id", "score")
    s_np = np.linalg.svd(r, compute_uv=False)
    f = model.svd_factors.toPandas()
    s = f.groupby("component")["singular_value"].first().sort_index().to_numpy()
    assert np.allclose(s, s_np[:2], rtol=1e-6)
    v = np.zeros((len(articles), 2))
    for rec in f.itertuples():
        v[articles.index(rec.article_id), rec.component - 1] = rec.loading
    u, sv, vt = np.linalg.svd(r, full_matrices=False)
    assert np.allclose(r @ v @ v.T, (u[:, :2] * sv[:2]) @ vt[:2], atol=1e-6)
    pred = factorize.predicted_ratings(model.interaction_ratings, model.loadings).toPandas()
    recon = r @ v @ v.T
    for rec in pred.sample(50, random_state=0).itertuples():
        assert np.isclose(rec.predicted, recon[customers.index(rec.customer_id), articles.index(rec.article_id)])


def test_text_embeddings_are_the_lsa_projection(model):
    w, arts, terms = _matrix(model.tfidf, "article_id", "term", "weight")
    assert np.allclose(np.linalg.norm(w, axis=1), 1.0)
    s = np.linalg.svd(w, compute_uv=False)
    assert s[29] - s[30] > 1e-6, "the 30th component must be well separated for a unique subspace"
    _, _, vt = np.linalg.svd(w, full_matrices=False)
    x_np = w @ vt[:30].T
    emb = model.article_embeddings.toPandas().set_index("article_id")
    x = np.vstack([emb.loc[a, "vector"] for a in arts])
    assert np.allclose(np.abs(x), np.abs(x_np), atol=1e-6)
    assert np.allclose(x @ x.T, x_np @ x_np.T, atol=1e-6)


def test_content_neighbors_match_brute_force(model):
    emb = model.article_embeddings.toPandas()
    ids = emb["article_id"].tolist()
    x = _unit(np.vstack(emb["vector"].to_numpy()))
    got = model.item_neighbors_content.toPandas()
    for q in ids[:25]:
        mine = got[got["article_id"] == q].sort_values("rank")["neighbor_id"].tolist()
        assert mine == _top(x @ x[ids.index(q)], ids, 30, banned={q})


def test_cfmf_and_profile_recommenders_match_brute_force(model):
    ratings = model.interaction_ratings
    r, customers, articles = _matrix(ratings, "customer_id", "article_id", "score")
    lo = model.loadings.toPandas().set_index("article_id")
    v = np.vstack([lo.loc[a, "vector"] for a in articles])
    pred = r @ v @ v.T
    cfmf = recommend.recommend_cfmf(ratings, model.loadings, 10).toPandas()
    for i, c in enumerate(customers):
        bought = {a for j, a in enumerate(articles) if r[i, j] > 0}
        mine = cfmf[cfmf["customer_id"] == c].sort_values("rank")["article_id"].tolist()
        assert mine == _top(pred[i], articles, 10, banned=bought)

    emb = model.article_embeddings.toPandas()
    cat = emb["article_id"].tolist()
    x = np.vstack(emb["vector"].to_numpy())
    xr = np.vstack([x[cat.index(a)] for a in articles])
    profiles = r @ xr
    cos = _unit(profiles) @ _unit(x).T
    cbup = recommend.recommend_cbup(model.customer_profiles, model.article_embeddings, ratings, 10).toPandas()
    full = recommend.recommend_profile_full(model.customer_profiles, model.article_embeddings, ratings, 10).toPandas()
    for i, c in enumerate(customers):
        bought = {a for j, a in enumerate(articles) if r[i, j] > 0}
        pool = _top(cos[i], cat, 31)
        assert cbup[cbup["customer_id"] == c].sort_values("rank")["article_id"].tolist() == [a for a in pool if a not in bought][:10]
        assert full[full["customer_id"] == c].sort_values("rank")["article_id"].tolist() == _top(cos[i], cat, 10, banned=bought)


def test_recommendation_properties(model):
    ratings = model.interaction_ratings
    owned = {(r["customer_id"], r["article_id"]) for r in ratings.collect()}
    seeds = seed_articles(recent_articles(model.raw.purchases))
    outputs = {
        "cf": recommend.recommend_cf(seeds, model.item_neighbors_cf, 10),
        "cbi": recommend.recommend_cbi(seeds, model.item_neighbors_content, 10),
        "cfmf": recommend.recommend_cfmf(ratings, model.loadings, 10),
        "cbu": recommend.recommend_cbu(ratings, model.customer_neighbors, model.customer_vectors, 10),
        "cbup": recommend.recommend_cbup(model.customer_profiles, model.article_embeddings, ratings, 10),
    }
    for name, df in outputs.items():
        pdf = df.toPandas()
        for _, g in pdf.groupby("customer_id"):
            assert sorted(g["rank"]) == list(range(1, len(g) + 1)), name
            assert g["article_id"].is_unique, name
        if name in ("cfmf", "cbu", "cbup"):
            assert not any((c, a) in owned for c, a in zip(pdf["customer_id"], pdf["article_id"])), name
    for table, key in ((model.item_neighbors_cf, "article_id"), (model.item_neighbors_content, "article_id"),
                       (model.customer_neighbors, "customer_id")):
        assert table.where(F.col(key) == F.col("neighbor_id")).count() == 0
        assert table.groupBy(key).agg(F.max("rank").alias("m")).where(F.col("m") > neighbors.NEIGHBORS).count() == 0
