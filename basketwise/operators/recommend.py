"""The five recommenders, for every customer in one job.

* ``cf``   -- neighbours of the seed article by co-purchase (``item_neighbors_cf``);
* ``cbi``  -- neighbours of the seed article by text (``item_neighbors_content``);
* ``cfmf`` -- unbought rated articles with the best rank-k reconstructed rating;
* ``cbu``  -- unbought rated articles by the mean-centred ratings of similar customers;
* ``cbup`` -- the 31 articles nearest the purchase profile, less those already rated.

The seed of a customer is rank 1 of ``recent_articles``. ``cf`` and ``cbi`` may return
articles the customer already owns; only the seed is excluded. Every result has
(customer_id, rank, article_id, score), ranks from 1 without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.ranking import top_n
from basketwise.operators.blocks import dense_top_k
from basketwise.operators.cells import cell_search
from basketwise.operators.indexing import article_index
from basketwise.operators.layers import layered
from basketwise.operators.peers import best_of_peers
from basketwise.session import materialize

DEFAULT_N = 10
POOL = 31
LAYERS_FROM = 20_000
MOST_OWNED = 100


def _from_seed(seeds: DataFrame, neighbors: DataFrame, n: int) -> DataFrame:
    return (
        seeds.join(neighbors.where(F.col("rank") <= n), seeds["seed_id"] == neighbors["article_id"])
        .select("customer_id", "rank", F.col("neighbor_id").alias("article_id"), F.col("similarity").alias("score"))
    )


def recommend_cf(seeds: DataFrame, cf_neighbors: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Articles most co-purchased with each customer's seed article."""
    return _from_seed(seeds, cf_neighbors, n)


def recommend_cbi(seeds: DataFrame, content_neighbors: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Articles whose description is most like each customer's seed article."""
    return _from_seed(seeds, content_neighbors, n)


def _rerank(df: DataFrame, n: int) -> DataFrame:
    ranked = top_n(df, ["customer_id"], [F.col("_order").asc()], n)
    return ranked.select("customer_id", F.col("rank").cast("int"), "article_id", "score")


def customer_factors(ratings: DataFrame, loadings: DataFrame) -> DataFrame:
    """R V per customer: (customer_id, vector) from ratings and (article_id, vector) loadings."""
    k = loadings.select(F.size("vector").alias("k")).first()
    k = k["k"] if k else 0
    sums = [F.sum(F.col("score") * F.col("vector")[c]) for c in range(k)]
    joined = ratings.join(loadings, "article_id").groupBy("customer_id")
    return joined.agg(F.count(F.lit(1)), F.array(*sums).cast("array<double>").alias("vector")).drop("count(1)")


def recommend_cfmf(ratings: DataFrame, loadings: DataFrame, n: int = DEFAULT_N,
                   customers: DataFrame | None = None, layers_from: int = LAYERS_FROM) -> DataFrame:
    """Unbought rated articles with the highest rank-k reconstructed rating.

    ``loadings``: (article_id, vector) of the k right singular vectors. The score of (u, i)
    is (R V)_u . V_i; purchases are excluded before the cut. With two factors and ``layers_from``
    articles or more, customers are only scored against the articles that can be among the best ``n`` that they lack
    (see ``layers``), those of the first ``n + MOST_OWNED`` convex layers. Customers with next to no factors score 0 with every
    article, so the lowest ids are their best. Those who own more than ``MOST_OWNED`` of these few articles, or whose
    scores are so small that many tie, meet all articles.
    """
    if customers is not None:
        ratings = ratings.join(customers, "customer_id", "left_semi")
    q = customer_factors(ratings, loadings).select(F.col("customer_id").alias("qid"), "vector")
    c = loadings.select(F.col("article_id").alias("cid"), "vector")
    ex = ratings.select(F.col("customer_id").alias("qid"), F.col("article_id").alias("cid"))
    size, width = c.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if size < layers_from or width != 2:
        found = dense_top_k(q, c, n, metric="dot", exclude=ex)
    else:
        outer, lowest = layered(c, n + MOST_OWNED), materialize(c.orderBy("cid").limit(n + MOST_OWNED), "lowest-articles")
        most = c.agg(*(F.max(F.abs(F.col("vector")[i])) for i in range(2))).first()
        size = sum((F.abs(F.col("vector")[i]) * F.lit(most[i]) for i in range(2)), F.lit(0.0))
        few = {}
        for name, some in (("outer", outer), ("lowest", lowest)):
            few[name] = ex.join(some.select("cid"), "cid", "left_semi")
            q = q.join(few[name].groupBy("qid").agg(F.count(F.lit(1)).alias(name)), "qid", "left")
        kind = (F.when((size < 4e-10) & (F.coalesce("lowest", F.lit(0)) <= MOST_OWNED), "lowest")
                .when(F.exists("vector", lambda x: F.abs(x) > 1e-3) & (F.coalesce("outer", F.lit(0)) <= MOST_OWNED), "outer").otherwise("all"))
        q = materialize(q.select("qid", "vector", kind.alias("kind")), "customer-factors")
        rest = q.where("kind = 'all'").select("qid", "vector")
        found = dense_top_k(rest, c, n, metric="dot", exclude=ex.join(rest, "qid", "left_semi"))
        for name, some in (("outer", outer), ("lowest", lowest)):
            mine = q.where(F.col("kind") == name).select("qid", "vector")
            found = found.unionByName(dense_top_k(mine, some, n, metric="dot", exclude=few[name].join(mine, "qid", "left_semi")))
    return found.select(F.col("qid").alias("customer_id"), "rank", F.col("cid").alias("article_id"), "score")


def _profile_search(profiles: DataFrame, embeddings: DataFrame, k: int, exclude: DataFrame | None) -> DataFrame:
    q = profiles.select(F.col("customer_id").alias("qid"), F.col("profile").alias("vector"))
    c = embeddings.select(F.col("article_id").alias("cid"), "vector")
    found = cell_search(q, c, k, exclude=exclude)
    return found.select(F.col("qid").alias("customer_id"), "rank", F.col("cid").alias("article_id"), "score")


def recommend_cbup(profiles: DataFrame, embeddings: DataFrame, ratings: DataFrame, n: int = DEFAULT_N,
                   pool: int = POOL) -> DataFrame:
    """The ``pool`` articles nearest each profile, less those rated, first ``n`` kept.

    Removal comes after the pool cut, so a customer may get fewer than ``n`` rows.
    """
    nearest = _profile_search(profiles, embeddings, pool, None)
    kept = nearest.join(ratings.select("customer_id", "article_id"), ["customer_id", "article_id"], "left_anti")
    return _rerank(kept.withColumn("_order", F.col("rank")), n)


def recommend_profile_full(profiles: DataFrame, embeddings: DataFrame, ratings: DataFrame,
                           n: int = DEFAULT_N) -> DataFrame:
    """The unrated catalog articles nearest each profile; exclusion before the cut."""
    ex = ratings.select(F.col("customer_id").alias("qid"), F.col("article_id").alias("cid"))
    return _profile_search(profiles, embeddings, n, ex)


def similar_articles_full(seeds: DataFrame, embeddings: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For each customer's seed, the ``n`` most similar other catalog articles, any ``n``."""
    seed_vectors = embeddings.join(seeds.select(F.col("seed_id").alias("article_id")).distinct(), "article_id")
    q = seed_vectors.select(F.col("article_id").alias("qid"), "vector")
    c = embeddings.select(F.col("article_id").alias("cid"), "vector")
    found = cell_search(q, c, n, skip_self=True)
    return seeds.join(found, seeds["seed_id"] == found["qid"]).select(
        "customer_id", "rank", F.col("cid").alias("article_id"), "score"
    )


def recommend_cbu(ratings: DataFrame, cust_neighbors: DataFrame, cust_vectors: DataFrame,
                  n: int = DEFAULT_N, customers: DataFrame | None = None) -> DataFrame:
    """Unrated articles scored by the mean-centred, similarity-weighted ratings of neighbours.

    score(u, i) = m(u) + sum_v s(u,v) (r(v,i) - m(v)) / sum_v s(u,v), with m(x) the sum of
    x's ratings over N (zeros included). It splits into base(u) + sum_v s r(v,i) / S(u) with
    base(u) = m(u) - sum_v s m(v) / S(u), so only articles some neighbour rated need a join;
    every other unrated article scores base(u), and the lowest ids among them pad the list.
    """
    n_articles = ratings.select("article_id").distinct().count()
    if customers is not None:
        cust_vectors, cust_neighbors = (t.join(customers, "customer_id", "left_semi") for t in (cust_vectors, cust_neighbors))
    found = materialize(best_of_peers(ratings, cust_neighbors, cust_vectors, n, n_articles), "cbu-best")
    settled = found.where("settled").select("customer_id", "rank", "article_id", "score")
    needy = found.where("not settled and rank = 0").select("customer_id", F.col("score").alias("base"))
    if needy.isEmpty():
        return settled
    # Unscored articles all score base(u), so they can only enter a list that is short or
    # whose last score ties base(u) at 9 places; only those customers need padding, with
    # the n lowest ids that are neither rated nor scored.
    scored = found.where("not settled and rank > 0").select("customer_id", "article_id", "score")
    idx = article_index(ratings)
    taken = (
        ratings.select("customer_id", "article_id").join(needy, "customer_id", "left_semi")
        .unionByName(scored.select("customer_id", "article_id"))
        .join(idx, "article_id")
    )
    counts = taken.groupBy("customer_id").agg(F.count(F.lit(1)).alias("e"))
    last = F.least(F.col("e") + F.lit(n - 1), F.lit(n_articles - 1)).cast("bigint")
    slots = (
        needy.join(counts, "customer_id", "left").fillna(0, ["e"])
        .select("customer_id", "base", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("idx"))
    )
    pads = slots.join(taken.select("customer_id", "idx"), ["customer_id", "idx"], "left_anti").join(idx, "idx")
    pads = top_n(pads, ["customer_id"], [F.col("idx").asc()], n).select(
        "customer_id", "article_id", F.col("base").alias("score"))
    order = [F.round("score", 9).desc(), F.col("article_id").asc()]
    ranked = top_n(scored.unionByName(pads), ["customer_id"], order, n)
    return settled.unionByName(ranked.select("customer_id", F.col("rank").cast("int"), "article_id", "score"))
