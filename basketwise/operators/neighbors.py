"""Exact 30-nearest-neighbour tables: articles by buyers, articles by text, customers by features.

All three exclude the query itself and keep the best ``k`` others by cosine rounded to 9
places, then by ascending neighbour id. Each is a blocked top-k search (see ``blocks``); those by
vectors skip the cells that cannot hold a neighbour (see ``cells``).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.ranking import dense_index
from basketwise.operators.blocks import sparse_cosine_top_k
from basketwise.operators.cells import CellIndex, cell_top_k

NEIGHBORS = 30


def item_neighbors_cf(ratings: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """For each rated article, the ``k`` other rated articles most similar by who rated them.

    similarity(i, j) = sum_u r(u,i) r(u,j) / (|r(., i)| |r(., j)|), norms over all
    customers; articles sharing no customer score 0 and fill short lists by id.
    """
    # Each entry is copied once per article block, so the customer id travels as a dense
    # bigint index rather than its text.
    owners = dense_index(ratings, "customer_id", "owner")
    entries = ratings.join(owners, "customer_id").select(
        F.col("article_id").alias("item"), "owner", F.col("score").alias("weight"))
    found = sparse_cosine_top_k(entries, k)
    return found.select(F.col("qid").alias("article_id"), "rank", F.col("cid").alias("neighbor_id"),
                        F.col("score").alias("similarity"))


def vector_neighbors(vectors: DataFrame, id_col: str, k: int = NEIGHBORS) -> DataFrame:
    """For each row of (id_col, vector), the ``k`` other rows of highest cosine."""
    found = cell_top_k(vectors, id_col, k)
    return found.select(F.col("qid").alias(id_col), "rank", F.col("cid").alias("neighbor_id"),
                        F.col("score").alias("similarity"))


def item_neighbors_content(embeddings: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """For each catalog article, the ``k`` others whose text vectors are most alike."""
    return vector_neighbors(embeddings, "article_id", k)


def customer_neighbors(cust_vectors: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """For each customer with a feature vector, the ``k`` most similar other customers."""
    return vector_neighbors(cust_vectors, "customer_id", k)


def approx_vector_neighbors(vectors: DataFrame, id_col: str, k: int = NEIGHBORS, lists: int | None = None,
                            probes: int | None = None, seed: int = 7) -> DataFrame:
    """Approximate ``k`` nearest rows by cosine, for tables too large for exact search.

    An inverted-file search: k-means (MLlib) on the unit vectors splits the rows into
    ``lists`` cells of about sqrt(n) rows. Each query is scored exactly, with the blocked
    kernel, against the rows of its own cell, and then of those among its ``probes`` nearest cells that
    come closer than the ``k``-th row found so far; the others can't hold a better one. So a query is
    copied to the few cells around it, however many there are. Similarities are exact cosines of the rows found.
    """
    n = vectors.count()
    lists = lists or max(1, int(round(math.sqrt(n))))
    probes = min(lists, probes or max(4, int(math.ceil(0.2 * lists))))
    unit = F.transform("vector", lambda x: x / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, y: a + y * y)))
    safe = F.when(F.aggregate("vector", F.lit(0.0), lambda a, y: a + y * y) > 0, unit).otherwise(F.col("vector"))
    rows = vectors.select(F.col(id_col).alias("cid"), F.col("vector").cast("array<double>").alias("vector"))
    model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="features").fit(rows.select(array_to_vector(safe).alias("features")))
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    index = CellIndex.around(rows, centers, min(probes, len(centers)))
    found = index.top_k(rows.withColumnRenamed("cid", "qid"), k, skip_self=True)
    return found.select(F.col("qid").alias(id_col), "rank", F.col("cid").alias("neighbor_id"),
                        F.col("score").alias("similarity"))
