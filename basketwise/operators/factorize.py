"""Truncated SVD with MLlib's distributed ``RowMatrix.computeSVD``.

Both factorisations of the recommender are uncentred truncated SVDs of a sparse matrix
given as long rows: the ratings (customers by articles, rank 2) and the TF-IDF weights
(articles by terms, 30 components). The rows are packed once into sparse vectors,
checkpointed and cached for the iterations; ``computeSVD`` runs its Gramian-vector
products as Spark jobs, and only the singular values and the right singular vectors
(columns by k) reach the driver.

Singular vectors are ordered by descending singular value and signed so that the entry of
largest magnitude is positive. Projections ``x(i) = W(i, .) V`` and reconstructions
``R(u, .) V V^T`` are joins and sums.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.linalg import SparseVector, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketwise.operators.indexing import article_index
from basketwise.functions.ranking import dense_index

RATING_RANK = 2
TEXT_COMPONENTS = 30


def _sign_fix(v: np.ndarray) -> np.ndarray:
    out = v.copy()
    for c in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, c])))
        if out[j, c] < 0:
            out[:, c] = -out[:, c]
    return out


def truncated_svd(entries: DataFrame, n_cols: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (n_cols by k) of a sparse matrix.

    ``entries``: (row, col, value) with ``col`` in 0..n_cols-1 and any row key. ``k`` is
    clamped to the matrix size.
    """
    n_rows = entries.select("row").distinct().count()
    k = min(k, n_rows, n_cols)
    if k <= 0:
        return np.zeros(0), np.zeros((n_cols, 0))

    @F.udf(returnType=VectorUDT())
    def pack(cells):
        cells = sorted(cells, key=lambda c: c[0])
        return SparseVector(n_cols, [int(c[0]) for c in cells], [float(c[1]) for c in cells])

    rows = (
        entries.groupBy("row").agg(F.collect_list(F.struct("col", "value")).alias("cells"))
        .select(pack("cells").alias("features"))
        .checkpoint(eager=True)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        svd = RowMatrix(rows, n_rows, n_cols).computeSVD(k, computeU=False)
    finally:
        rows.unpersist()
    s = np.asarray(svd.s.toArray())
    v = np.asarray(svd.V.toArray()).reshape(n_cols, -1)
    order = np.argsort(-s, kind="stable")
    return complete_factors(s[order], _sign_fix(v[:, order]), min(k, n_rows, n_cols))


def complete_factors(s: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Add the components of singular value zero, which the solver leaves out, up to ``k``."""
    for i in range(len(v)):
        if v.shape[1] >= k:
            break
        rest = -v @ v[i]
        rest[i] += 1.0
        rest -= v @ (v.T @ rest)
        if np.linalg.norm(rest) > 1e-6:
            v = np.column_stack([v, _sign_fix((rest / np.linalg.norm(rest))[:, None])])
            s = np.append(s, 0.0)
    return s, v


def _factor_table(spark: SparkSession, v: np.ndarray, s: np.ndarray) -> DataFrame:
    rows = [(int(i), [float(x) for x in v[i]]) for i in range(v.shape[0])]
    return spark.createDataFrame(rows, "idx bigint, vector array<double>")


def svd_of_ratings(ratings: DataFrame, k: int = RATING_RANK) -> tuple[DataFrame, DataFrame]:
    """Rank-k SVD of the customer-by-article ratings.

    Returns ``svd_factors`` (component, article_id, singular_value, loading) and the
    loadings as (article_id, vector).
    """
    spark = ratings.sparkSession
    idx = article_index(ratings).checkpoint(eager=True)
    n = idx.count()
    entries = ratings.join(idx, "article_id").select(F.col("customer_id").alias("row"), F.col("idx").alias("col"),
                                                      F.col("score").alias("value"))
    s, v = truncated_svd(entries, n, k)
    vt = _factor_table(spark, v, s).join(idx, "idx").select("article_id", "vector")
    sv = F.array(*[F.lit(float(x)) for x in s]) if len(s) else F.array().cast("array<double>")
    factors = vt.select(
        "article_id", F.posexplode("vector").alias("c", "loading")
    ).select(
        (F.col("c") + 1).cast("int").alias("component"), "article_id",
        sv[F.col("c")].alias("singular_value"), "loading",
    )
    return factors, vt


def loadings_from_factors(factors: DataFrame) -> DataFrame:
    """(article_id, vector) from stored ``svd_factors`` rows."""
    packed = factors.groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct("component", "loading"))).alias("p"))
    return packed.select("article_id", F.transform("p", lambda x: x["loading"]).alias("vector"))


def article_embeddings(weights: DataFrame, articles: DataFrame, k: int = TEXT_COMPONENTS) -> DataFrame:
    """Latent semantic vectors: each article's TF-IDF row times the top-k right singular vectors.

    Vectors have ``k`` numbers whatever the rank of the weights, or fewer where there are fewer articles or
    terms; articles without terms get zeros.
    """
    spark = weights.sparkSession
    terms = dense_index(weights, "term").checkpoint(eager=True)
    n_terms = terms.count()
    k = min(k, n_terms, articles.count())
    entries = weights.join(terms, "term").select(F.col("article_id").alias("row"), F.col("idx").alias("col"),
                                                 F.col("weight").alias("value"))
    s, v = truncated_svd(entries, n_terms, k)
    # The solver holds this basis in one piece already. Copied to the weights, dealt out by article, it lets each task
    # finish its articles; otherwise many unfinished sums of k numbers per article would be shuffled.
    basis = F.broadcast(_factor_table(spark, v, s).join(terms, "idx").select("term", "vector"))
    sums = [F.sum(F.col("weight") * F.col("vector")[c]).alias(f"x{c}") for c in range(k)]
    projected = weights.withColumnRenamed("article_id", "row").repartition("row").join(basis, "term").groupBy("row").agg(F.count(F.lit(1)), *sums)
    numbers = [F.coalesce(f"x{c}", F.lit(0.0)) for c in range(k)]
    return articles.select("article_id").join(projected, F.col("row") == F.col("article_id"), "left").select(
        "article_id", F.array(*numbers).cast("array<double>").alias("vector"))


def predicted_ratings(ratings: DataFrame, loadings: DataFrame) -> DataFrame:
    """Each rated cell with its rank-k reconstruction (R V)_u . V_i."""
    from basketwise.operators.recommend import customer_factors

    factors = customer_factors(ratings, loadings).withColumnRenamed("vector", "pu")
    dot = F.aggregate(F.zip_with("pu", "vector", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return (
        ratings.join(factors, "customer_id").join(loadings, "article_id")
        .select("customer_id", "article_id", "score", dot.alias("predicted"))
    )


def mf_rating_error(predicted: DataFrame) -> DataFrame:
    """Mean absolute and root mean squared error of the reconstruction over rated cells."""
    err = F.col("score") - F.col("predicted")
    return predicted.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
