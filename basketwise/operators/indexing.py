"""Dense 0-based indexes of ids and the rating matrix in coordinate form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.ranking import dense_index


def article_index(ratings: DataFrame) -> DataFrame:
    """Rated articles numbered 0..N-1 in ascending id order."""
    return dense_index(ratings, "article_id")


def customer_index(ratings: DataFrame) -> DataFrame:
    """Rated customers numbered 0..M-1 in byte order of their ids."""
    return dense_index(ratings, "customer_id")


def extended_article_index(art_index: DataFrame, articles: DataFrame) -> DataFrame:
    """The article index continued from N over unrated catalog articles, in id order."""
    n = art_index.count()
    unrated = articles.select("article_id").join(art_index.select("article_id"), "article_id", "left_anti")
    return art_index.unionByName(dense_index(unrated, "article_id", start=n))


def rating_matrix(ratings: DataFrame, cust_index: DataFrame, art_index: DataFrame) -> DataFrame:
    """(row_idx, col_idx, score) coordinates of the rating matrix; absent cells are 0."""
    return (
        ratings.join(cust_index.withColumnRenamed("idx", "row_idx"), "customer_id")
        .join(art_index.withColumnRenamed("idx", "col_idx"), "article_id")
        .select("row_idx", "col_idx", "score")
    )
