"""Dense feature vectors of customers: unscaled purchase features and text profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_COLUMNS = ("total_spend", "active_months", "avg_per_month", "top_channel", "age")


def customer_vectors(features: DataFrame, columns=VECTOR_COLUMNS) -> DataFrame:
    """(customer_id, vector) of the listed columns as doubles, unscaled; null age has no row."""
    return features.where(F.col("age").isNotNull()).select(
        "customer_id", F.array(*[F.col(c).cast("double") for c in columns]).alias("vector")
    )


def customer_profiles(ratings: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Rating-weighted sum (not mean) of the text vectors of each customer's rated articles.

    Rated articles outside the catalog are skipped; a customer left with none gets zeros.
    """
    first = embeddings.select(F.size("vector").alias("width")).first()
    width = first["width"] if first else 0
    sums = [F.coalesce(F.sum(F.col("score") * F.col("vector")[c]), F.lit(0.0)) for c in range(width)]
    profile = F.array(*sums).cast("array<double>").alias("profile")
    return ratings.join(embeddings, "article_id", "left").groupBy("customer_id").agg(F.count(F.lit(1)), profile).drop("count(1)")
