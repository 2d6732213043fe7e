"""Recommendations for registered shoppers who never bought anything.

No approach that starts from a customer's own purchases can serve them, so they get what buyers of their age
rate highest. Shoppers of one age share one list: ratings are added up per age and article, and only the
short lists are joined to the shoppers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.ranking import top_n
from basketwise.operators.purchases import valid_purchases
from basketwise.session import materialize


def peer_lists(ratings: DataFrame, buyers: DataFrame, n: int) -> DataFrame:
    """(peers, rank, article_id, score): the ``n`` articles that buyers of each age rate highest.

    ``peers`` is the age, or null for the list of all ``buyers`` (customer_id, age). The score is the mean rating, where
    buyers without a rating count 0. Articles that no peer rated fill short lists by id.
    """
    by_age = materialize(ratings.join(buyers.select("customer_id", "age"), "customer_id").groupBy("age", "article_id")
                         .agg(F.sum("score").alias("total")), "ratings-by-age")
    everyone = by_age.groupBy("article_id").agg(F.sum("total").alias("total")).select(F.lit(None).cast("int").alias("peers"), "article_id", "total")
    ages = buyers.groupBy(F.col("age").cast("int").alias("peers")).agg(F.count(F.lit(1)).alias("size"))
    sizes = ages.where("peers is not null").unionByName(ages.agg(F.sum("size").alias("size")).where("size > 0")
                                                        .select(F.lit(None).cast("int").alias("peers"), "size"))
    totals = by_age.where("age is not null").select(F.col("age").cast("int").alias("peers"), "article_id", "total").unionByName(everyone)
    best = top_n(totals.join(sizes.withColumnRenamed("peers", "of"), F.col("peers").eqNullSafe(F.col("of")))
                 .select("peers", "article_id", (F.col("total") / F.col("size")).alias("score")),
                 ["peers"], [F.round("score", 9).desc(), F.col("article_id").asc()], n)
    # A list lacks at most n articles, and at most n - 1 of the lowest ids are in it already.
    lowest = [r.article_id for r in ratings.select("article_id").distinct().orderBy("article_id").limit(2 * n).collect()]
    fill = sizes.select("peers", F.explode(F.lit(lowest).cast("array<bigint>")).alias("article_id"), F.lit(0.0).alias("score"))
    rows = best.drop("rank").unionByName(fill).groupBy("peers", "article_id").agg(F.max("score").alias("score"))
    return top_n(rows, ["peers"], [F.round("score", 9).desc(), F.col("article_id").asc()], n)


def recommend_newcomers(purchases: DataFrame, shoppers: DataFrame, ratings: DataFrame, buyers: DataFrame, n: int = 10) -> DataFrame:
    """For every shopper without a valid purchase, the list of the buyers of their age.

    Shoppers without an age, or of an age that no buyer has, get the list of all buyers.
    """
    bought = valid_purchases(purchases).select("customer_id").distinct()
    known = buyers.where("age is not null").select(F.col("age").cast("int").alias("peers")).distinct()
    newcomers = (shoppers.select("customer_id", F.col("age").cast("int").alias("age")).join(bought, "customer_id", "left_anti")
                 .join(known, F.col("age") == F.col("peers"), "left").select("customer_id", F.col("peers").alias("own")))
    lists = materialize(peer_lists(ratings, buyers, n), "peer-lists")
    return newcomers.join(lists, F.col("own").eqNullSafe(F.col("peers"))).select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "article_id", "score")
