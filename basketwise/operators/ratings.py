"""Recency-weighted scores and implicit 1-to-10 ratings.

``raw(u, i) = sum over enriched rows of day_count / (date_diff + 1)``. The sum is taken
per day group first (rows times priced rows over age plus one), which equals the per-row
sum and needs only two partial aggregations instead of a window.

Ratings cap the raw score at the upper Tukey fence ``q3 + 1.5 (q3 - q1)`` (exact,
interpolated quartiles over all pairs) and rescale linearly to [1, 10]; a constant column
rates 1 everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise import DEFAULT_AS_OF
from basketwise.functions.columns import not_after
from basketwise.functions.quantiles import ACCURACY, exact_quantiles
from basketwise.session import materialize
from basketwise.operators.purchases import DAY_KEYS, by_buyer, valid_purchases


def decayed_scores(purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = valid_purchases(purchases).where(not_after("t_dat", as_of))
    days = (
        by_buyer(rows.select(*DAY_KEYS, "price"))
        .groupBy(*DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced"))
    )
    age = F.datediff(F.lit(as_of).cast("date"), F.col("t_dat")) + 1
    return days.groupBy("customer_id", "article_id").agg(
        F.sum(F.col("rows") * F.col("priced") / age).alias("raw_score")
    )


def decayed_from_enriched(enriched: DataFrame) -> DataFrame:
    """The same scores, summed row by row over enriched transactions."""
    return enriched.groupBy("customer_id", "article_id").agg(
        F.sum(F.col("day_count") / (F.col("date_diff") + 1)).alias("raw_score")
    )


@dataclass
class ScoreFence:
    pairs: int
    q1: float | None
    q3: float | None
    cap: float | None
    min_capped: float | None
    max_capped: float | None
    n_capped: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.pairs, self.q1, self.q3, self.cap, self.min_capped, self.max_capped, self.n_capped)],
            "pairs bigint, q1 double, q3 double, cap double, min_capped double, max_capped double, n_capped bigint",
        )


def score_fence(scores: DataFrame) -> ScoreFence:
    """Quartiles, cap and range of capped raw scores over all pairs."""
    pairs, (q1, q3) = exact_quantiles(scores, "raw_score", [0.25, 0.75])
    if pairs == 0:
        return ScoreFence(0, None, None, None, None, None, 0)
    cap = q3 + 1.5 * (q3 - q1)
    row = scores.agg(
        F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi"),
        F.count_if(F.col("raw_score") > F.lit(cap)).alias("n_capped"),
    ).first()
    return ScoreFence(pairs, q1, q3, cap, min(row["lo"], cap), min(row["hi"], cap), row["n_capped"])


def rate(scores: DataFrame, fence: ScoreFence) -> DataFrame:
    raw = F.col("raw_score")
    if fence.pairs == 0:
        return scores.select("customer_id", "article_id", F.lit(1.0).alias("score"))
    capped = F.when(raw > F.lit(fence.cap), F.lit(fence.cap)).otherwise(raw)
    span = fence.max_capped - fence.min_capped
    if span == 0:
        score = F.lit(1.0)
    else:
        score = F.lit(1.0) + F.lit(9.0) * (capped - F.lit(fence.min_capped)) / F.lit(span)
    return scores.select("customer_id", "article_id", score.alias("score"))


def interaction_ratings(purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, ScoreFence]:
    """Ratings per customer and article, and the statistics row behind them.

    The raw scores are materialised once: they feed their own quartiles, range and the
    final rescaling.
    """
    # In the order of customers, their long ids take little room in the files and in later shuffles.
    scores = decayed_scores(purchases, as_of).sortWithinPartitions("customer_id", "article_id")
    scores = materialize(scores, "decayed_scores")
    fence = score_fence(scores)
    return rate(scores, fence), fence


def approx_score_quartiles(scores: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """One-pass approximate quartiles of raw scores (values present in the input)."""
    return scores.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("raw_score", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("pairs", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
