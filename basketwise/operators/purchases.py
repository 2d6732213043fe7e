"""Purchase-level preparation: day groups, enriched rows, spend and channel per buyer.

A purchase row is *valid* when its day, customer and article are all present. Repeated
identical rows are separate units and are never dropped. The day-group figures are joined
back onto every row of the group, so a group of n priced units counts n times its spend in
``monthly_spend`` and weighs n*n in the recency scores; both are intended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise import DEFAULT_AS_OF
from basketwise.functions.columns import days_since, month_start, not_after
from basketwise.functions.ranking import number_rows, top_n

DAY_KEYS = ["customer_id", "article_id", "t_dat"]


def valid_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("t_dat").isNotNull() & F.col("customer_id").isNotNull() & F.col("article_id").isNotNull())


def by_buyer(purchases: DataFrame) -> DataFrame:
    """The rows dealt out in the order of buyers and articles, for everything that is grouped by both.

    Day groups and pairs then need no further shuffle, and what is grouped by buyer next is nearly complete in each
    task. A buyer with very many rows is spread over several tasks by article.
    """
    return purchases.repartitionByRange("customer_id", "article_id")


def daily_purchase_stats(purchases: DataFrame) -> DataFrame:
    """Priced units and their spend per customer, article and day."""
    return valid_purchases(purchases).groupBy(*DAY_KEYS).agg(
        F.count("price").alias("day_count"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("day_spend"),
    )


def enriched_transactions(purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every valid row with its day group's count and spend and its age in days."""
    w = Window.partitionBy(*DAY_KEYS)
    rows = valid_purchases(purchases).where(not_after("t_dat", as_of))
    return (
        by_buyer(rows.select(*DAY_KEYS, "price", "sales_channel_id"))
        .select(
            "customer_id", "article_id", "t_dat",
            F.count("price").over(w).alias("day_count"),
            F.coalesce(F.sum("price").over(w), F.lit(0.0)).alias("day_spend"),
            "price", "sales_channel_id",
            days_since("t_dat", as_of).cast("int").alias("date_diff"),
        )
    )


def active_month_count():
    """Distinct calendar months of ``t_dat``, counted from a per-buyer set of months.

    A set of months per buyer stays small (bounded by the months in the data), so it
    aggregates partially on the map side in one shuffle, where a distinct count would add
    a second shuffle of row-level data.
    """
    return F.size(F.collect_set(month_start("t_dat"))).cast("bigint")


def monthly_spend(enriched: DataFrame) -> DataFrame:
    """Total (inflated) spend, distinct active months and spend per active month."""
    return (
        enriched.groupBy("customer_id")
        .agg(
            F.sum("day_spend").alias("total_spend"),
            active_month_count().alias("active_months"),
        )
        .withColumn("avg_per_month", F.col("total_spend") / F.col("active_months"))
    )


def channel_mode(enriched: DataFrame) -> DataFrame:
    """Most frequent sales channel per buyer; ties go to the smallest channel id."""
    return enriched.groupBy("customer_id").agg(F.mode("sales_channel_id", deterministic=True).alias("top_channel"))


def customer_features(enriched: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Spend, active months, spend per month, top channel and age of registered buyers."""
    per_buyer = (
        enriched.groupBy("customer_id")
        .agg(
            F.sum("day_spend").alias("total_spend"),
            active_month_count().alias("active_months"),
            F.mode("sales_channel_id", deterministic=True).alias("top_channel"),
        )
        .withColumn("avg_per_month", F.col("total_spend") / F.col("active_months"))
    )
    return per_buyer.join(shoppers.select("customer_id", "age"), "customer_id").select(
        "customer_id", "total_spend", "active_months", "avg_per_month", "top_channel", "age"
    )


def active_customers(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Registered shoppers with at least one valid purchase, with their age."""
    # distinct first: each map task reduces its purchase rows to distinct buyers before the
    # shuffle, so the join side is bounded by the customer count and free of hot buyers
    buyers = valid_purchases(purchases).select("customer_id").distinct()
    return shoppers.select("customer_id", "age").join(buyers, "customer_id", "left_semi")


def unpurchased_articles(purchases: DataFrame, articles: DataFrame, since: str | None = None) -> DataFrame:
    """Catalog articles no valid purchase (on or after ``since``) refers to."""
    bought = valid_purchases(purchases)
    if since is not None:
        bought = bought.where(F.col("t_dat") >= F.lit(since).cast("date"))
    sold = bought.select("article_id").distinct()  # bounded by the catalog, whatever the sales skew
    return articles.select("article_id", "detail_desc").join(sold, "article_id", "left_anti")


def recent_articles(purchases: DataFrame, n_recent: int = 10, as_of: str | None = None) -> DataFrame:
    """Each buyer's latest ``n_recent`` rows, newest first, ties by ascending article id.

    With ``as_of``, a purchase after that day fails the job, as in ``enriched_transactions``.
    """
    rows = valid_purchases(purchases)
    if as_of is not None:
        rows = rows.where(not_after("t_dat", as_of))
    ranked = top_n(rows.select("customer_id", "article_id", "t_dat"),
                   ["customer_id"], [F.col("t_dat").desc(), F.col("article_id").asc()], n_recent)
    return ranked.select("customer_id", F.col("rank").cast("int"), "article_id", "t_dat")


def seed_articles(recent: DataFrame) -> DataFrame:
    """The seed of each buyer: their rank-1 recent article."""
    return recent.where(F.col("rank") == 1).select("customer_id", F.col("article_id").alias("seed_id"))


def repeat_purchases(purchases: DataFrame) -> DataFrame:
    """Rows per customer, article and day, numbered with the largest repeats first."""
    groups = valid_purchases(purchases).groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("price").alias("n_priced")
    )
    order = [F.col("n_priced").desc(), F.col("n_rows").desc(), F.col("customer_id").asc(),
             F.col("article_id").asc(), F.col("t_dat").asc()]
    return number_rows(groups, order, "position", start=1).select(
        "customer_id", "article_id", "t_dat", "n_rows", "n_priced", "position"
    )


def late_arrivals_by_day(purchases: DataFrame) -> DataFrame:
    """Rows landed per load day, how many lacked a day, how many were late, and the longest delay."""
    load_date = F.to_date("loaded_at")
    rows = purchases.select(load_date.alias("load_date"), "t_dat")
    delay = F.datediff("load_date", "t_dat")
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t_dat").isNull()).alias("undated_rows"),
        F.count_if(delay > 1).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def load_quality_by_day(purchases: DataFrame) -> DataFrame:
    """Per load day, rows landed and how many lack a day, customer, article or price, or cost 0.

    One pass with partial aggregation; a feed problem in one nightly load shows up as a
    spike on its load day.
    """
    return purchases.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t_dat").isNull()).alias("null_day"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("article_id").isNull()).alias("null_article"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
    )
