"""Profiles of the raw tables: counts, category frequencies, histograms and summaries.

Every profile is an aggregation that returns a small table; the charts of an exploration
notebook are drawn from these tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.columns import CODE_COLUMNS, matching_columns
from basketwise.functions.histogram import histogram
from basketwise.functions.quantiles import exact_quantiles_of
from basketwise.operators.purchases import active_customers, daily_purchase_stats
from basketwise.session import materialize


def article_codes(articles: DataFrame) -> DataFrame:
    """The code columns (names ending in code, no or id), ``_no`` renamed to ``_code``."""
    cols = matching_columns(articles, CODE_COLUMNS)
    return articles.select(*[F.col(f"`{c}`").alias(re.sub(r"_no$", "_code", c)) for c in cols])


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_null, n_distinct) for every column, in one pass.

    One aggregation computes every count; its single row is turned into one row per column
    with an ``explode``, so the aggregation appears once in the plan.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_dist{i}"))
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_null"),
                                    F.col(f"_dist{i}").alias("n_distinct")) for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("n_rows"),
                                F.explode(per_column).alias("p")).select(
        "table_name", "p.column_name", "n_rows", "p.n_null", "p.n_distinct")


def profile_raw_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, null and exact distinct counts of every column of each named table."""
    out = None
    for name, df in tables.items():
        p = profile_table(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def approx_distinct_counts(tables: dict[str, DataFrame], precision: int = 15) -> DataFrame:
    """Estimated distinct non-null values of every column, in one pass per table.

    Each column has a HyperLogLog sketch of 2**``precision`` buckets (a standard error of about
    0.5%), which counts few values exactly. Types that the sketch does not take are
    compared as text.
    """
    out = None
    for name, df in tables.items():
        sketches = []
        for field in df.schema.fields:
            value = F.col(f"`{field.name}`")
            if field.dataType.simpleString() not in ("int", "bigint", "string", "binary"):
                value = value.cast("string")
            estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)), F.lit(0))
            sketches.append(F.struct(F.lit(field.name).alias("column_name"), estimate.cast("bigint").alias("n_distinct")))
        p = df.agg(F.array(*sketches).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        out = p if out is None else out.unionByName(p)
    return out


def value_counts(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """(column_name, value, n) for each listed (table, column); nulls are not counted."""
    out = None
    for df, c in columns:
        p = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
             .agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "value", "n"))
        out = p if out is None else out.unionByName(p)
    return out


def age_histogram(shoppers: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(shoppers, "age", bins)


def price_histogram(purchases: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(purchases, "price", bins)


def spend_histogram(purchases: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of each buyer's true spend (day groups summed, no repeat inflation)."""
    spend = daily_purchase_stats(purchases).groupBy("customer_id").agg(F.sum("day_spend").alias("spend"))
    return histogram(spend, "spend", bins)


GROUPINGS = ("fashion_news_frequency", "club_member_status", "FN", "Active")


def grouped_age_histogram(purchases: DataFrame, shoppers_filled: DataFrame, bins: int = 30) -> DataFrame:
    """Buyers' age histograms per value of four attributes, on edges shared by all buyers.

    One aggregation with a grouping set per attribute counts the buyers of each value and age. That
    small table gives the edges and the histograms, so the purchases are read once.
    """
    buyers = shoppers_filled.join(active_customers(purchases, shoppers_filled).select("customer_id"),
                                  "customer_id", "left_semi").where(F.col("age").isNotNull())
    grouping = F.coalesce(*[F.when(F.grouping(g) == 0, F.lit(g)) for g in GROUPINGS])
    counted = buyers.groupingSets([[g, "age"] for g in GROUPINGS], *GROUPINGS, "age").agg(
        grouping.alias("grouping"), F.count(F.lit(1)).alias("buyers"))
    value = F.coalesce(*[F.col(g).cast("string") for g in GROUPINGS])
    ages = materialize(counted.select("grouping", value.alias("group_value"), "age", "buyers"), "buyer-ages")
    lo, hi = ages.agg(F.min("age").cast("double"), F.max("age").cast("double")).first()
    return histogram(ages.where(F.col("group_value").isNotNull()), "age", bins, ["grouping", "group_value"],
                     None if lo is None else (lo, hi), "buyers")


def summarize(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    The moments of all columns come from one aggregation, and their quartiles share a few more passes.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    s = df.agg(*aggs).first()
    quartiles = exact_quantiles_of(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(columns):
        _, (q1, q2, q3) = quartiles[c]
        sd = s[f"sd{i}"] if s[f"n{i}"] >= 2 else None
        rows.append((table_name, c, s[f"n{i}"], s[f"mean{i}"], sd, s[f"lo{i}"], q1, q2, q3, s[f"hi{i}"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, n bigint, mean double, stddev double, "
                                       "min double, q1 double, median double, q3 double, max double")
