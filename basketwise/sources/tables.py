"""Reading the raw tables with declared schemas (no inference).

``read_purchases`` keeps every row, repeated and incomplete ones included, turns the
text purchase day into a date and NaN prices into nulls. A missing required column or a
non-null day that is not ``YYYY-MM-DD`` fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.sources import schemas

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _check_columns(spark: SparkSession, path: str, required) -> None:
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")


def parse_day(col: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text column as a date; any other non-null text raises.

    Every job parses all purchases, some of them often. A cast is several times as fast as a pattern, but takes other forms
    too, such as single digits and times of day; with these four tests, only ``YYYY-MM-DD`` is left of them.
    """
    c = F.col(col) if isinstance(col, str) else col
    formed = (F.length(c) == 10) & (c.substr(5, 1) == "-") & (c.substr(8, 1) == "-") & c.substr(10, 1).between("0", "9")
    bad = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit("unparsable purchase day: "), c)).cast("date"))
    return F.coalesce(F.when(formed, c.try_cast("date")), bad)


def typed_purchases(raw: DataFrame, *more: Column) -> DataFrame:
    """Apply the purchase typing rules to a frame with the raw purchase columns; ``more`` columns follow."""
    return raw.select(
        parse_day("t_dat").alias("t_dat"),
        F.col("customer_id"),
        F.col("article_id"),
        F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(F.col("price")).alias("price"),
        F.col("sales_channel_id"),
        F.col("loaded_at"),
        *more,
    )


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    _check_columns(spark, path, schemas.PURCHASES_REQUIRED)
    return typed_purchases(spark.read.schema(schemas.PURCHASES).parquet(path))


def read_shoppers_raw(spark: SparkSession, path: str) -> DataFrame:
    _check_columns(spark, path, ["customer_id"])
    return spark.read.schema(schemas.SHOPPERS).parquet(path)


SHOPPER_DEFAULTS = {"club_member_status": "ACTIVE", "fashion_news_frequency": "NONE"}


def fill_shopper_defaults(shoppers: DataFrame) -> DataFrame:
    """Null club status becomes ACTIVE and null news frequency NONE; nothing else changes."""
    return shoppers.fillna(SHOPPER_DEFAULTS)


def read_shoppers(spark: SparkSession, path: str) -> DataFrame:
    return fill_shopper_defaults(read_shoppers_raw(spark, path))


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    _check_columns(spark, path, ["article_id"])
    return spark.read.schema(schemas.ARTICLES).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    _check_columns(spark, path, ["request_id", "customer_id", "approach"])
    return spark.read.schema(schemas.REC_REQUESTS).parquet(path)


@dataclass
class RawTables:
    """The three raw inputs of training: purchase lines, shoppers and the catalog."""

    purchases: DataFrame
    shoppers: DataFrame
    articles: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """Purchases, raw shoppers (defaults not filled) and articles under ``root``."""
    return RawTables(
        purchases=read_purchases(spark, table_path(root, "purchases")),
        shoppers=read_shoppers_raw(spark, table_path(root, "shoppers")),
        articles=read_articles(spark, table_path(root, "articles")),
    )
