"""Declared schemas of the raw retail tables, as Spark reads them from Parquet."""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("t_dat", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sales_channel_id", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
PURCHASES_REQUIRED = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id")

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("FN", T.IntegerType()),
    T.StructField("Active", T.IntegerType()),
    T.StructField("club_member_status", T.StringType()),
    T.StructField("fashion_news_frequency", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("postal_code", T.StringType()),
])

_ARTICLE_COLUMNS = [
    ("article_id", T.LongType()),
    ("product_code", T.LongType()),
    ("prod_name", T.StringType()),
    ("product_type_no", T.IntegerType()),
    ("product_type_name", T.StringType()),
    ("product_group_name", T.StringType()),
    ("graphical_appearance_no", T.IntegerType()),
    ("graphical_appearance_name", T.StringType()),
    ("colour_group_code", T.IntegerType()),
    ("colour_group_name", T.StringType()),
    ("perceived_colour_value_id", T.IntegerType()),
    ("perceived_colour_value_name", T.StringType()),
    ("perceived_colour_master_id", T.IntegerType()),
    ("perceived_colour_master_name", T.StringType()),
    ("department_no", T.IntegerType()),
    ("department_name", T.StringType()),
    ("index_code", T.StringType()),
    ("index_name", T.StringType()),
    ("index_group_no", T.IntegerType()),
    ("index_group_name", T.StringType()),
    ("section_no", T.IntegerType()),
    ("section_name", T.StringType()),
    ("garment_group_no", T.IntegerType()),
    ("garment_group_name", T.StringType()),
    ("detail_desc", T.StringType()),
]
ARTICLES = T.StructType([T.StructField(n, t) for n, t in _ARTICLE_COLUMNS])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("approach", T.StringType()),
    T.StructField("n_recs", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
