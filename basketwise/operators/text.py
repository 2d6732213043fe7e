"""Article descriptions and their TF-IDF weights.

Terms are the maximal runs of two or more Unicode letters, digits or underscores of the
lower-cased description. ``weight(i, t) = count(i, t) * (ln((1 + D) / (1 + df(t))) + 1)``,
then each article is scaled to unit length. ``D`` counts every article, also those without
a term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.columns import TEXT_COLUMNS, join_text, matching_columns, select_by_pattern

TOKEN = r"[\p{L}\p{N}_]{2,}"


def article_text_columns(articles: DataFrame) -> DataFrame:
    """The text columns of the catalog (names ending in ``name`` or holding ``detail_desc``)."""
    return select_by_pattern(articles, TEXT_COLUMNS)


def article_descriptions(articles: DataFrame) -> DataFrame:
    """One text per article: its text columns joined by single spaces, nulls as empty text."""
    return articles.select("article_id", join_text(matching_columns(articles, TEXT_COLUMNS)).alias("description"))


def tokens(descriptions: DataFrame) -> DataFrame:
    """(article_id, term), one row per occurrence."""
    return descriptions.select(
        "article_id", F.explode(F.regexp_extract_all(F.lower("description"), F.lit(TOKEN), 0)).alias("term")
    )


def tfidf(descriptions: DataFrame) -> DataFrame:
    """(article_id, term, weight): unit-length TF-IDF rows, one per term present."""
    n_docs = descriptions.count()
    counts = tokens(descriptions).groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    raw = counts.join(doc_freq, "term").select("article_id", "term", (F.col("tf") * idf).alias("raw"))
    norms = raw.groupBy("article_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "article_id").select("article_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))
