"""Named queries over a folder of raw tables.

Each function takes a session and the folder holding ``purchases.parquet``,
``shoppers.parquet``, ``articles.parquet`` and ``rec_requests.parquet``, and returns a
DataFrame. Jobs that write output (exports, the model store, answer tables) write under
a fresh folder next to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise import DEFAULT_AS_OF
from basketwise.operators import factorize, features, indexing, neighbors, newcomers, profiling
from basketwise.operators import purchases as P
from basketwise.operators import ratings as R
from basketwise.operators import recommend as RC
from basketwise.operators import text
from basketwise.plans import screening, serving
from basketwise.plans.training import MODEL_TABLES, ModelBuilder, StoredModel, train_models as _train
from basketwise.session import job_path, scratch_path
from basketwise.sources import schemas
from basketwise.sources.tables import (fill_shopper_defaults, load_raw_tables, read_requests, read_shoppers,
                                       read_purchases, table_path)


def _builder(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> ModelBuilder:
    return ModelBuilder(load_raw_tables(spark, root), as_of)


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(root, name)) for name in ("purchases", "shoppers", "articles")}


# ---- ingest and cleaning -------------------------------------------------------------

def ingest_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase row, typed: the day parsed to a date, NaN prices as null; a bad day or missing column fails."""
    return read_purchases(spark, table_path(root, "purchases"))


def ingest_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper row, with null club status read as ACTIVE and null news frequency as NONE."""
    return read_shoppers(spark, table_path(root, "shoppers"))


def daily_purchase_stats(spark: SparkSession, root: str) -> DataFrame:
    """Priced units and their spend per customer, article and purchase day of valid rows."""
    return P.daily_purchase_stats(ingest_purchases(spark, root))


def enriched_transactions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every valid purchase row with its day group's count and spend and its age in days at ``as_of``."""
    return P.enriched_transactions(ingest_purchases(spark, root), as_of)


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: total (day-group inflated) spend, active calendar months and spend per month."""
    return P.monthly_spend(enriched_transactions(spark, root))


def channel_mode(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's most frequent sales channel, ties to the smallest id."""
    return P.channel_mode(enriched_transactions(spark, root))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """The clean customer table: spend, months, spend per month, top channel and age of registered buyers."""
    return _builder(spark, root).clean_customers


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Registered shoppers with at least one valid purchase, with their age."""
    return P.active_customers(ingest_purchases(spark, root), read_shoppers(spark, table_path(root, "shoppers")))


def unpurchased_articles(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Catalog articles no valid purchase refers to (on or after ``since`` when given)."""
    raw = load_raw_tables(spark, root)
    return P.unpurchased_articles(raw.purchases, raw.articles, since)


def recent_articles(spark: SparkSession, root: str, n_recent: int = 10) -> DataFrame:
    """Each buyer's ``n_recent`` latest purchase rows, newest first; rank 1 seeds item recommendations."""
    return P.recent_articles(ingest_purchases(spark, root), n_recent, DEFAULT_AS_OF)


def repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Rows per customer, article and day, numbered with the largest repeat purchases first."""
    return P.repeat_purchases(ingest_purchases(spark, root))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per load day: rows landed, rows without a day, late rows and the longest delay."""
    return P.late_arrivals_by_day(ingest_purchases(spark, root))


def load_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per load day: rows landed and how many lack a key or price or cost nothing."""
    return P.load_quality_by_day(ingest_purchases(spark, root))


def article_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """One description per catalog article: its name columns and free text joined by spaces."""
    return text.article_descriptions(load_raw_tables(spark, root).articles)


def article_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's text columns, in table order."""
    return text.article_text_columns(load_raw_tables(spark, root).articles)


def article_codes(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's code columns, with ``_no`` renamed to ``_code``."""
    return profiling.article_codes(load_raw_tables(spark, root).articles)


# ---- ratings and indexes -----------------------------------------------------------------

def decayed_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency-weighted raw interest score per customer and article."""
    return R.decayed_scores(ingest_purchases(spark, root), as_of)


def capped_score_fence(spark: SparkSession, root: str) -> DataFrame:
    """The statistics row behind the ratings: quartiles, cap and range of capped scores."""
    b = _builder(spark, root)
    return b.score_fence.to_frame(spark)


def interaction_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Implicit 1-to-10 ratings per customer and article."""
    return _builder(spark, root).interaction_ratings


def approx_score_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """One-pass approximate quartiles of the raw scores, for capping at scale."""
    return R.approx_score_quartiles(decayed_scores(spark, root))


def article_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based numbering of rated articles in id order."""
    return indexing.article_index(_builder(spark, root).interaction_ratings)


def customer_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based numbering of rated customers in id order."""
    return indexing.customer_index(_builder(spark, root).interaction_ratings)


def extended_article_index(spark: SparkSession, root: str) -> DataFrame:
    """Article numbering continued past the rated articles over unsold catalog articles."""
    b = _builder(spark, root)
    return indexing.extended_article_index(indexing.article_index(b.interaction_ratings).checkpoint(eager=True),
                                           b.raw.articles)


def rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Ratings as sparse matrix coordinates: customer index, article index, rating."""
    r = _builder(spark, root).interaction_ratings
    return indexing.rating_matrix(r, indexing.customer_index(r), indexing.article_index(r))


# ---- text, vectors and factors -----------------------------------------------------------

def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights of every catalog article's description."""
    return _builder(spark, root).tfidf


def article_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """30-dimensional latent semantic vectors of the descriptions (truncated SVD of TF-IDF)."""
    return _builder(spark, root).article_embeddings


def customer_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled five-number feature vector of each customer with a known age."""
    return _builder(spark, root).customer_vectors


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Rating-weighted sum of the text vectors of each customer's rated articles."""
    return _builder(spark, root).customer_profiles


def svd_factors(spark: SparkSession, root: str) -> DataFrame:
    """Rank-2 SVD of the rating matrix: singular values and article loadings."""
    return _builder(spark, root).svd_factors


def predicted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each rating next to its rank-2 reconstruction."""
    b = _builder(spark, root)
    return factorize.predicted_ratings(b.interaction_ratings, b.loadings)


def mf_rating_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute and root mean squared error of the rank-2 reconstruction."""
    return factorize.mf_rating_error(predicted_ratings(spark, root))


# ---- neighbours and recommenders ---------------------------------------------------------

def item_neighbors_cf(spark: SparkSession, root: str) -> DataFrame:
    """For every rated article, the 30 others most similar by who rated them and how."""
    return _builder(spark, root).item_neighbors_cf


def item_neighbors_content(spark: SparkSession, root: str) -> DataFrame:
    """For every catalog article, the 30 others with the most similar text vectors."""
    return _builder(spark, root).item_neighbors_content


def customer_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """For every customer with a vector, the 30 most similar others by cosine."""
    return neighbors.customer_neighbors(_builder(spark, root).customer_vectors)


def recommend_cf(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every buyer, the articles most co-purchased with their latest purchase."""
    return serving.recommendations(_builder(spark, root), "cf", n)


def recommend_cfmf(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every rated customer, the unbought rated articles with the best reconstructed rating."""
    return serving.recommendations(_builder(spark, root), "cfmf", n)


def recommend_cbi(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every buyer, the articles whose description is most like their latest purchase's."""
    return serving.recommendations(_builder(spark, root), "cbi", n)


def recommend_cbu(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every customer with a vector, unbought articles by their similar customers' centred ratings."""
    return serving.recommendations(_builder(spark, root), "cbu", n)


def recommend_cbup(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every rated customer, the articles nearest their profile among a pool of 31, less those bought."""
    return serving.recommendations(_builder(spark, root), "cbup", n)


def recommend_profile_full(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every rated customer, the unbought catalog articles nearest their profile, whole catalog."""
    b = _builder(spark, root)
    return RC.recommend_profile_full(b.customer_profiles, b.article_embeddings, b.interaction_ratings, n)


def similar_articles_full(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every buyer's latest purchase, the ``n`` most similar catalog articles, any ``n``."""
    b = _builder(spark, root)
    return RC.similar_articles_full(P.seed_articles(b.recent_articles), b.article_embeddings, n)


def approx_item_neighbors_content(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 30 nearest articles by text vector, for catalogs too large for exact search."""
    return neighbors.approx_vector_neighbors(_builder(spark, root).article_embeddings, "article_id")


def approx_customer_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 30 most similar customers, for customer bases too large for exact search."""
    return neighbors.approx_vector_neighbors(_builder(spark, root).customer_vectors, "customer_id")


# ---- profiling ---------------------------------------------------------------------------

def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and distinct counts of every column of the three raw tables."""
    return profiling.profile_raw_tables(_raw_tables(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every raw column, in one cheap pass."""
    return profiling.approx_distinct_counts(_raw_tables(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each value of the profiled shopper and article category columns."""
    t = _raw_tables(spark, root)
    return profiling.value_counts([(t["shoppers"], "club_member_status"), (t["shoppers"], "fashion_news_frequency"),
                                   (t["articles"], "index_group_name")])


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of shopper age."""
    return profiling.age_histogram(read_shoppers(spark, table_path(root, "shoppers")))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of unit price over all purchase rows."""
    return profiling.price_histogram(ingest_purchases(spark, root))


def spend_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of each buyer's true total spend."""
    return profiling.spend_histogram(ingest_purchases(spark, root))


def grouped_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Buyers' age histograms split by four shopper attributes, on shared edges."""
    return profiling.grouped_age_histogram(ingest_purchases(spark, root), read_shoppers(spark, table_path(root, "shoppers")))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of numeric columns."""
    b = _builder(spark, root)
    parts = [
        profiling.summarize(b.raw.purchases, "purchases", ["price", "sales_channel_id"]),
        profiling.summarize(b.raw.shoppers, "shoppers", ["age"]),
        profiling.summarize(b.clean_customers, "customer_features",
                            ["total_spend", "active_months", "avg_per_month", "top_channel", "age"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- jobs --------------------------------------------------------------------------------


def train_models(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the ten model tables and store them; a failed run leaves the previous models current."""
    return _train(spark, load_raw_tables(spark, root), store_root or scratch_path(spark, "models"))


def recommend_everyone(spark: SparkSession, root: str) -> DataFrame:
    """Five recommendations from each of the five approaches for every customer, written as one table."""
    return serving.recommend_everyone(spark, _builder(spark, root), job_path(spark, "everyone", root))


def request_history(spark: SparkSession, root: str) -> DataFrame:
    """For every request, the customer's ten latest purchases with descriptions."""
    b = _builder(spark, root)
    requests = read_requests(spark, table_path(root, "rec_requests"))
    return serving.request_history(requests, b.recent_articles, b.clean_articles)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """All purchases of the customers in the request table, with descriptions, to inspect single customers."""
    raw = load_raw_tables(spark, root)
    return serving.customer_history(read_requests(spark, table_path(root, "rec_requests")), raw.purchases, text.article_descriptions(raw.articles))


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that the serving job can't answer, and why."""
    b = _builder(spark, root)
    requests = read_requests(spark, table_path(root, "rec_requests"))
    answers = serving.recommend_batch(spark, b, requests, b.clean_articles, scratch_path(spark, "answers"))
    return serving.unanswered_requests(requests, answers, b.raw.purchases, b.raw.shoppers, b.customer_vectors)


def rejected_purchases(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Purchase rows that training can't use, with their faults; they and the accepted rows are written as two tables."""
    raw = spark.read.schema(schemas.PURCHASES).parquet(table_path(root, "purchases"))
    rejected, _ = screening.screen_purchases(raw, scratch_path(spark, "screened-purchases"), as_of)
    return rejected


def recommend_newcomers(spark: SparkSession, root: str, n: int = RC.DEFAULT_N) -> DataFrame:
    """For every registered shopper who never bought, the articles that buyers of their age rate highest."""
    b = _builder(spark, root)
    return newcomers.recommend_newcomers(b.raw.purchases, b.shoppers, b.interaction_ratings, b.clean_customers, n)
