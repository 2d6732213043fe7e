"""Training: from the three raw tables to the ten model tables.

``ModelBuilder`` derives each model table lazily, at most once, and writes it as a Parquet
table in the shared scratch folder (``materialize``), so a query that needs only the
ratings never builds text vectors, and a table that feeds several others is computed once. ``train_models`` builds all ten and stores them in a
``ModelStore``; if anything fails (a purchase after ``as_of`` included) nothing is
committed and the previous models stay current.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise import DEFAULT_AS_OF
from basketwise.functions.columns import not_after
from basketwise.operators import factorize, features, neighbors, purchases, ratings, text
from basketwise.session import materialize
from basketwise.sources.model_store import ModelStore
from basketwise.sources.tables import RawTables, fill_shopper_defaults

MODEL_TABLES = (
    "clean_articles", "clean_transactions", "clean_customers", "interaction_ratings",
    "article_embeddings", "customer_vectors", "svd_factors", "item_neighbors_cf",
    "item_neighbors_content", "customer_neighbors",
)


class ModelBuilder:
    """Model tables of one training input, each built on first use and materialised."""

    def __init__(self, raw: RawTables, as_of: str = DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of

    @cached_property
    def shoppers(self) -> DataFrame:
        return fill_shopper_defaults(self.raw.shoppers)

    @cached_property
    def clean_articles(self) -> DataFrame:
        return text.article_descriptions(self.raw.articles)

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return purchases.enriched_transactions(self.raw.purchases, self.as_of)

    @property
    def purchase_days(self) -> DataFrame:
        """Who bought what and when, without the figures of ``clean_transactions``, which cost a shuffle of all purchases."""
        rows = purchases.valid_purchases(self.raw.purchases)
        return rows.where(not_after("t_dat", self.as_of)).select(*purchases.DAY_KEYS)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return materialize(purchases.customer_features(self.clean_transactions, self.shoppers), "clean_customers")

    @cached_property
    def _rated(self):
        # Ratings only rescale the scores, which are written already.
        return ratings.interaction_ratings(self.raw.purchases, self.as_of)

    @property
    def interaction_ratings(self) -> DataFrame:
        return self._rated[0]

    @property
    def score_fence(self) -> ratings.ScoreFence:
        return self._rated[1]

    @cached_property
    def tfidf(self) -> DataFrame:
        return materialize(text.tfidf(self.clean_articles), "tfidf")

    @cached_property
    def article_embeddings(self) -> DataFrame:
        return materialize(factorize.article_embeddings(self.tfidf, self.raw.articles), "article_embeddings")

    @cached_property
    def customer_vectors(self) -> DataFrame:
        return materialize(features.customer_vectors(self.clean_customers), "customer_vectors")

    @cached_property
    def _svd(self):
        f, loadings = factorize.svd_of_ratings(self.interaction_ratings)
        return materialize(f, "svd_factors"), materialize(loadings, "loadings")

    @property
    def svd_factors(self) -> DataFrame:
        return self._svd[0]

    @property
    def loadings(self) -> DataFrame:
        return self._svd[1]

    @cached_property
    def item_neighbors_cf(self) -> DataFrame:
        return materialize(neighbors.item_neighbors_cf(self.interaction_ratings), "item_neighbors_cf")

    @cached_property
    def item_neighbors_content(self) -> DataFrame:
        return materialize(neighbors.item_neighbors_content(self.article_embeddings), "item_neighbors_content")

    @cached_property
    def customer_neighbors(self) -> DataFrame:
        return materialize(neighbors.customer_neighbors(self.customer_vectors), "customer_neighbors")

    @cached_property
    def recent_articles(self) -> DataFrame:
        return purchases.recent_articles(self.raw.purchases, as_of=self.as_of)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        return materialize(features.customer_profiles(self.interaction_ratings, self.article_embeddings),
                           "customer_profiles")

    def table(self, name: str) -> DataFrame:
        if name not in MODEL_TABLES:
            raise ValueError(f"unknown model table {name}")
        return getattr(self, name)


@dataclass
class StoredModel:
    """The ten model tables as loaded from a store (or taken from a builder)."""

    tables: dict

    def __getattr__(self, name):
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    @property
    def purchase_days(self) -> DataFrame:
        return self.clean_transactions.select(*purchases.DAY_KEYS)

    @classmethod
    def load(cls, store: ModelStore) -> "StoredModel":
        run = store.current_run()
        return cls({name: store.read_table(name, run) for name in MODEL_TABLES})

    @classmethod
    def from_builder(cls, builder: ModelBuilder) -> "StoredModel":
        return cls({name: builder.table(name) for name in MODEL_TABLES})


def train_models(spark: SparkSession, raw: RawTables, store_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build and store the ten model tables; returns (table_name, rows)."""
    builder = ModelBuilder(raw, as_of)
    store = ModelStore(spark, store_root)
    run = store.new_run()
    counts = [(name, store.write_table(run, name, builder.table(name))) for name in MODEL_TABLES]
    store.commit(run)
    return spark.createDataFrame(counts, "table_name string, rows bigint")
