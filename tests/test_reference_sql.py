"""Each query with a reference SQL file matches DuckDB running that SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketwise.plans import queries
from basketwise.sql_reference import available, reference_sql
from tests.helpers import assert_same_rows

TABLES = ("purchases", "shoppers", "articles", "rec_requests")


def _folders(data_dir: str) -> list[str]:
    names = ["sf0.001", "odd"]
    return [os.path.join(data_dir, n) for n in names if os.path.isdir(os.path.join(data_dir, n))]


def _duckdb(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, name):
    for root in _folders(data_dir):
        expected = _duckdb(root).execute(reference_sql(name)).df()
        got = getattr(queries, name)(spark, root).toPandas()
        assert_same_rows(got, expected)
