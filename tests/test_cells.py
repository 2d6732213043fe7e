"""The cell index finds what scoring every pair finds, from an ever smaller share of the pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketwise.operators.blocks import dense_top_k
from basketwise.operators.cells import Boxes, CellIndex, Splits, cell_search, cell_top_k


def _rows(spark, n: int, seed: int = 1):
    """Made-up customers: three features, a crowd of equal ones, and numbers rounded so that many scores tie."""
    rng = np.random.default_rng(seed)
    v = np.round(np.abs(rng.normal(size=(n, 3))) + 0.1, 2)
    v[: n // 10] = [1.0, 2.0, 3.0]
    ids = rng.permutation(n)
    return spark.createDataFrame([(f"c{i:06d}", x) for i, x in zip(ids.tolist(), v.tolist())], "customer_id string, vector array<double>")


def test_cells_give_the_rows_of_scoring_every_pair(spark):
    rows = _rows(spark, 3000)
    got = {(r.qid, r["rank"], r.cid) for r in cell_top_k(rows, "customer_id", 12, cell_rows=64).collect()}
    every = dense_top_k(rows.withColumnRenamed("customer_id", "qid"), rows.withColumnRenamed("customer_id", "cid"), 12, skip_self=True)
    assert got == {(r.qid, r["rank"], r.cid) for r in every.collect()}


def test_zero_vectors_and_exclusions_give_the_rows_of_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    catalog = rng.normal(size=(900, 6)) * [5, 3, 1, 1, 0.2, 0.2]
    catalog[rng.permutation(900)[:40]] = 0
    shoppers = np.concatenate([rng.normal(size=(60, 6)), np.zeros((3, 6)), -10 * catalog[:5]])
    candidates = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(catalog)], "cid long, vector array<double>")
    queries = spark.createDataFrame([(f"c{i}", v.tolist()) for i, v in enumerate(shoppers)], "qid string, vector array<double>")
    owned = spark.createDataFrame([(f"c{i}", int(a)) for i in range(len(shoppers)) for a in rng.integers(0, 900, 1 + 20 * (i % 7))], "qid string, cid long").distinct()
    # A list of 880 reaches the articles that score 0 and less.
    for k, exclude in ((7, None), (7, owned), (880, owned)):
        got, every = (f(queries, candidates, k, exclude=exclude, **kind) for f, kind in ((cell_search, {"cell_rows": 16}), (dense_top_k, {})))
        assert {(r.qid, r["rank"], r.cid) for r in got.collect()} == {(r.qid, r["rank"], r.cid) for r in every.collect()}


def test_the_scored_share_falls_as_the_table_grows(spark):
    shares = []
    for n in (2000, 8000, 32000):
        rows = _rows(spark, n, seed=n).where("vector[0] != 1.0 or vector[1] != 2.0")
        index = CellIndex(rows.withColumnRenamed("customer_id", "cid"), n, 64)
        queries = index.place(rows.withColumnRenamed("customer_id", "qid"))
        visits = index.other_cells(queries, index.search(queries, 10, skip_self=True), 10).select("cell").unionByName(queries.select("cell"))
        shares.append(visits.join(index.candidates.groupBy("cell").count(), "cell").agg(F.sum("count")).first()[0] / n**2)
    assert shares[2] < shares[1] / 2 < shares[0] / 4


def test_boxes_reach_every_member():
    rng = np.random.default_rng(8)
    v = rng.normal(size=(500, 4))
    splits = Splits.fit(v[:200], 4)
    cell = splits.cell(v)
    number = np.unique(cell)
    boxes = Boxes.over(splits.cells, number, np.array([v[cell == c].min(axis=0) for c in number]), np.array([v[cell == c].max(axis=0) for c in number]))
    reach = np.full(50, 1.5)
    row, found = boxes.within(v[:50], reach)
    near = ((v[:50, None] - v[None]) ** 2).sum(axis=2) <= 1.5
    assert {(r, c) for r, m in zip(*np.nonzero(near)) for c in [cell[m]]} <= set(zip(row.tolist(), found.tolist()))
    assert len(row) < 50 * splits.cells


def test_an_approximate_search_copies_a_row_to_few_cells(spark):
    rows = _rows(spark, 4000).withColumnRenamed("customer_id", "cid")
    centers = np.array([r.vector for r in rows.where("cid < 'c000100'").collect()])
    index = CellIndex.around(rows, centers / np.linalg.norm(centers, axis=1)[:, None], 50)
    queries = index.place(rows.withColumnRenamed("cid", "qid"))
    visits = index.other_cells(queries, index.search(queries, 5, skip_self=True), 5)
    assert visits.count() < 10 * 4000
    got = {(r.qid, r.cid) for r in index.top_k(rows.withColumnRenamed("cid", "qid"), 5, skip_self=True).collect()}
    every = {(r.qid, r.cid) for r in cell_top_k(rows, "cid", 5).collect()}
    assert len(got & every) >= 0.99 * len(every)
