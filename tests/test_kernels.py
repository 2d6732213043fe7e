"""Blocked top-k search, exact quantiles, global numbering and histograms against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketwise.functions.histogram import histogram
from basketwise.functions.quantiles import exact_quantiles
from basketwise.functions.ranking import dense_index, number_rows
from basketwise.operators import blocks
from basketwise.operators.blocks import DEFAULT_BLOCK_ROWS, GROUP_ENTRIES, Entries, Tiling, dense_top_k, sparse_best, sparse_cosine_top_k


def _brute_top_k(scores: np.ndarray, qids, cids, k: int, invalid: np.ndarray) -> set:
    out = set()
    for r, q in enumerate(qids):
        cand = [(-round(scores[r, c], 9), cids[c], scores[r, c]) for c in range(len(cids)) if not invalid[r, c]]
        cand.sort()
        for rank, (_, cid, _) in enumerate(cand[:k], start=1):
            out.add((q, rank, cid))
    return out


def _unit(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, n, out=np.zeros_like(m), where=n > 0)


def test_dense_cosine_top_k_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    n, d, k = 57, 4, 6
    vecs = np.round(rng.normal(size=(n, d)), 1)
    vecs[5] = 0.0  # a zero vector: cosine 0 with everything
    vecs[9] = vecs[8]  # an exact duplicate, to force ties
    ids = list(range(100, 100 + n))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(ids, vecs)], "qid long, vector array<double>")
    exclude = [(ids[0], ids[1]), (ids[2], ids[3]), (ids[8], ids[9])]
    ex_df = spark.createDataFrame(exclude, "qid long, cid long")
    got = dense_top_k(df, df.withColumnRenamed("qid", "cid"), k, metric="cosine", exclude=ex_df,
                      skip_self=True, block_rows=10)
    rows = {(r["qid"], r["rank"], r["cid"]) for r in got.collect()}
    scores = _unit(vecs) @ _unit(vecs).T
    invalid = np.eye(n, dtype=bool)
    for q, c in exclude:
        invalid[ids.index(q), ids.index(c)] = True
    assert rows == _brute_top_k(scores, ids, ids, k, invalid)


def test_dense_dot_top_k_with_string_ids(spark):
    rng = np.random.default_rng(5)
    q = rng.normal(size=(13, 3))
    c = rng.normal(size=(21, 3))
    qids = [f"u{i:02d}" for i in range(13)]
    cids = [f"a{i:02d}" for i in range(21)]
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(qids, q)], "qid string, vector array<double>")
    cdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(cids, c)], "cid string, vector array<double>")
    got = dense_top_k(qdf, cdf, 4, metric="dot", block_rows=5)
    rows = {(r["qid"], r["rank"], r["cid"]) for r in got.collect()}
    assert rows == _brute_top_k(q @ c.T, qids, cids, 4, np.zeros((13, 21), dtype=bool))


def test_sparse_cosine_top_k_matches_dense_brute_force(spark):
    rng = np.random.default_rng(11)
    n_items, n_owners, k = 23, 9, 5
    cells = [(i, o, float(rng.integers(1, 5))) for i in range(n_items) for o in range(n_owners) if rng.random() < 0.3]
    cells += [(i, 0, 2.0) for i in range(n_items) if not any(c[0] == i for c in cells)]
    df = spark.createDataFrame(cells, "item long, owner long, weight double")
    got = sparse_cosine_top_k(df, k, block_rows=6)
    rows = {(r["qid"], r["rank"], r["cid"]) for r in got.collect()}
    items = sorted({c[0] for c in cells})
    m = np.zeros((len(items), n_owners))
    for i, o, w in cells:
        m[items.index(i), o] = w
    scores = _unit(m) @ _unit(m).T
    assert rows == _brute_top_k(scores, items, items, k, np.eye(len(items), dtype=bool))


def test_exact_quantiles_interpolate_like_numpy(spark):
    assert exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double"), "v", [0.25, 0.75]) == (4, [1.75, 5.5])
    rng = np.random.default_rng(2)
    vals = np.round(rng.exponential(size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    n, qs = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.75, 0.99])
    assert n == 5000
    assert np.allclose(qs, np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.99]))


def test_numbering_is_global_and_gapless(spark):
    df = spark.createDataFrame([(i % 37, f"x{i}") for i in range(500)], "k int, s string")
    numbered = number_rows(df, [F.col("k").asc(), F.col("s").asc()], "pos", start=1, partitions=7).toPandas()
    expected = df.toPandas().sort_values(["k", "s"]).reset_index(drop=True)
    numbered = numbered.sort_values("pos").reset_index(drop=True)
    assert numbered["pos"].tolist() == list(range(1, 501))
    assert numbered[["k", "s"]].equals(expected[["k", "s"]])
    idx = dense_index(df, "k").toPandas().sort_values("idx")
    assert idx["k"].tolist() == list(range(37)) and idx["idx"].tolist() == list(range(37))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 3, 10]] + [(None,)], "v double")
    h = histogram(df, "v", bins=5).toPandas().sort_values("bin")
    assert h["n"].tolist() == [2, 3, 0, 0, 1]  # [0,2) [2,4) [4,6) [6,8) [8,10], max in the last bin
    assert h["lo"].tolist() == [0.0, 2.0, 4.0, 6.0, 8.0]
    const = histogram(spark.createDataFrame([(7.0,), (7.0,)], "v double"), "v", bins=30).toPandas()
    assert const.to_dict("records") == [{"bin": 1, "lo": 7.0, "hi": 7.0, "n": 2}]
    empty = histogram(spark.createDataFrame([(None,)], "v double"), "v").toPandas()
    assert len(empty) == 0


def test_an_item_everyone_owns_is_split_by_owner(spark):
    rng = np.random.default_rng(4)
    n_items, n_owners, k, most = 40, 600, 7, 640
    cells = {(i, o): float(rng.integers(1, 5)) for i in range(n_items) for o in rng.integers(0, n_owners, 3).tolist()}
    cells |= {(i, o): 1.0 + o % 3 for i in (0, 17) for o in range(n_owners)}
    cells |= {(i, 5): 2.0 for i in range(0, n_items, 2)}
    df = spark.createDataFrame([(i, o, w) for (i, o), w in cells.items()], "item long, owner long, weight double")
    got = sparse_cosine_top_k(df, k, block_rows=16, group_entries=most)
    m = np.zeros((n_items, n_owners))
    for (i, o), w in cells.items():
        m[i, o] = w
    items = list(range(n_items))
    assert {(r["qid"], r["rank"], r["cid"]) for r in got.collect()} == _brute_top_k(_unit(m) @ _unit(m).T, items, items, k, np.eye(n_items, dtype=bool))

    sizes = df.groupBy("item").agg(F.count("owner").alias("n"))
    tiling = Tiling.of(sizes, 16, most)
    assert tiling.hot and tiling.tiles > 1
    for query in (True, False):
        groups = tiling.side(df.join(sizes, "item").withColumnRenamed("weight", "w"), query).groupBy("qb", "cb", "tile").count()
        assert groups.agg(F.max("count")).first()[0] <= most


def test_copies_of_an_entry_follow_the_entries_not_the_catalog(spark):
    sizes = spark.range(60_000).select(F.col("id").alias("item"), F.lit(3).alias("n"))
    tiling = Tiling.of(sizes, DEFAULT_BLOCK_ROWS, GROUP_ENTRIES)
    entries = sizes.limit(200).select("item", F.lit(1).alias("owner"), F.lit(1.0).alias("w"), "n")
    assert tiling.side(entries, True).count() + tiling.side(entries, False).count() <= 200 * 8


def test_an_owner_of_most_items_does_not_change_the_best():
    rng = np.random.default_rng(8)
    n_items, k = 120, 6
    m = np.zeros((n_items, 30))
    m[rng.integers(0, n_items, 200), rng.integers(1, 30, 200)] = rng.integers(1, 5, 200)
    m[:110, 0] = rng.integers(1, 5, 110)
    m[100:, 1] = 2.0
    items, owners = np.nonzero(m)
    ids = np.arange(n_items)
    side = Entries(ids, items, owners, _unit(m)[items, owners])
    got = pd.concat(sparse_best(side, side, k, wide=40))
    found = {(q, c) for q, c in zip(got["qid"], got["cid"])}
    expected = _brute_top_k(_unit(m) @ _unit(m).T, ids, ids, k, np.eye(n_items, dtype=bool))
    assert found == {(q, c) for q, _, c in expected} and len(got) == len(expected)


def test_best_pairs_over_many_tiles_are_those_of_all_scores(monkeypatch):
    monkeypatch.setattr(blocks, "_TILE_QUERIES", 7)
    monkeypatch.setattr(blocks, "_TILE_CANDIDATES", 11)
    rng = np.random.default_rng(5)
    q, c = rng.integers(-2, 3, (40, 3)).astype(float), rng.integers(-2, 3, (90, 3)).astype(float)  # many scores tie
    barred = np.nonzero(rng.random((40, 90)) < 0.2)
    barred = (np.append(barred[0], np.full(90, 3)), np.append(barred[1], np.arange(90)))  # query 3 may have none
    scores = q @ c.T
    scores[barred] = -np.inf
    for k in (1, 5, 80):
        expected = {(i, j) for i in range(40) for j in sorted(np.flatnonzero(scores[i] > -np.inf), key=lambda j: (-scores[i, j], j))[:k]}
        row, column, score = blocks.best_pairs(q, c, k, barred)
        assert set(zip(row.tolist(), column.tolist())) == expected and len(row) == len(expected)
        assert np.allclose(score, scores[row, column])
