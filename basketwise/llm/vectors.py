"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has its own codebook, and the product of the two is a grid of
cells. A query visits cells in the order of its summed distance to their two centres (the
multi-sequence traversal), as many as reach the target recall for vectors just similar
enough. Everything in a visited cell is compared exactly, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import col
from basketwise.llm.graph import components
from basketwise.session import materialize

SAMPLE = 20_000
MOST_CENTRES = 128
PER_CELL = 64
BLOCK = 1024
RECALL = 0.995


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k centres by Lloyd's algorithm from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class MultiIndex:
    """Two codebooks and the number of cells that a query visits."""

    def __init__(self, sample: np.ndarray, k: int, similarity: float, recall: float):
        self.half = sample.shape[1] // 2
        self.books = [codebook(sample[:, :self.half], k), codebook(sample[:, self.half:], k)]
        # Vectors at exactly the wanted similarity, in random directions, show how far to go.
        r = np.random.default_rng(11)
        x = sample[r.integers(0, len(sample), 2000)]
        noise = r.standard_normal(x.shape)
        noise -= (noise * x).sum(axis=1, keepdims=True) * x
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        partner = similarity * x + np.sqrt(1 - similarity ** 2) * noise
        ranks = (self.traverse(x, k * k) == self.cells(partner)[:, None]).argmax(axis=1)
        self.visits = int(np.quantile(ranks, recall)) + 1

    def cells(self, x: np.ndarray) -> np.ndarray:
        return nearest(x[:, :self.half], self.books[0]) * len(self.books[1]) + nearest(x[:, self.half:], self.books[1])

    def traverse(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The nearest ``visits`` cells of each row, in order."""
        a, b = (((x[:, None] - c[None]) ** 2).sum(axis=2) if len(x) * c.size < 1 << 22 else (c ** 2).sum(axis=1) - 2 * x @ c.T
                for x, c in ((x[:, :self.half], self.books[0]), (x[:, self.half:], self.books[1])))
        sums = (a[:, :, None] + b[:, None, :]).reshape(len(x), -1)
        if visits < sums.shape[1]:
            near = np.argpartition(sums, visits, axis=1)[:, :visits]
            return np.take_along_axis(near, np.take_along_axis(sums, near, axis=1).argsort(axis=1), axis=1)
        return sums.argsort(axis=1)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_groups(near: np.ndarray, query: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id connected to each query and item through the links of one block."""
    none = np.iinfo(np.int64).max
    left, right = query.copy(), np.where(near.any(axis=0), item, none)
    while True:
        new = np.minimum(left, np.where(near, right[None, :], none).min(axis=1, initial=none))
        back = np.minimum(right, np.where(near, new[:, None], none).min(axis=0, initial=none))
        if (new == left).all() and (back == right).all():
            return left, right
        left, right = new, back


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """(id, n_links, component) of every row of ``vectors``.

    Rows link if their cosine is at least ``similarity``; a component is named by its smallest
    id. Null and zero vectors, those with null or non-finite numbers, and those whose length
    differs from that of most have no links, and neither have rows with a null id. Equal
    vectors are compared once. The codebooks learn from at most ``SAMPLE`` vectors.
    """
    rows = vectors.select(col(id_col).cast("bigint").alias("id"), col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    good = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    width = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    width = width.n
    good = good.where(F.size("v") == width)
    distinct = materialize(good.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toArrow()["v"]
    k = int(np.clip(np.sqrt(total / PER_CELL), 1, MOST_CENTRES))
    index = MultiIndex(matrix(sample, width), k, similarity, RECALL)

    def assign(batches):
        for batch in batches:
            x = matrix(batch["v"], width)
            cells = np.concatenate([np.zeros((0, index.visits), int), *(index.traverse(x[a:a + 256], index.visits) for a in range(0, len(x), 256))])
            edges = pa.array(np.arange(len(x) + 1, dtype=np.int32) * index.visits)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], batch["v"], pa.array(index.cells(x).astype(np.int32)),
                                              pa.ListArray.from_arrays(edges, cells.ravel().astype(np.int32))], ["id", "copies", "v", "cell", "visits"])

    placed = materialize(distinct.select("id", "copies", "v").mapInArrow(assign, "id bigint, copies bigint, v array<double>, cell int, visits array<int>"), "cells")
    # Crowded cells are dealt into parts of about BLOCK vectors; there are at most MOST_CENTRES ** 2 cells.
    crowded = {r.cell: -(-r.n // BLOCK) for r in placed.groupBy("cell").agg(F.count("*").alias("n")).where(f"n > {BLOCK}").collect()}
    parts = F.coalesce(F.get(F.array(*(F.lit(crowded.get(c, 1)) for c in range(k * k))), F.col("cell")), F.lit(1)) if crowded else F.lit(1)
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    items = placed.select("cell", own.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("turn"), "id", "copies", "v")
    queries = placed.select(F.explode("visits").alias("cell"), "id", "copies", "v", F.col("cell").alias("home")).select(
        "cell", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), own.alias("turn"), "id", "copies", "v", "home")

    def compare(query: pa.Table, item: pa.Table) -> pa.Table:
        q, i = query["id"].to_numpy(), item["id"].to_numpy()
        out = [(np.zeros(0, np.int64),) * 3]
        if len(q) and len(i):
            x, y, copies = matrix(query["v"], width), matrix(item["v"], width), item["copies"].to_numpy()
            home, same = query["home"].to_numpy(), query["copies"].to_numpy()
            for a in range(0, len(q), BLOCK):
                part = q[a:a + BLOCK]
                near = (x[a:a + BLOCK] @ y.T >= similarity) & (part[:, None] != i[None, :])
                left, right = linked_groups(near, part, i)
                if not near.any():
                    continue
                some, hit = near.any(axis=1), near.any(axis=0)
                # A link counts for the item too, unless the item finds the query itself.
                finds = np.zeros((hit.sum(), k * k), bool)
                np.put_along_axis(finds, index.traverse(y[hit], index.visits), True, axis=1)
                back = near[:, hit] & ~finds[:, home[a:a + BLOCK]].T
                out += [(part[some], left[some], (near @ copies)[some]), (i[hit], right[hit], same[a:a + BLOCK] @ back)]
        return pa.table({n: np.concatenate([o[j] for o in out]) for j, n in enumerate(("id", "other", "n"))})

    keys = ["cell", "part", "turn"]
    found = materialize(queries.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInArrow(compare, "id bigint, other bigint, n bigint"), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("v").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    linked = good.join(classes, F.col("v") == F.col("same")).select("id", F.col("n").alias("n_links"), "component")
    alone = F.coalesce(~finite | (F.size("v") != width) | F.col("id").isNull(), F.lit(True))
    return linked.union(rows.where(alone).select("id", F.lit(0).cast("bigint"), F.col("id")))
