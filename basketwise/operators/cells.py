"""Exact nearest rows by cosine without scoring every pair.

The unit vectors are split into cells by medians, as in a k-d tree, and each node of the tree knows
the smallest box around its members. A row first finds its best ``k`` in its own cell. The ``k``-th of
these bounds how far a better row can be, so only cells whose box comes within that distance are searched
too. The bound is exact, hence so is the result; the more rows there are, the smaller the share of them that a
search sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketwise.functions.ranking import number_rows, top_n
from basketwise.operators.blocks import dense_top_k, unit_rows
from basketwise.session import materialize

CELL_ROWS = 1024
SAMPLES_PER_CELL = 32
LARGEST_SAMPLE = 16_000_000  # numbers
LARGEST_TREE = 4_000_000  # cells times width
TIE = 2e-9
WIDEST = 8  # numbers in a vector for which boxes still leave out most cells
ROUNDING = 1e-7  # of distances taken from dot products


@dataclass(frozen=True)
class Splits:
    """A complete binary tree over vectors: node i has the children 2i and 2i + 1, and the leaves are cells 0 to ``cells`` - 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.axes)

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Splits:
        """Halve the sample ``depth`` times, each part at the median of its widest axis."""
        axes, cuts = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        parts = {1: sample}
        for node in range(1, 1 << depth):
            part = parts.pop(node)
            if len(part):
                axes[node] = np.ptp(part, axis=0).argmax()
                cuts[node] = np.median(part[:, axes[node]])
            high = part[:, axes[node]] > cuts[node]
            parts[2 * node], parts[2 * node + 1] = part[~high], part[high]
        return cls(axes, cuts)

    @classmethod
    def of(cls, rows: DataFrame, n: int, width: int, cell_rows: int) -> Splits:
        """Cells of about ``cell_rows`` for ``n`` rows with a ``vector`` of ``width`` numbers, fitted on a sample of them."""
        depth = int(np.clip(np.ceil(np.log2(n / cell_rows)), 1, np.log2(LARGEST_TREE / width)))
        share = min(1.0, min(SAMPLES_PER_CELL << depth, LARGEST_SAMPLE // width) / n)
        sample = rows.sample(share, seed=7).select("vector").toPandas()["vector"]
        return cls.fit(_units(sample) if len(sample) else np.zeros((0, width)), depth)

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        node = np.ones(len(vectors), np.int64)
        while len(node) and node[0] < self.cells:
            node = 2 * node + (vectors[np.arange(len(vectors)), self.axes[node]] > self.cuts[node])
        return node - self.cells


@dataclass(frozen=True)
class Boxes:
    """The smallest box around the members of every node; an empty node has one that nothing reaches."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, cells: int, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> Boxes:
        """From the boxes of the non-empty cells ``number`` up to the root."""
        lows, highs = np.full((2 * cells, low.shape[1]), np.inf), np.full((2 * cells, low.shape[1]), -np.inf)
        lows[cells + number], highs[cells + number] = low, high
        for node in range(cells - 1, 0, -1):
            lows[node] = np.minimum(lows[2 * node], lows[2 * node + 1])
            highs[node] = np.maximum(highs[2 * node], highs[2 * node + 1])
        return cls(lows, highs)

    def within(self, vectors: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, cell) whose squared distance is at most ``reach``, one per vector."""
        cells = len(self.low) // 2
        row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        while len(node) and node[0] < cells:
            row, node = np.repeat(row, 2), (2 * node[:, None] + [0, 1]).ravel()
            gap = np.maximum(np.maximum(self.low[node] - vectors[row], vectors[row] - self.high[node]), 0)
            near = (gap * gap).sum(axis=1) <= reach[row]
            row, node = row[near], node[near]
        return row, node - cells


@dataclass(frozen=True)
class Balls:
    """Cells around centers: a vector belongs to the nearest center, and a search sees at most its ``probes`` nearest cells."""

    centers: np.ndarray
    radii: np.ndarray
    probes: int

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors ** 2).sum(axis=1)[:, None] + (self.centers ** 2).sum(axis=1) - 2 * vectors @ self.centers.T
        return np.sqrt(np.maximum(squares, 0))

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        parts = [self.distances(vectors[at:at + 1024]).argmin(axis=1) for at in range(0, len(vectors), 1024)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def within(self, vectors: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, cell) of the nearest cells whose ball comes within the squared distance ``reach``, one per vector."""
        away = self.distances(vectors)
        near = np.argpartition(away, self.probes - 1, axis=1)[:, :self.probes]
        gap = np.take_along_axis(away, near, axis=1) - self.radii[near]
        row, at = np.nonzero(gap <= np.sqrt(np.maximum(reach, 0))[:, None] + ROUNDING)
        return row, near[row, at]


def _unit(vector: str) -> Column:
    return F.transform(vector, lambda x: x / F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, y: a + y * y)))


def _units(vectors: pd.Series) -> np.ndarray:
    return unit_rows(np.vstack(vectors.to_numpy()).astype(np.float64))


def with_cell(rows: DataFrame, splits: Splits | Balls) -> DataFrame:
    """``rows`` with the ``cell`` of their ``vector``."""
    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(splits.cell(_units(vectors)).astype(np.int32))

    return rows.withColumn("cell", cell_of("vector"))


def neighborhoods(rows: DataFrame, cell_rows: int) -> DataFrame:
    """``rows`` with a ``cell``, shared by about ``cell_rows`` rows whose vectors point in like directions."""
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    return rows.withColumn("cell", F.lit(0)) if n <= cell_rows else with_cell(rows, Splits.of(rows, n, width, cell_rows))


class CellIndex:
    """Candidates (cid, vector), none of them zero, with their cells, and the boxes of the cells."""

    def __init__(self, candidates: DataFrame, n: int, cell_rows: int):
        width = len(candidates.select("vector").first()["vector"])
        self.splits = Splits.of(candidates, n, width, cell_rows)
        self.candidates = self.place(candidates)
        units = self.candidates.select("cell", _unit("vector").alias("unit"))
        sides = [f(F.col("unit")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
        found = units.groupBy("cell").agg(*sides).toPandas()
        sides = found.drop(columns="cell").to_numpy()
        self.boxes = Boxes.over(self.splits.cells, found["cell"].to_numpy(), sides[:, :width], sides[:, width:])

    @classmethod
    def around(cls, candidates: DataFrame, centers: np.ndarray, probes: int) -> CellIndex:
        """An approximate index: cells around ``centers``, of which a search sees at most the ``probes`` nearest."""
        index = cls.__new__(cls)
        index.splits = balls = Balls(centers, np.zeros(len(centers)), probes)
        index.candidates = index.place(candidates)

        @F.pandas_udf("double")
        def from_center(vectors: pd.Series, cells: pd.Series) -> pd.Series:
            return pd.Series(np.linalg.norm(_units(vectors) - balls.centers[cells.to_numpy()], axis=1))

        away = index.candidates.select("cell", from_center("vector", "cell").alias("away"))
        radii = balls.radii.copy()
        for row in away.groupBy("cell").agg(F.max("away").alias("radius")).collect():
            radii[row.cell] = row.radius
        index.boxes = Balls(centers, radii, probes)
        return index

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``cell`` of their vectors, written once."""
        return materialize(with_cell(rows, self.splits), "cells")

    def search(self, queries: DataFrame, k: int, exclude: DataFrame | None = None, skip_self: bool = False) -> DataFrame:
        """The best ``k`` candidates of each query (qid, vector, cell) within that cell; a query may come with several cells."""
        if exclude is not None:
            exclude = exclude.join(self.candidates.select("cid", "cell"), "cid").join(queries.select("qid", "cell"), ["qid", "cell"], "left_semi")
        return dense_top_k(queries, self.candidates, k, exclude=exclude, skip_self=skip_self, group="cell")

    def other_cells(self, queries: DataFrame, own: DataFrame, k: int) -> DataFrame:
        """(qid, vector, cell): the other cells that may hold one of the best ``k`` of a query, given those of its own cell."""
        boxes = self.boxes
        worst = own.where(F.col("rank") == k).select("qid", F.col("score").alias("worst"))
        rows = queries.join(worst, "qid", "left").select("qid", "vector", "cell", F.coalesce("worst", F.lit(-1.0)).alias("worst"))

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    part = batch.iloc[at:at + 1024]
                    # Of unit vectors, the squared distance is 2 - 2 * cosine. Equal scores count too: the smaller id wins.
                    row, cell = boxes.within(_units(part["vector"]), 2 - 2 * (part["worst"].to_numpy() - TIE))
                    other = cell != part["cell"].to_numpy()[row]
                    row, cell = row[other], cell[other]
                    yield pd.DataFrame({"qid": part["qid"].to_numpy()[row], "vector": part["vector"].to_numpy()[row], "cell": cell.astype(np.int32)})

        kind = queries.schema["qid"].dataType.simpleString()
        return materialize(rows.mapInPandas(visit, f"qid {kind}, vector array<double>, cell int"), "visits")

    def top_k(self, queries: DataFrame, k: int, exclude: DataFrame | None = None, skip_self: bool = False) -> DataFrame:
        """The best ``k`` candidates of each query (qid, vector) over all cells."""
        queries = self.place(queries)
        own = materialize(self.search(queries, k, exclude, skip_self), "own-cells")
        return _best([own, self.search(self.other_cells(queries, own, k), k, exclude)], k)


def _best(parts: list[DataFrame], k: int) -> DataFrame:
    found = reduce(DataFrame.unionByName, parts).drop("rank")
    best = top_n(found, ["qid"], [F.round("score", 9).desc(), F.col("cid").asc()], k)
    return best.select("qid", F.col("rank").cast("int"), "cid", "score")


def _lowest_ids(queries: DataFrame, candidates: DataFrame, k: int, exclude: DataFrame | None, skip_self: bool) -> DataFrame:
    """The best ``k`` candidates where every pair scores 0: the lowest ids that a query may have."""
    most = k + 1
    if exclude is not None:
        exclude = exclude.join(queries.select("qid"), "qid", "left_semi")
        most += exclude.groupBy("qid").count().agg(F.max("count")).first()[0] or 0
    return dense_top_k(queries, candidates.orderBy("cid").limit(most), k, exclude=exclude, skip_self=skip_self)


def cell_search(queries: DataFrame, candidates: DataFrame, k: int, *, exclude: DataFrame | None = None, skip_self: bool = False,
                cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each query (qid, vector), the ``k`` candidates (cid, vector) of highest cosine: (qid, rank, cid, score).

    The result is that of ``blocks.dense_top_k``, which scores all pairs and does so here for up to ``32 * cell_rows``
    candidates, and for any number of them with vectors of more than ``WIDEST`` numbers: there, most cells are near each query. A zero vector scores 0 with everything; such rows stay out of the cells and only
    enter the lists that end at 0.
    """
    queries, candidates = (rows.withColumn("vector", F.col("vector").cast("array<double>")) for rows in (queries, candidates))
    zero = F.forall("vector", lambda x: x == 0)
    n, zeros, width = candidates.agg(F.count_if(~zero), F.count_if(zero), F.max(F.size("vector"))).first()
    if n <= 32 * cell_rows or width > WIDEST:
        return dense_top_k(queries, candidates, k, exclude=exclude, skip_self=skip_self)
    some, none = queries.where(~zero), queries.where(zero)
    found = CellIndex(candidates.where(~zero), n, cell_rows).top_k(some, k, exclude, skip_self)
    parts = [found]
    if zeros:
        parts = [materialize(found, "nearest")]
        full = parts[0].where((F.col("rank") == k) & (F.round("score", 9) > 0)).select("qid")
        parts.append(_lowest_ids(some.join(full, "qid", "left_anti"), candidates.where(zero), k, exclude, skip_self))
    if not none.isEmpty():
        parts.append(_lowest_ids(none, candidates, k, exclude, skip_self))
    return found if len(parts) == 1 else _best(parts, k)


def cell_top_k(vectors: DataFrame, id_col: str, k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each row of (id_col, vector), the ``k`` other rows of highest cosine: (qid, rank, cid, score).

    Every step of the search moves ``k`` rows for each row, so long ids are replaced by their places in ascending order, which
    keep the order of ties, and put back at the end.
    """
    rows = vectors.select(F.col(id_col).alias("id"), "vector")
    text = isinstance(rows.schema["id"].dataType, T.StringType)
    if text:
        rows = materialize(number_rows(rows, [F.col("id").asc()], "place"), "numbered")
    queries, candidates = (rows.select(F.col("place" if text else "id").alias(name), "vector") for name in ("qid", "cid"))
    found = cell_search(queries, candidates, k, skip_self=True, cell_rows=cell_rows)
    for side in ("qid", "cid") if text else ():
        found = found.join(rows.select(F.col("place").alias(side), F.col("id").alias(f"{side}_text")), side).drop(side)
        found = found.withColumnRenamed(f"{side}_text", side)
    return found.select("qid", "rank", "cid", "score")
