"""Blocked exact top-k search.

Every nearest-neighbour search of the recommender has the same shape: score each query
against every candidate and keep the best k per query. A row-wise cross join would create
``queries x candidates`` Spark rows. Instead both sides are hashed into bounded blocks;
each query block is paired with each candidate block by replicating rows with
``explode(sequence(...))`` (no join), each block pair is scored in one NumPy call inside
``cogroup(...).applyInPandas``, the best k per query and block pair are emitted, and a
``row_number`` over the query merges the per-block winners. Block sizes depend on the
counts of both sides, so no task holds more queries or candidates than fit a block,
whatever the skew of the data.

Ordering is by the score rounded to 9 places, descending, then by candidate id
ascending (string ids in byte order), which makes the result deterministic despite
last-bit differences between summation orders.

Two scorers exist: ``dense`` (dot product or cosine of array<double> vectors) and
``sparse_cosine`` (cosine of sparse columns given as long ``(item, owner, weight)`` rows). The latter
only adds up pairs that share an owner, so its blocks are as large as the entries of a task allow and
few copies of the entries are made. An owner of a large part of the items does not
cost all pairs of these: see ``sparse_best``. Items that very many owners hold get blocks of their
own, whose groups are split by owner; their products are summed before the ranking.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketwise.functions.ranking import top_n
from basketwise.session import materialize

DEFAULT_BLOCK_ROWS = 2048
GROUP_ENTRIES = 8_000_000
LEAST_BLOCKS = 6
WIDE_OWNER = 1024
BLOCK_NUMBERS = 4_000_000  # of the vectors on one side of a group
LARGEST_BLOCK = 131_072
LEAST_GROUPS = 32
_PAIR_CHUNK = 4_000_000
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048


def best_pairs(queries: np.ndarray, candidates: np.ndarray, k: int, barred: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of the best ``k`` dot products of each query, ties to the lower column.

    ``barred``: rows and columns that don't count. Only a tile of scores exists at a time, and of this only what beats the
    ``k``-th score so far is looked at, so the time is that of the products.
    """
    by_column = np.argsort(barred[1], kind="stable")
    barred_row, barred_column = barred[0][by_column], barred[1][by_column]
    found = []
    for first in range(0, len(queries), _TILE_QUERIES):
        some = queries[first:first + _TILE_QUERIES]
        mine = (barred_row >= first) & (barred_row < first + len(some))
        out_row, out_column = barred_row[mine] - first, barred_column[mine]
        least, ahead, size = np.full(len(some), -np.inf), [], 0
        row, column, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for begin in range(0, len(candidates), _TILE_CANDIDATES):
            scores = some @ candidates[begin:begin + _TILE_CANDIDATES].T
            out = slice(*np.searchsorted(out_column, [begin, begin + scores.shape[1]]))
            scores[out_row[out], out_column[out] - begin] = np.nan
            if begin == 0 and scores.shape[1] > k:
                least = np.nan_to_num(-np.partition(-scores, k - 1, axis=1)[:, k - 1], nan=-np.inf)
            # Scores within a rounding of the k-th may tie with it.
            at = np.flatnonzero(scores >= (least - 2e-9)[:, None])
            r, c = np.divmod(at, scores.shape[1])
            ahead.append((r, c + begin, scores.ravel()[at]))
            size += len(at)
            if size < 2 * k * len(some) and begin + _TILE_CANDIDATES < len(candidates):
                continue
            row, column, score = (np.concatenate(part) for part in zip((row, column, score), *ahead))
            key = np.round(score, 9)
            order = np.lexsort((column, -key, row))
            row, column, score, key = row[order], column[order], score[order], key[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            last = rank == k - 1
            least[row[last]] = key[last]
            row, column, score = row[rank < k], column[rank < k], score[rank < k]
            ahead, size = [], 0
        found.append((row + first, column, score))
    return tuple(np.concatenate(part) for part in zip(*found))


def _no_rows() -> pd.DataFrame:
    # Arrow takes empty columns of objects for any type, but not empty numbers for text.
    return pd.DataFrame({c: np.empty(0, object) for c in ("qid", "cid", "score", "key")})


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _block_of(col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_blocks)).cast("int")


def _spark_type(df: DataFrame, col: str) -> T.DataType:
    return df.schema[col].dataType


def _merge(partial: DataFrame, k: int) -> DataFrame:
    ranked = top_n(partial, ["qid"], [F.col("key").desc(), F.col("cid").asc()], k)
    return ranked.select("qid", F.col("rank").cast("int"), "cid", "score")


def _group_blocks(rows: DataFrame, name: str, block_rows: int) -> DataFrame:
    """(_g, ``name``): how many blocks the rows of each group fill."""
    return rows.groupBy("_g").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).alias(name))


def dense_top_k(queries: DataFrame, candidates: DataFrame, k: int, *, metric: str = "cosine",
                exclude: DataFrame | None = None, skip_self: bool = False,
                block_rows: int | None = None, group: str | None = None) -> DataFrame:
    """Best ``k`` candidates per query by dot product or cosine.

    ``queries``: (qid, vector); ``candidates``: (cid, vector), vectors array<double> of one
    length. ``exclude``: optional (qid, cid) pairs that may not be returned (applied before
    the cut). ``skip_self`` drops candidates whose id equals the query id. A zero vector has
    cosine 0 with everything. With ``group``, a column of both sides, queries are only
    scored against candidates of the same group (a query may appear in several groups);
    block counts are then sized per group. Returns (qid, rank, cid, score).

    Each side is copied once per block of the other, and each query has ``k`` results per block of candidates. So without
    ``block_rows``, blocks are as large as a task can hold, unless that leaves too few groups for the tasks.
    """
    if metric not in ("cosine", "dot"):
        raise ValueError(f"unknown metric {metric}")
    qtype, ctype = _spark_type(queries, "qid"), _spark_type(candidates, "cid")
    if group is None:
        n, (m, width) = queries.count(), candidates.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        most = block_rows or min(LARGEST_BLOCK, max(DEFAULT_BLOCK_ROWS, BLOCK_NUMBERS // max(1, width or 1)))
        q_blocks, c_blocks = _blocks(n, most), _blocks(m, most)
        if block_rows is None:
            q_blocks = max(q_blocks, min(_blocks(n, 4 * _TILE_QUERIES), _blocks(LEAST_GROUPS, c_blocks)))
        counts = {"_qn": F.lit(q_blocks), "_cn": F.lit(c_blocks), "_g": F.lit(0)}
        queries, candidates = queries.withColumns(counts), candidates.withColumns(counts)
        exclude = exclude.withColumns(counts) if exclude is not None else None
    else:
        block_rows = block_rows or DEFAULT_BLOCK_ROWS
        queries, candidates = queries.withColumnRenamed(group, "_g"), candidates.withColumnRenamed(group, "_g")
        counts = materialize(_group_blocks(queries, "_qn", block_rows).join(_group_blocks(candidates, "_cn", block_rows), "_g"), "group-blocks")
        queries, candidates = queries.join(counts, "_g"), candidates.join(counts, "_g")
        exclude = exclude.withColumnRenamed(group, "_g").join(counts, "_g") if exclude is not None else None

    def own_block(col: str, count: str) -> Column:
        return F.pmod(F.xxhash64(F.col(col)), F.col(count)).cast("int")

    def every_block(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), (F.col(count) - 1).cast("int")))

    left = queries.select(
        "_g", own_block("qid", "_qn").alias("qb"), every_block("_cn").alias("cb"),
        F.lit(0).cast("byte").alias("kind"), "qid", F.col("vector").cast("array<double>").alias("vector"),
        F.lit(None).cast(ctype).alias("ex"),
    )
    if exclude is not None:
        ex = exclude.select(
            "_g", own_block("qid", "_qn").alias("qb"), own_block("cid", "_cn").alias("cb"),
            F.lit(1).cast("byte").alias("kind"), "qid", F.lit(None).cast("array<double>").alias("vector"),
            F.col("cid").alias("ex"),
        )
        left = left.unionByName(ex)
    right = candidates.select(
        "_g", every_block("_qn").alias("qb"), own_block("cid", "_cn").alias("cb"),
        "cid", F.col("vector").cast("array<double>").alias("vector"),
    )
    out_schema = T.StructType([
        T.StructField("qid", qtype), T.StructField("cid", ctype),
        T.StructField("score", T.DoubleType()), T.StructField("key", T.DoubleType()),
    ])
    cosine = metric == "cosine"

    def score_block(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        q = lpdf[lpdf["kind"] == 0]
        if len(q) == 0 or len(rpdf) == 0:
            return _no_rows()
        rpdf = rpdf.sort_values("cid", kind="stable").reset_index(drop=True)
        qids = q["qid"].to_numpy()
        cids = rpdf["cid"].to_numpy()
        qm = np.vstack(q["vector"].to_numpy()).astype(np.float64)
        cm = np.vstack(rpdf["vector"].to_numpy()).astype(np.float64)
        if cosine:
            qm = unit_rows(qm)
            cm = unit_rows(cm)
        cindex = pd.Index(cids)
        barred = [(np.arange(len(qids)), cindex.get_indexer(qids))] if skip_self else []
        exq = lpdf[lpdf["kind"] == 1]
        if len(exq):
            barred.append((pd.Index(qids).get_indexer(exq["qid"].to_numpy()), cindex.get_indexer(exq["ex"].to_numpy())))
        rows, cols = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*barred) if barred else ((), ())))
        ok = (rows >= 0) & (cols >= 0)
        r, c, score = best_pairs(qm, cm, k, (rows[ok], cols[ok]))
        return pd.DataFrame({"qid": qids[r], "cid": cids[c], "score": score, "key": np.round(score, 9)})

    partial = left.groupBy("_g", "qb", "cb").cogroup(right.groupBy("_g", "qb", "cb")).applyInPandas(score_block, out_schema)
    return _merge(partial, k)


def unit_rows(m: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay zero."""
    n = np.linalg.norm(m, axis=1)
    return np.divide(m, n[:, None], out=np.zeros_like(m), where=n[:, None] > 0)


@dataclass(frozen=True)
class Tiling:
    """How the entries of a sparse item-by-item product are dealt into groups of bounded size.

    Common items share ``common`` blocks. Items with more than ``most`` entries share ``hot`` blocks of
    their own; a product with one of these is dealt into ``tiles`` groups by owner.
    """

    common: int
    hot: int
    tiles: int
    most: int

    @classmethod
    def of(cls, sizes: DataFrame, block_rows: int, group_entries: int) -> Tiling:
        """For items with ``n`` entries each; a group gets about half of ``group_entries``, which leaves room for uneven hashing."""
        most = max(1, group_entries // 32)
        hot = F.col("n") > most
        row = sizes.agg(F.count_if(~hot).alias("common"), F.sum(F.when(~hot, F.col("n"))).alias("common_entries"),
                        F.count_if(hot).alias("hot"), F.sum(F.when(hot, F.col("n"))).alias("hot_entries")).first()
        common = max(min(LEAST_BLOCKS, _blocks(row.common, block_rows)), _blocks(4 * (row.common_entries or 0), group_entries))
        # The products of hot items leave their groups as rows, so fewer of them share a block.
        blocks = math.ceil(row.hot / max(1, block_rows // 8))
        return cls(common, blocks, _blocks(4 * (row.hot_entries or 0), group_entries * max(1, blocks)), most)

    def side(self, entries: DataFrame, query: bool) -> DataFrame:
        """Entries (item, owner, w, n) once for every group (qb, cb, tile) in which their item is on the left (``query``) or right.

        Two blocks meet once, in the group with ``qb <= cb``, which serves the items of both.
        """
        hot = F.col("n") > self.most
        own = F.when(hot, self.common + _block_of("item", max(1, self.hot))).otherwise(_block_of("item", self.common))
        dealt = entries.select("item", "owner", (F.col("w") + F.lit(0.0)).alias("w"), hot.alias("hot"), own.alias("own"),
                               F.explode(F.sequence(F.lit(0), F.lit(self.common + self.hot - 1))).alias("other"))
        tile = F.when(F.col("hot") | (F.col("other") >= self.common), _block_of("owner", self.tiles)).otherwise(0)
        qb, cb = ("own", "other") if query else ("other", "own")
        # Columns are named anew, so that both sides can meet in one cogroup.
        return dealt.where(F.col(qb) <= F.col(cb)).select(
            F.col(qb).alias("qb"), F.col(cb).alias("cb"), tile.alias("tile"), *(F.col(c).alias(c) for c in ("item", "owner", "w")))


def _undominated(weights: np.ndarray, k: int) -> np.ndarray:
    """Positions that fewer than ``k`` earlier ones match or exceed: whatever positive factor scales them, only these can be among the best ``k``."""
    best = weights[:k].tolist()
    kept = list(range(len(best)))
    heapq.heapify(best)
    for at, weight in enumerate(weights[k:].tolist(), start=k):
        if weight > best[0]:
            heapq.heapreplace(best, weight)
            kept.append(at)
    return np.array(kept, dtype=np.int64)


@dataclass(frozen=True)
class Entries:
    """Entries of one side of a group, by the positions of their items and owners."""

    ids: np.ndarray
    item: np.ndarray
    owner: np.ndarray
    w: np.ndarray


def summed_by_code(code: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in ascending order, and the sum of the values of each."""
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    return code[first], np.add.reduceat(value[order], first)


def sparse_best(left: Entries, right: Entries, k: int | None, wide: int = WIDE_OWNER) -> Iterator[pd.DataFrame]:
    """For each left item, the best ``k`` other items on the right by the sum of products over common owners.

    Pairs without common owners count as 0. Without ``k``, all pairs with common owners are returned.

    If an item's widest owner holds more than ``wide`` items, its products are not all worked out. An item on the right
    that shares no other owner scores one product, in which it can only be among the best ``k`` if fewer than that many items
    before it weigh as much with this owner. These few are looked at, and those that share other owners.
    """
    n = len(right.ids)
    order = np.lexsort((right.item, right.owner))
    owner, item, weight = right.owner[order], right.item[order], right.w[order]
    cells = owner * n + item
    start, stop = np.searchsorted(owner, left.owner, "left"), np.searchsorted(owner, left.owner, "right")
    query, factor = left.item, left.w
    top_owner, top_factor = np.full(len(left.ids), -1), np.zeros(len(left.ids))
    if k is not None:
        # Further lists of candidates, which add nothing to a score: the lowest ids, and what is needed of a wide owner.
        lists, at = [np.arange(min(k + 1, n))], len(item) + min(k + 1, n)
        by_width = np.lexsort((stop - start, query))
        last = by_width[np.append(query[by_width][1:] != query[by_width][:-1], True)]
        last = last[(stop - start)[last] > wide]
        top_owner[query[last]], top_factor[query[last]] = left.owner[last], factor[last]
        for one in np.unique(left.owner[last]):
            mine = last[left.owner[last] == one]
            begin, end = start[mine[0]], stop[mine[0]]
            lists.append(item[begin:end][_undominated(weight[begin:end], k + 1)])
            start[mine], stop[mine] = at, at + len(lists[-1])
            at += len(lists[-1])
        start = np.append(start, np.full(len(left.ids), len(item)))
        stop = np.append(stop, np.full(len(left.ids), len(item) + len(lists[0])))
        query, factor = np.append(query, np.arange(len(left.ids))), np.append(factor, np.zeros(len(left.ids)))
        item = np.concatenate([item, *lists])
        weight = np.append(weight, np.zeros(len(item) - len(weight)))
    order = np.argsort(query, kind="stable")
    query, factor, start, count = query[order], factor[order], start[order], (stop - start)[order]
    total = np.cumsum(count)
    same = pd.Index(right.ids).get_indexer(left.ids)
    code, value, begin = np.empty(0, np.int64), np.empty(0), 0
    while begin < len(query):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + _PAIR_CHUNK, "right")))
        part = np.repeat(np.arange(begin, end), count[begin:end])
        at = np.arange(len(part)) + (start - total + count)[part] + done
        code = np.append(code, query[part] * n + item[at])
        value = np.append(value, factor[part] * weight[at])
        if len(code):
            code, value = summed_by_code(code, value)
        # The last item may have more products in the next part.
        whole = len(code) if end == len(query) else int(np.searchsorted(code, query[end] * n))
        i, j = np.divmod(code[:whole], n)
        score, code, value, begin = value[:whole], code[whole:], value[whole:], end
        topped = np.flatnonzero(top_owner[i] >= 0)
        if len(topped):
            cell = top_owner[i[topped]] * n + j[topped]
            at = np.minimum(np.searchsorted(cells, cell), len(cells) - 1)
            score[topped] += np.where(cells[at] == cell, top_factor[i[topped]] * weight[at], 0.0)
        other = j != same[i]
        i, j, score = i[other], j[other], score[other]
        key = np.round(score, 9)
        if k is not None:
            best = np.lexsort((-key, i))
            i = i[best]
            rank = np.arange(len(i)) - np.searchsorted(i, i)
            i, best = i[rank < k], best[rank < k]
            j, score, key = j[best], score[best], key[best]
        yield pd.DataFrame({"qid": left.ids[i], "cid": right.ids[j], "score": score, "key": key})


def sparse_cosine_top_k(entries: DataFrame, k: int, *, block_rows: int = DEFAULT_BLOCK_ROWS, group_entries: int = GROUP_ENTRIES) -> DataFrame:
    """Best ``k`` other items per item by cosine of sparse columns.

    ``entries``: (item, owner, weight), one row per non-zero cell of an owner-by-item
    matrix, with weights above 0. Every item is a query and a candidate; items sharing no owner score 0 and still
    fill short lists in ascending item order. No task gets more than ``group_entries`` entries of a
    side, however many owners an item has. Returns (qid, rank, cid, score).
    """
    itype = _spark_type(entries, "item")
    norms = entries.groupBy("item").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"), F.count(F.lit(1)).alias("n"))
    unit = entries.join(norms, "item").select("item", "owner", (F.col("weight") / F.col("norm")).alias("w"), "n")
    tiling = Tiling.of(norms, block_rows, group_entries)
    left, right = tiling.side(unit, True), tiling.side(unit, False)
    out_schema = T.StructType([
        T.StructField("qid", itype), T.StructField("cid", itype),
        T.StructField("score", T.DoubleType()), T.StructField("key", T.DoubleType()),
    ])

    def score_block(group: tuple, lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if len(lpdf) == 0 or len(rpdf) == 0:
            return _no_rows()
        owners, _ = pd.factorize(pd.concat([lpdf["owner"], rpdf["owner"]], ignore_index=True))
        sides = []
        for side, owner in ((lpdf, owners[:len(lpdf)]), (rpdf, owners[len(lpdf):])):
            ids, item = np.unique(side["item"].to_numpy(), return_inverse=True)
            sides.append(Entries(ids, item, owner, side["w"].to_numpy()))
        most = None if tiling.tiles > 1 and max(group[:2]) >= tiling.common else k
        found = list(sparse_best(*sides, most))
        if group[0] != group[1]:
            found += sparse_best(*reversed(sides), most)
        found = pd.concat(found, ignore_index=True)
        return found if len(found) else _no_rows()

    keys = ["qb", "cb", "tile"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(score_block, out_schema)
    if tiling.tiles > 1:
        # Pairs without common owners leave no products; the first k + 1 items fill any list that is short of others.
        first = [r["item"] for r in norms.select("item").orderBy("item").limit(k + 1).collect()]
        fill = norms.select(F.col("item").alias("qid"), F.explode(F.lit(first)).alias("cid")).where("qid != cid")
        partial = partial.select("qid", "cid", "score").unionByName(fill.withColumn("score", F.lit(0.0)))
        partial = partial.groupBy("qid", "cid").agg(F.sum("score").alias("score")).withColumn("key", F.round("score", 9))
    return _merge(partial, k)
