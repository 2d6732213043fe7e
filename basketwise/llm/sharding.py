"""Divide documents into shards of nearly equal size without parting equal texts.

Karmarkar-Karp differencing starts from one partial partition for each item and keeps combining the two with
the largest spread between shards, the fullest shard of one with the emptiest of the other. Only a
bounded number of items takes part, whatever the size of the corpus: each group of
equal texts that is large beside a shard is one item, and the small groups are bundled by their hash.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.ranking import number_rows
from basketwise.llm.columns import col, others
from basketwise.session import materialize

BUNDLES = 256
RESULTS = ["size", "text_crc32", "shard", "slot"]


def differencing(sizes: list[int], shards: int) -> np.ndarray:
    """The shard of each item, by repeated combination of the partial partitions with the largest spread."""
    sums = [np.append(np.zeros(shards - 1, np.int64), size) for size in sizes]
    combined = []
    heap = [(-size, i) for i, size in enumerate(sizes)] if shards > 1 else [(0, i) for i in range(len(sizes))]
    heapify(heap)
    while len(heap) > 1:
        a, b = heappop(heap)[1], heappop(heap)[1]
        total = sums[a] + sums[b][::-1]
        order = np.argsort(total, kind="stable")
        combined.append((a, b, order))
        heappush(heap, (int(total[order[0]] - total[order[-1]]), len(sums)))
        sums.append(total[order])
        sums[a] = sums[b] = None
    # From the last combination back, the shard in which each place of a partial partition ends up.
    places = {len(sums) - 1: np.arange(shards)}
    for node, (a, b, order) in zip(range(len(sums) - 1, len(sizes) - 1, -1), reversed(combined)):
        place = np.empty(shards, np.int64)
        place[order] = places.pop(node)
        places[a], places[b] = place, place[::-1]
    return np.array([places[i][-1] for i in range(len(sizes))], np.int64)


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  keep_text: bool = False) -> DataFrame:
    """Deal documents into ``shards`` so that the shards' sizes are as equal as the largest group allows.

    A document's size is the bytes of its text (null: none) plus ``overhead``; documents with equal texts share a shard.
    Returns the columns of ``docs``, the text only if ``keep_text``, with ``size``, ``text_crc32``, ``shard`` and
    ``slot``, which numbers the documents of a shard from 0 in the order of their ids' hashes. Input columns
    with these names are replaced. Small tables may leave shards empty; an empty table gives no rows.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    kept = [c for c in others(docs, RESULTS) if keep_text or c != text_col]
    rows = docs.select(F.struct(*(col(c) for c in kept)).alias("row"), col(id_col).alias("id"), F.xxhash64(text).alias("group"),
                       (F.octet_length(text) + overhead).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = materialize(rows, "sizes")
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    # Fewer than shards * BUNDLES groups can be larger than this, so what comes to the driver is bounded.
    large = groups.where(F.col("size") * (shards * BUNDLES) > total)
    bundle = F.pmod("group", F.lit(shards * BUNDLES))
    small = groups.where(F.col("size") * (shards * BUNDLES) <= total).groupBy(bundle.alias("group")).agg(F.sum("size").alias("size"))
    items = large.withColumn("single", F.lit(True)).unionByName(small.withColumn("single", F.lit(False))).collect()
    items.sort(key=lambda r: (-r["size"], r["single"], r["group"]))
    dealt = differencing([r["size"] for r in items], shards)

    def table(single: bool, key: str, shard: str) -> DataFrame:
        found = [(r["group"], int(s)) for r, s in zip(items, dealt) if r["single"] == single]
        return F.broadcast(docs.sparkSession.createDataFrame(found, f"{key} bigint, {shard} int"))

    placed = (rows.withColumn("bundle", bundle).join(table(True, "group", "own_shard"), "group", "left").join(table(False, "bundle", "shared_shard"), "bundle", "left")
              .select("row", "id", "size", "text_crc32", F.coalesce("own_shard", "shared_shard").alias("shard")))
    numbered = number_rows(placed.withColumn("mixed", F.xxhash64("id")), [F.col(c).asc() for c in ("shard", "mixed", "id", "text_crc32", "size")])
    counts = {r["shard"]: r["n"] for r in numbered.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    first = np.concatenate([[0], np.cumsum([counts.get(s, 0) for s in range(shards)])]).tolist()
    return numbered.select("row.*", "size", "text_crc32", "shard", (F.col("position") - F.get(F.lit(first), F.col("shard"))).cast("bigint").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> DataFrame:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard in slot order, and return them as read back."""
    assign_shards(docs, shards, keep_text=True).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)
