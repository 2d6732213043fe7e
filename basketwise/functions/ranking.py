"""Top-n per key and distributed global numbering.

``top_n`` is a ``row_number`` filter, which Spark plans as a ``WindowGroupLimit``: each
map task keeps only its best ``n`` rows per key before the shuffle, so a customer holding
a large share of all rows sends at most ``n`` rows per task.

``number_rows`` and ``dense_index`` number rows in a global order without a single-task
window: the rows are range-partitioned and sorted, materialised once (range boundaries are
sampled, so they must not be recomputed), counted per partition, and each row gets its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int | Column, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per ``keys`` by ``order``; ``n`` may be a column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    limit = n if isinstance(n, Column) else F.lit(int(n))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= limit)


def number_rows(df: DataFrame, order: list[Column], name: str = "position", start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) position of each row in ``order``.

    ``order`` must be a total order for the numbering to be deterministic.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, partitions), *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_rid", 33)).withColumn("_pos", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, start
    for pid, n in sizes:
        offsets[pid] = total
        total += n
    if offsets:
        lookup = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
        offset = lookup[F.col("_pid")]
    else:
        offset = F.lit(start)
    return tagged.withColumn(name, (offset + F.col("_pos")).cast("bigint")).drop("_rid", "_pid", "_pos")


def dense_index(df: DataFrame, id_col: str, idx_col: str = "idx", start: int = 0) -> DataFrame:
    """Number the distinct non-null ids of ``id_col`` from ``start`` in ascending order."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return number_rows(ids, [F.col(id_col).asc()], idx_col, start=start)
