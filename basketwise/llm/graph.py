"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Alternates two steps until nothing changes: every id passes its larger neighbours, then
    its smaller ones, on to the smallest id it knows. Each step keeps the components and at
    most the number of links, so hubs with very many links never multiply.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    links = materialize(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        # Large star: v > u hands its link to the smallest neighbour of u.
        least = both.groupBy(F.col("v").alias("w")).agg(F.least(F.min("u"), F.col("w")).alias("m"))
        large = links.join(least, F.col("u") == F.col("w")).select("v", F.col("m").alias("u")).distinct()
        # Small star: the smaller neighbours of v join the smallest of them.
        small = large.groupBy(F.col("v").alias("w")).agg(F.min("u").alias("m"))
        moved = large.join(small, F.col("v") == F.col("w")).select(F.col("u").alias("v"), F.col("m").alias("u"))
        links = materialize(moved.where("v <> u").union(small.select("w", "m")).distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
    return links.select(F.col("v").alias("id"), F.col("u").alias("component")).union(roots)
