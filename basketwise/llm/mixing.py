"""Mix the sources of a corpus to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.llm.columns import col, others
from basketwise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32
RESULTS = ["size", "source_size", "target", "copies", "taken"]


def source_targets(sources: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that each source should give.

    Sources in code point order, null last, take ``weights`` in turn and share the size of
    all. A target stops at ``most`` times its source's size, and the excess is shared by
    weight among the others until no target is above.
    """
    parts = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    sources = materialize(sources.withColumn("weight", F.get(parts, place % len(weights))).withColumn("cap", cap), "sources")
    level, capped = F.lit(0.0), -1
    while True:
        # The level is the number of words for each unit of weight.
        full = F.col("cap") <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(full, F.col("cap"))).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("free"), F.sum(full.cast("int")).alias("capped")).first()
        if row.capped == capped or not row.free:
            break
        capped, level = row.capped, F.lit((row.total - (row.fixed or 0.0)) / row.free)
    return sources.withColumn("target", F.least("cap", F.col("weight") * level)).drop("weight", "cap")


def chance(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most: float = 3.0) -> DataFrame:
    """How often the mix takes each document.

    A source with a repetition rate r (target over size) gives each of its documents
    floor(r) times, and once more with a probability of the remaining fraction, drawn from a
    hash of the id. Of ``SEEDS`` hash seeds, each source uses the one that brings it nearest
    its target, which matters where a few long documents hold much of a source.

    Returns the columns of ``docs`` and ``size`` (words; null text has none), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words taken, repeats counted). Input columns with
    these names are replaced. Documents without words come with the rate of their source.
    Rows that repeat an id are taken alike.
    """
    docs = docs.select(*(col(c) for c in others(docs, RESULTS)))
    size = F.coalesce(F.regexp_count(col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = materialize(docs.select(col(id_col).alias("id"), col(source_col).alias("source"), size.alias("size")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = materialize(targets.withColumn("rate", rate), "targets").withColumnRenamed("source", "of")

    copies = lambda key, seed: (F.floor("rate") + (chance(key, seed) < F.col("rate") - F.floor("rate")).cast("int")).cast("bigint")
    sums = [F.sum(F.col("size") * copies(F.col("id"), F.lit(s))).alias(f"s{s}") for s in range(SEEDS)]
    drawn = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "source_size", "target", "rate").agg(*sums)
    misses = [F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    chosen = materialize(drawn.select("of", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed")), "seeds")

    plan = chosen.select(F.struct("*").alias("_plan"))
    fraction = F.col("_plan.rate") - F.floor("_plan.rate")
    taken = F.floor("_plan.rate") + (chance(col(id_col), F.col("_plan.seed")) < fraction).cast("int")
    return docs.withColumn("size", size).join(plan, col(source_col).eqNullSafe(F.col("_plan.of")), "left").select(
        *(col(c) for c in docs.columns), "size", F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"), taken.cast("bigint").alias("copies"), (taken * F.col("size")).cast("bigint").alias("taken"))
