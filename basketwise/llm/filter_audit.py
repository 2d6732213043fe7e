"""How the filters of a corpus interact: what each one removes, in whatever order they run.

Every filter is a table of the ids that fail it. Left-semi and left-anti joins with these tables
split the documents by the tables that hold them. A run of filters keeps the documents that none of
its tables holds, so the figures of every order are sums over the same splits, and
the documents are joined once per filter instead of once per order and step.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import col
from basketwise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failing_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """One table (id) for each of five filters, holding the documents that fail it.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 2% of the characters are
    capitals A-Z. D: has any of ``#$%&*|``. E: the text is that of a document with a smaller id. A null text
    counts as empty. An id fails where any row with it does; rows without id fail nothing.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    words = docs.select(col(id_col).alias("id"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    n = F.size("words")
    capitals = F.length("text") - F.length(F.translate("text", CAPITALS, ""))
    measured = materialize(words.where(F.col("id").isNotNull()).select(
        "id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), (n < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * n).alias("B"),
        (100 * capitals > 2 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")), "measured")
    failing = {name: measured.where(F.col(name)).select("id") for name in "ABCD"}
    first = measured.groupBy("digest").agg(F.min("id").alias("id"))
    failing["E"] = measured.select("id", "digest").join(first, ["id", "digest"], "left_anti").select("id")
    return {name: materialize(ids, f"failing-{name}") for name, ids in failing.items()}


def split_by_tables(ids: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Add ``held``, in which bit i is set if table i holds the ``id`` of the row."""
    ids = ids.withColumn("held", F.lit(0))
    for i, table in enumerate(tables):
        inside = ids.join(table, "id", "left_semi").withColumn("held", F.col("held") + F.lit(1 << i))
        # Written each time: both joins read the table, so a chain of them would double with every filter.
        ids = materialize(inside.unionByName(ids.join(table, "id", "left_anti")), "split")
    return ids


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame], marked: dict[str, DataFrame], part: Column, id_col: str = "doc_id") -> DataFrame:
    """The effect of each filter at each place of every order, per part of the corpus.

    ``failing`` and ``marked`` hold tables of ids (column id): what fails each filter, and documents whose loss is to
    be counted. Returns one row for each part, order and step with the documents that the step keeps (``kept``),
    those it removes (``removed``), those that fail it but were removed before (``redundant``), those that fail no other
    filter (``unique_fails``), for each marked table those removed here (``NAME_lost``), and ``shapley``: what the
    filter removes, summed over all orders. Rows without id fail nothing. Rows that repeat an id count each, but
    share what is known of the id. An empty table has no parts and gives no rows.
    """
    names = list(failing)
    split = split_by_tables(docs.select(col(id_col).alias("id"), part.alias("part")), [*failing.values(), *marked.values()])
    cells = split.groupBy("part", "held").agg(F.count(F.lit(1)).alias("n")).groupBy("part").agg(F.collect_list(F.struct("held", "n")).alias("cells"))

    steps = [("".join(order), step, 1 << names.index(name), sum(1 << names.index(x) for x in order[:step - 1]))
             for order in permutations(names) for step, name in enumerate(order, 1)]
    plan = F.from_json(F.lit(json.dumps([dict(zip(["filter_order", "step", "own", "before"], s)) for s in steps])),
                       "array<struct<filter_order string, step int, own int, before int>>")
    every = (1 << len(names)) - 1
    own, before = F.col("own"), F.col("before")

    def total(chosen, share=lambda held: F.lit(1)) -> Column:
        return F.aggregate("cells", F.lit(0).cast("bigint"), lambda n, c: n + F.when(chosen(c["held"]), c["n"] * share(c["held"])).otherwise(0))

    def fails(held: Column, filters: Column) -> Column:
        return held.bitwiseAND(filters) != 0

    def removed(held: Column) -> Column:
        return fails(held, own) & ~fails(held, before)

    lost = [total(lambda held, bit=1 << i: removed(held) & fails(held, F.lit(bit))).alias(f"{name}_lost") for i, name in enumerate(marked, len(names))]
    # Of all orders, a filter comes first among the k filters that a document fails in one k-th.
    orders = lambda held: (F.lit(math.factorial(len(names))) / F.bit_count(held.bitwiseAND(F.lit(every)))).cast("bigint")
    return cells.select("part", "cells", F.inline(plan)).select(
        "part", "filter_order", "step", total(lambda held: ~fails(held, own.bitwiseOR(before))).alias("kept"), total(removed).alias("removed"),
        total(lambda held: fails(held, own) & fails(held, before)).alias("redundant"),
        total(lambda held: held.bitwiseAND(F.lit(every)) == own).alias("unique_fails"), *lost,
        total(lambda held: fails(held, own), orders).alias("shapley"))
