"""Exact quantiles by linear interpolation, computed without gathering a column.

Spark's ``percentile`` keeps every distinct value of a column in one buffer. Here each
needed order statistic is bracketed with ``percentile_approx``; one pass counts the rows
below and inside each bracket, and the statistic is picked by position inside the
bracket, which holds about ``4 n / accuracy`` rows. A bracket that is still large is
narrowed again. Repeated values are counted first, so a value that fills a
large share of the column is one row.
All statistics of all columns share these passes, so a table is read equally often
however many of its columns are summarised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000
MAX_BRACKET = 200_000

Range = tuple[float | None, float | None, int, int]  # lowest and highest value, rows below it, rows up to its end


def _inside(column: str, span: Range) -> Column:
    return F.col(column).isNotNull() if span[0] is None else F.col(column).between(F.lit(span[0]), F.lit(span[1]))


def _brackets(values: DataFrame, pending: dict[tuple[str, int], Range]) -> dict[tuple[str, int], Range]:
    """A narrower range for each (column, position), or the same one if the sketch missed it."""
    together: dict[tuple[str, Range], list[int]] = {}
    for (column, k), span in pending.items():
        together.setdefault((column, span), []).append(k)
    sketches = []
    for i, ((column, span), ks) in enumerate(together.items()):
        _, _, below, upto = span
        n = upto - below
        margin = 2 * math.ceil(n / ACCURACY) + 1
        probs = [p for k in ks for p in (max(0.0, (k - below - margin) / n), min(1.0, (k - below + margin) / n))]
        sketches.append(F.percentile_approx(F.when(_inside(column, span), F.col(column)), probs, ACCURACY).alias(f"q{i}"))
    found = values.agg(*sketches).first()
    edges = {(column, k): (found[i][2 * j], found[i][2 * j + 1])
             for i, ((column, _), ks) in enumerate(together.items()) for j, k in enumerate(ks)}
    counts = values.agg(*[F.count_if(test).alias(f"c{i}{side}") for i, ((column, _), (lo, hi)) in enumerate(edges.items())
                          for side, test in (("b", F.col(column) < F.lit(lo)), ("u", F.col(column) <= F.lit(hi)))]).first()
    out = {}
    for i, (sought, (lo, hi)) in enumerate(edges.items()):
        below, upto = counts[f"c{i}b"], counts[f"c{i}u"]
        out[sought] = (lo, hi, below, upto) if below <= sought[1] < upto else pending[sought]
    return out


def _pick(values: DataFrame, ready: dict[tuple[str, int], Range]) -> dict[tuple[str, int], float]:
    """The value at each (column, position), by its place among the values of its range."""
    sought = list(ready)
    tags = [F.when(_inside(c, ready[c, k]), F.struct(F.lit(i).alias("bracket"), F.col(c).alias("v"))) for i, (c, k) in enumerate(sought)]
    tagged = values.select(F.explode(F.array_compact(F.array(*tags))).alias("x")).select("x.*")
    # Repeated values are counted before they meet, so a task sorts distinct values only.
    upto = F.sum("n").over(Window.partitionBy("bracket").orderBy("v"))
    ranked = tagged.groupBy("bracket", "v").agg(F.count("*").alias("n")).withColumn("upto", upto)
    want = F.create_map(*[x for i, s in enumerate(sought) for x in (F.lit(i), F.lit(s[1] - ready[s][2] + 1))])[F.col("bracket")]
    return {sought[r["bracket"]]: r["v"] for r in ranked.where((F.col("upto") >= want) & (F.col("upto") - F.col("n") < want)).collect()}


def _order_statistics(values: DataFrame, pending: dict[tuple[str, int], Range]) -> dict[tuple[str, int], float]:
    """The k-th smallest value (0-based) of a column for each (column, k)."""
    result: dict[tuple[str, int], float] = {}
    ready: dict[tuple[str, int], Range] = {}
    while pending:
        narrow = _brackets(values, pending)
        following = {}
        for sought, span in narrow.items():
            lo, hi, below, upto = span
            if lo is not None and lo == hi:
                result[sought] = lo  # one repeated value
            elif upto - below <= MAX_BRACKET or span == pending[sought]:
                ready[sought] = span
            else:
                following[sought] = span
        pending = following
    return result | (_pick(values, ready) if ready else {})


def exact_quantiles_of(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, tuple[int, list[float | None]]]:
    """Non-null count and the ``probs`` quantiles of each column, interpolating linearly
    between order statistics (on 1, 2, 4, 10 the quartiles are 1.75 and 5.5)."""
    names = {c: f"v{i}" for i, c in enumerate(columns)}
    doubles = {c: F.col(f"`{c}`").cast("double") for c in columns}
    values = df.select(*[F.when(~F.isnan(v), v).alias(names[c]) for c, v in doubles.items()])
    sizes = values.agg(*[F.count(v).alias(v) for v in names.values()]).first()
    places = {(c, p): p * (sizes[v] - 1) for c, v in names.items() if sizes[v] for p in probs}
    pending = {(names[c], k): (None, None, 0, sizes[names[c]]) for (c, _), at in places.items() for k in (math.floor(at), math.ceil(at))}
    stats = _order_statistics(values, pending)
    out = {}
    for c, v in names.items():
        quantiles: list[float | None] = []
        for p in probs:
            if not sizes[v]:
                quantiles.append(None)
                continue
            at = places[c, p]
            low, high = stats[v, math.floor(at)], stats[v, math.ceil(at)]
            quantiles.append(low + (at - math.floor(at)) * (high - low))
        out[c] = (sizes[v], quantiles)
    return out


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """``exact_quantiles_of`` a single column."""
    return exact_quantiles_of(df, [column], probs)[column]
