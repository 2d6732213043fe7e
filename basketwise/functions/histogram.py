"""Equal-width histograms with every bin present.

Bin ``b`` (1..bins) covers ``[lo + (b-1) w, lo + b w)`` with ``w = (hi - lo) / bins``;
the last bin also holds the maximum, and a value on an inner edge belongs to the upper
bin. The bin is computed from ``floor`` and then corrected against the edges themselves,
so floating-point division never moves a value across an edge. A constant column gives a
single bin with ``lo = hi``. Optional group columns share the edges; each present group
gets all its bins, generated with ``sequence`` rather than a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 30


def bin_of(v: Column, lo: float, width: float, bins: int) -> Column:
    lo_c, w_c = F.lit(lo), F.lit(width)
    b0 = F.least(F.greatest(F.floor((v - lo_c) / w_c).cast("int") + 1, F.lit(1)), F.lit(bins))
    up = F.when((b0 < bins) & (v >= lo_c + b0.cast("double") * w_c), b0 + 1).otherwise(b0)
    return F.when((up > 1) & (v < lo_c + (up - 1).cast("double") * w_c), up - 1).otherwise(up)


def histogram(df: DataFrame, column: str, bins: int = DEFAULT_BINS, groups: list[str] | None = None,
              bounds: tuple[float, float] | None = None, weight: str | None = None) -> DataFrame:
    """(groups..., bin, lo, hi, n) over the non-null values of ``column``.

    ``bounds`` fixes (lo, hi) instead of taking the values' own minimum and maximum.
    A row counts as often as its column ``weight`` says, once without it.
    """
    groups = groups or []
    if bins < 1:
        raise ValueError("bins must be positive")
    spark = df.sparkSession
    times = F.lit(1) if weight is None else F.col(weight)
    values = df.select(*groups, F.col(column).cast("double").alias("v"), times.alias("times")).where(F.col("v").isNotNull())
    if bounds is None:
        stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        bounds = None if stats["lo"] is None else (float(stats["lo"]), float(stats["hi"]))
    if bounds is None:
        schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in groups] +
                           ["bin int", "lo double", "hi double", "n bigint"])
        return spark.createDataFrame([], schema)
    lo, hi = bounds
    n_bins = 1 if lo == hi else bins
    width = 0.0 if lo == hi else (hi - lo) / bins
    bin_col = F.lit(1) if lo == hi else bin_of(F.col("v"), lo, width, bins)
    counts = values.select(*groups, "times", bin_col.alias("bin")).groupBy(*groups, "bin").agg(F.sum("times").alias("n"))
    keys = values.select(*groups).distinct() if groups else spark.range(1).select()
    frame = keys.select(*groups, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    b = F.col("bin").cast("double")
    lo_edge = F.lit(lo) if lo == hi else F.lit(lo) + (b - 1) * F.lit(width)
    hi_edge = F.lit(hi) if lo == hi else F.lit(lo) + b * F.lit(width)
    return frame.join(counts, [*groups, "bin"], "left").select(
        *groups, F.col("bin").cast("int").alias("bin"), lo_edge.alias("lo"), hi_edge.alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
