"""Column selection by name pattern and text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column-name patterns of the article catalog; both are searches, not full matches.
TEXT_COLUMNS = r"name$|detail_desc"
CODE_COLUMNS = r"code$|no$|id$"


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns whose name matches ``pattern`` (``re.search``), in table order."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.search(c)]


def select_by_pattern(df: DataFrame, pattern: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in matching_columns(df, pattern)])


def join_text(columns: list[str], sep: str = " ") -> Column:
    """Join text columns with ``sep``; a null becomes the empty string and keeps its separators."""
    return F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in columns])


def month_start(col: str | Column) -> Column:
    """The first day of the calendar month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def days_since(day: str | Column, as_of: str) -> Column:
    """Whole days from ``day`` to ``as_of``; a day after ``as_of`` raises."""
    c = F.col(day) if isinstance(day, str) else day
    diff = F.datediff(F.lit(as_of).cast("date"), c)
    return F.when(diff < 0, F.raise_error(F.lit(f"purchase after as_of {as_of}"))).otherwise(diff)


def not_after(day: str | Column, as_of: str) -> Column:
    """A filter that keeps every row and fails the job on a day after ``as_of``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.when(c > F.lit(as_of).cast("date"), F.raise_error(F.lit(f"purchase after as_of {as_of}"))).otherwise(F.lit(True))
