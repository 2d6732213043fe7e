"""Carry a table's own columns through an operator without name clashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """The column called exactly ``name``, dots included."""
    return F.col(f"`{name}`")


def others(df: DataFrame, without: Iterable[str]) -> list[str]:
    """Columns of ``df`` whose names are not in ``without`` (upper and lower case count as equal)."""
    drop = {c.lower() for c in without}
    return [c for c in df.columns if c.lower() not in drop]


def row_of(df: DataFrame, without: Iterable[str]) -> Column:
    """One struct of all columns except those named."""
    return F.struct(*(col(c) for c in others(df, without)))
