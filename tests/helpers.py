"""Comparison of a Spark result with an expected pandas frame, as multisets of rows."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        nn = df[c].dropna()
        if len(nn) and isinstance(nn.iloc[0], (list, np.ndarray)):
            df[c] = df[c].map(lambda v: None if v is None else tuple(float(x) for x in v))
        elif len(nn) and isinstance(nn.iloc[0], datetime.date):
            df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Equal column names, row counts and rows (floats within ``tol``), in any order."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    a, b = _normalise(got), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    arrays = [c for c in a.columns if a[c].map(lambda v: isinstance(v, tuple)).any()]
    keys = [c for c in a.columns if c not in floats and c not in arrays]
    order = keys + floats
    a = a.sort_values(order, kind="stable", na_position="first").reset_index(drop=True)
    b = b.sort_values(order, kind="stable", na_position="first").reset_index(drop=True)
    for c in keys:
        x, y = a[c].astype(object), b[c].astype(object)
        same = (x == y) | (x.isna() & y.isna())
        assert same.all(), f"{c}: {a[~same].head(3).to_dict('records')} vs {b[~same].head(3).to_dict('records')}"
    for c in floats:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        ok = np.isclose(x, y, rtol=tol, atol=tol) | (np.isnan(x) & np.isnan(y))
        assert ok.all(), f"{c}: {a[~ok].head(3).to_dict('records')} vs {b[~ok].head(3).to_dict('records')}"
    for c in arrays:
        for u, v in zip(a[c], b[c]):
            assert np.allclose(np.array(u, float), np.array(v, float), rtol=tol, atol=tol), f"{c}: {u} vs {v}"
