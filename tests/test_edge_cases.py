"""Empty text in CSV exports, repeated values in quantiles and matrices of low rank."""

from __future__ import annotations

import numpy as np

from basketwise.functions.quantiles import exact_quantiles
from basketwise.operators.factorize import complete_factors


def test_quantiles_of_repeated_values(spark):
    values = [1.0] * 30_000 + [2.0] * 50_001 + np.linspace(3, 4, 997).tolist()
    n, found = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), "x", [0.25, 0.5, 0.75, 0.995])
    assert n == len(values)
    assert np.allclose(found, np.quantile(values, [0.25, 0.5, 0.75, 0.995]))


def test_missing_components_are_orthonormal():
    v = np.array([[1.0], [1.0], [0.0]]) / np.sqrt(2)
    s, full = complete_factors(np.array([2.0]), v, 3)
    assert s.tolist() == [2.0, 0.0, 0.0]
    assert np.allclose(full.T @ full, np.eye(3))
