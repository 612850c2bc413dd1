"""Whitening against exact arithmetic on small vectors made up for these tests."""

import numpy as np
import pytest

from keyfold.llm.whitening import fit_whitening, whitened

SCHEMA = "vec_id long, embedding array<float>, deviation string, vector int"


def vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 4)) @ np.diag([3, 1, 0.5, 0.2])
    return [[float(np.float32(c)) for c in v] for v in base]


def test_equals_exact_covariance(spark):
    good = vectors()
    odd = [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4, [1.0, 2.0]]
    rows = [(i, v, "extra", i) for i, v in enumerate(good + good[:7] + odd)] + [(None, good[0], None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    fit = fit_whitening(frame, components=3)
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in good]
    once = np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(once), once.sum(axis=0)
    away = n * once - sums
    covariance = (away.T @ away).astype(float) / n**3
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert fit.n == n and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, values[:3] / values.sum(), rtol=1e-9)
    found = whitened(frame, fit).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in found) == [*[(False, i) for i in range(67)], (True, 0)]
    by_id = {r.vec_id: r for r in found if r.vec_id is not None}
    for i, v in enumerate(x):
        assert by_id[i].deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums))
    places = [x.index(list(v)) for v in once]
    result = np.array([by_id[i].whitened for i in places])
    assert np.allclose(result.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(result.T @ result / n, np.eye(3), atol=1e-9)


def test_wide_ranges_stay_exact(spark):
    rows = [(i, [c, -c / 3], "", 0) for i, c in enumerate([1e9, -2e9, 3.5, 0.0, 7e8])]
    fit = fit_whitening(spark.createDataFrame(rows, SCHEMA))
    assert fit.n == 5 and fit.identity_error < 1e-3


@pytest.mark.parametrize("same", [[], [(1, [0.5, 0.5], "", 0), (2, [0.5, 0.5], "", 0)]])
def test_without_variance(spark, same):
    frame = spark.createDataFrame(same, SCHEMA)
    fit = fit_whitening(frame)
    assert (fit is None) == (not same)
    if fit:
        assert [(r.deviation, r.whitened) for r in whitened(frame, fit).collect()] == [(0, [None, None])] * 2
