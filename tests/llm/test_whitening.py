"""Whitening, against numpy on small made-up vectors."""

import math

import numpy as np
import pytest

from marginscope.llm import whitening


def _check(rows, table, most):
    """Compare results with a covariance worked out at once, in numpy."""
    exact = {k: np.floor(np.array(v, dtype=float) * 64).astype(int) for k, v in rows}
    x = np.unique(np.array(list(exact.values())), axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    got: dict = {}
    for r in table.collect():
        got.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(exact[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    assert got.keys() == exact.keys()
    for component in range(1, most + 1):
        want = np.array([(exact[k] - sums / n) @ vectors[:, component - 1] / math.sqrt(values[component - 1]) for k in exact])
        have = np.array([got[k][component].whitened for k in exact])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-6
    assert all(len(of_row) == most for of_row in got.values())


def test_equals_numpy_on_odd_tables(spark):
    rng = np.random.default_rng(4)
    good = [(k, (rng.normal(size=6) * [5, 3, 2, 1, 0.5, 0.2] + 40).tolist()) for k in range(200)]
    good += [(1000 + k, good[7][1]) for k in range(300)]  # one vector in most rows
    bad = [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-3, [math.nan] * 6), (-4, [math.inf] * 6), (-5, []), (-6, [1.0, 2.0])]
    names = "vec_id long, embedding array<double>, n int, whitened string"
    table = spark.createDataFrame([(k, v, 1, "x") for k, v in good + bad], names).repartition(4)
    _check(good, whitening.whiten(table, components=4), 4)
    _check(good, whitening.whiten(table), 6)
    assert whitening.whiten(table.limit(0)).collect() == []
    assert whitening.whiten(table.filter("vec_id >= 1000")).collect() == []
    assert whitening.whiten(table.filter("vec_id < 0 and vec_id > -5")).collect() == []


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.integers(-(2**40), 2**40, 3)).astype(float).tolist()) for k in range(50)]
    _check(rows, whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), 3)


def test_directions_without_variance_are_left_out(spark):
    rows = [(k, [float(k), 2.0 * k, 1.0]) for k in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.component for r in found} == {1} and len(found) == 9
    assert all(r.explained == pytest.approx(1) for r in found)
