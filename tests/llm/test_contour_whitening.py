"""Whitening against numpy's own decomposition and exact integer sums, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kestrel.llm.contour_whitening import eigenvalues_above, leading_eigenpairs, whiten


def covariance(eigenvalues, seed=2):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))[0]
    return turn @ np.diag(eigenvalues) @ turn.T


@pytest.mark.parametrize("eigenvalues", [np.arange(1, 41.0), [5.0] * 3 + [2.0] * 20, [1e6, 1e5, 10, 9.999, 1e-3, 0, 0, 0], [3.0], [1.0, 0.0],
                                         np.linspace(1, 1.01, 64), np.geomspace(1e-9, 1e9, 30)])
def test_leading_eigenpairs(eigenvalues):
    matrix = covariance(eigenvalues)
    values, vectors = leading_eigenpairs(matrix, 8)
    want = sorted(eigenvalues, reverse=True)[:8]
    want = [v for v in want if v > 1e-12 * want[0]]
    assert np.allclose(values, want, rtol=1e-9, atol=1e-13 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * want[0]


def test_eigenvalue_counts():
    matrix = covariance([9.0, 4.0, 4.0, 1.0, 0.5])
    assert [eigenvalues_above(matrix, b) for b in (10, 5, 3, 0.7, 0.1, -1)] == [0, 1, 3, 4, 5, 5]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitening_with_odd_rows(spark):
    """Null, empty, short, null-holding and infinite vectors, a repeated row and clashing columns."""
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 12)) * np.linspace(0.1, 2, 12) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "x")]
    odd = [None, [], [1.0, 2.0], [None] * 12, [math.inf] * 12, [math.nan] + [1.0] * 11]
    df = spark.createDataFrame(rows + [(1000 + i, v, "y") for i, v in enumerate(odd)], "vec_id bigint, embedding array<float>, n string").repartition(5)
    got = whiten(df).toPandas().sort_values(["vec_id", "component"], kind="stable")
    assert len(got) == 301 * 8 and set(got.vec_id) == set(range(300)) and set(got.n) == {301}
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in r[1]] for r in sorted(rows, key=lambda r: r[0])])
    total = x.sum(axis=0)
    assert got.deviation[got.component == 1].tolist() == [int(sum((301 * int(a) - int(b)) ** 2 for a, b in zip(r, total))) for r in x]
    centred = x - total / 301
    values, axes = np.linalg.eigh(centred.T @ centred / 301)
    for k in range(1, 9):
        mine, want = got.whitened[got.component == k].to_numpy(), centred @ axes[:, -k] / math.sqrt(values[-k])
        assert np.allclose(mine * np.sign(mine[0]), want * np.sign(want[0]), atol=1e-8)
        assert np.allclose(got.explained[got.component == k], values[-k] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [3e38, 1.0]), (2, [0.0, 1.0]), (3, [-3e38, 2.0])]])
def test_few_or_extreme_vectors(spark, rows):
    """One vector has no variance, and neither has an entry that rounding hides; entries beyond the scaled range are held at its ends and their deviation is null."""
    got = whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert len(got) == (3 if len(rows) == 3 else 0)
    assert all(r["deviation"] is None for r in got if r["vec_id"] != 2)
