"""Whitening against exact integers and matrices whose eigenvectors are known."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from shoal.llm import whitening
from shoal.sources.tables import read_table


def known_matrix(values, seed=0):
    """A symmetric matrix with these eigenvalues, and its eigenvectors."""
    q = whitening.orthogonal(np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble))
    a = (q * np.array(values, np.longdouble)) @ q.T
    return (a + a.T) / 2, q


@pytest.mark.parametrize("values, least", [
    (np.linspace(3, 1, 40), 1e-15),
    (np.r_[1 + 1e-6 * np.arange(8)[::-1], np.linspace(0.5, 0.1, 32)], 1e-12),  # a cluster that single precision cannot see
    (np.arange(1, 41.0) ** -5, 1e-15),
])
def test_eigenvectors(values, least):
    a, q = known_matrix(values)
    found, x = whitening.refine(a)
    assert np.abs(found - values).max() < 1e-17
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-17 and np.abs(a @ x - x * found).max() < 1e-17
    assert np.abs(np.abs((q.T @ x)[:8, :8]) - np.eye(8)).max() < least


def test_equal_eigenvalues_give_an_orthogonal_basis():
    for values in ([1.0] * 5 + [0.5] * 5, [0.0] * 6, [2.0], []):
        a, _ = known_matrix(values)
        found, x = whitening.refine(a)
        assert np.abs(found - np.array(values)).max(initial=0) < 1e-17
        assert np.abs(x.T @ x - np.eye(len(a))).max(initial=0) < 1e-17


def plainly(vectors):
    """The vectors on the grid, and exact squared distances from the mean times the square of their number."""
    x = [[floor(Fraction(float(c)) * 1024) + 100000 for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    return x, [sum((len(x) * a - s) ** 2 for a, s in zip(row, sums)) for row in x]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_vectors(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    given = [r for r in read_table(spark, base, "embeddings").select("vec_id", "embedding").collect()
             if r[1] and all(c is not None and np.isfinite(c) for c in r[1])]
    x, far = plainly([r[1] for r in given])
    rows = whitening.whitened_vectors(spark, base).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 8 * len(given) and set(rows["n"]) == {len(given)}
    assert dict(zip(rows["vec_id"], rows["deviation"])) == dict(zip((r[0] for r in given), far))
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].iloc[0] < 1e-9

    x = np.array(x, float)[np.argsort([r[0] for r in given], kind="stable")]
    value, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(value[::-1][:8])
    found = rows["whitened"].to_numpy().reshape(-1, 8)
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert np.allclose(rows["explained"].to_numpy()[:8], value[::-1][:8] / value.sum(), rtol=1e-10)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 0.0], "a"), (1, [1.0, 2.0, 0.0], "b"), (None, [3.0, 1e10, 0.0], "c"), (4, [1.0], "d"), (5, None, "e"),
            (6, [], "f"), (7, [1.0, None, 2.0], "g"), (8, [1.0, float("nan"), 2.0], "h"), (9, [float("-inf"), 1.0, 2.0], "i")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    grid = whitening.on_grid(table)
    known = whitening.moments(grid)
    found, explained = whitening.whiten(grid, known)
    assert known.n == 3 and explained[0] == pytest.approx(1) and explained[1:] == [None, None]
    _, far = plainly([r[1] for r in rows[:3]])
    assert sorted(int(r["deviation"]) for r in found.collect()) == sorted(far)
    assert whitening.identity_error(found, 3) < 1e-12
    grid = whitening.on_grid(table.limit(0))
    found, explained = whitening.whiten(grid, whitening.moments(grid))
    assert found.count() == 0 and explained == []
