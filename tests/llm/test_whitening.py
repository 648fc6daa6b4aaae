"""Whitened components against NumPy's eigenvectors."""

import math

import numpy as np
import pytest

from popstrat.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors):
    """Whitened rows and shares of variance, from the covariance of the distinct vectors."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    sums = fit.sum(axis=0)
    return (x - fit.mean(axis=0)) @ directions / np.sqrt(np.maximum(values, 1e-30)), values / values.sum(), ((len(fit) * x - sums) ** 2).sum(axis=1)


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.RandomState(1)
    vectors = (random.randn(400, 12) * np.linspace(3, 0.1, 12) @ random.randn(12, 12)).astype(np.float32)
    vectors[200:330] = vectors[0]  # a third of the rows are one vector
    white, explained, deviation = expected(vectors)
    rows = whitening.whiten(table(spark, vectors.tolist())).collect()
    assert len(rows) == 4 * len(vectors)
    signs = {r.component: np.sign(r.whitened * white[0, r.component - 1]) for r in rows if r.vec_id == 0}
    for r in rows:
        assert r.whitened * signs[r.component] == pytest.approx(white[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert (r.deviation, r.n) == (int(deviation[r.vec_id]), 270)
        assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    vectors = [None, [1.0, None, 0.0], [nan, 0.0, 0.0], [0.0, -inf, 1.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.0, 2.0], []]
    rows = whitening.whiten(table(spark, vectors)).collect()
    # Three distinct points span two directions; short vectors end in zeros.
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(4, 8) for c in (1, 2)]
    assert all(r.identity_error < 1e-6 for r in rows)
    assert whitening.whiten(table(spark, vectors[:6])).collect() == []  # one distinct vector has no variance
    assert whitening.whiten(table(spark, vectors[:4])).collect() == []
    assert whitening.whiten(table(spark, [[], []])).collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    rows = whitening.whiten(table(spark, [[1e12, 0.0], [0.0, 1.0], [5.0, 5.0]])).collect()
    assert {r.vec_id: r.deviation is None for r in rows}[0]
