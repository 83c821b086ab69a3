"""Whitening against numpy's own eigenvectors, and rows that do not fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm.whitening import fit_whitening, leading_eigenvectors


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_eigenvectors_of_a_random_matrix(size):
    x = np.random.default_rng(size).normal(size=(size, 3 * size))
    matrix = x @ x.T
    values, vectors = leading_eigenvectors(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues_get_orthogonal_vectors():
    q, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(12, 12)))
    matrix = q @ np.diag([4.0] * 5 + [2.0] * 4 + [1.0, 0, 0]) @ q.T
    for case, size in ((matrix, 10), (np.eye(6), 6), (np.zeros((4, 4)), 4)):
        values, vectors = leading_eigenvectors(case, size)
        assert np.allclose(vectors @ vectors.T, np.eye(size), atol=1e-10)
        assert np.allclose(case @ vectors.T, vectors.T * values, atol=1e-10)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 6)) * [90, 50, 30, 20, 10, 0]).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, x[0].tolist()), (901, None), (902, []), (903, [1, 2])]
    vectors = spark.createDataFrame(rows + odd, "id long, x array<long>").repartition(7)
    model, fitted = fit_whitening(vectors, "x", 16)
    fit = np.unique(x, axis=0)
    assert model.n == len(fit) and list(model.sums) == list(fit.sum(axis=0))
    assert len(model.components) == 5, "the constant entry has no component"
    assert model.identity_error(fitted.where("size(x) = 6"), "x") < 1e-9
    out = {r.id: r.w for r in vectors.select("id", model.project(F.col("x")).alias("w")).collect()}
    assert out[900] == out[0] and out[901] is out[902] is out[903] is None
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([out[i] for i in range(300)]), np.abs(want), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])]])
def test_nothing_to_whiten(spark, rows):
    vectors = spark.createDataFrame(rows, "id long, x array<long>")
    model, fitted = fit_whitening(vectors, "x")
    assert len(model.components) == 0 and model.identity_error(fitted, "x") == 0
    assert all(not r.w for r in vectors.select(model.project(F.col("x")).alias("w")).collect())
