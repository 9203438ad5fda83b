"""Whitening against exact integer sums and numpy, on vectors made up for the tests."""

import numpy as np
import pytest

from fraudlens.llm.whitening import cross_products, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation string"


@pytest.mark.parametrize("x", [
    np.random.default_rng(0).integers(-50, 90, (1000, 5)), np.array([[3, 2**61], [-5, -(2**61)], [0, 7]]), np.array([[4, 4]]),
])
def test_cross_products_are_exact(x):
    sums, products = cross_products(x)
    whole = x.astype(object)
    assert (products == whole.T @ whole).all() and (sums == whole.sum(axis=0)).all()


def test_whitened_rows_have_unit_covariance(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(700, 6)) @ random.normal(size=(6, 6)) * 0.2).astype(np.float32)
    odd = [(None, [0.5] * 6, ""), (700, None, ""), (701, [], ""), (702, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (703, [float("nan")] * 6, ""),
           (704, [float("inf")] * 6, ""), (705, [1.0], ""), (0, vectors[0].tolist(), "")]
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, SCHEMA)
    model = fit_whitening(rows, components=4)
    x = np.floor(np.concatenate([vectors, np.full((1, 6), 0.5), vectors[:1]]).astype(float) * 1024) + 100_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.n == 702 and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[:4], rtol=1e-9) and np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)

    found = whiten(rows, model).collect()
    white = np.array([r.whitened for r in found])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    exact = (702 * x.astype(np.int64) - x.sum(axis=0).astype(np.int64)).astype(object)
    assert sorted(r.deviation for r in found) == sorted((exact * exact).sum(axis=1).tolist())


def test_vectors_without_spread_and_none_at_all(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert [(r.deviation, r.whitened) for r in whiten(same, fit_whitening(same)).collect()] == [(0, [0.0, 0.0])] * 2
    assert fit_whitening(same.limit(0)) is None and whiten(same, None).count() == 0


def test_huge_entries_keep_their_sums(spark):
    rows = spark.createDataFrame([(1, [3e38, 1.0], ""), (2, [-3e38, 2.0], "")], SCHEMA)
    found = whiten(rows, fit_whitening(rows)).collect()
    assert all(r.deviation is None and abs(abs(r.whitened[0]) - 1) < 1e-9 for r in found)
