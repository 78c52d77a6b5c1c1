"""Whitened embeddings against a dense computation. All vectors are made up for the tests."""

import numpy as np
import pytest

from spendstate.llm import whitening


def table(spark, vectors):
    rows = [(n, [int(x) for x in v], "other") for n, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, whitened string").repartition(3)


def test_components_are_uncorrelated_with_unit_variance(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 500) + 100_000
    vectors[100:300] = vectors[0]  # many copies of one row
    model = whitening.fit_whitening(table(spark, vectors), 4)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(model.axes * axes[:, ::-1][:, :4], axis=0)), 1, atol=1e-13)
    assert model.identity_error < 1e-9 and model.n == 700
    found = whitening.add_whitened(table(spark, vectors), model).collect()
    got = np.array([r["whitened"] for r in sorted(found, key=lambda r: r["vec_id"])])
    assert np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-9) and np.allclose(got.mean(axis=0), 0, atol=1e-9)
    sums = [sum(int(v[d]) for v in vectors) for d in range(6)]
    for row in found:
        assert row["deviation"] == sum((700 * int(x) - s) ** 2 for x, s in zip(vectors[row["vec_id"]], sums))


@pytest.mark.parametrize("gap", [0.0, 1e-15, 1e-12, 1e-9, 1e-6, 1e-3])
def test_clustered_eigenvalues_are_told_apart(gap):
    rng = np.random.default_rng(7)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal to all digits of the extended type
        basis = basis @ (3 * np.eye(12) - basis.T @ basis) / 2
    values = np.array([5, 3, 3 - gap, 3 - 3 * gap, 2, 1, 1 - gap, 0.5, 0.1, 1e-3, 1e-3 - gap / 10, 0], dtype=np.longdouble)
    found, vectors = whitening.refined_eigenvectors((basis * values) @ basis.T)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-17
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-17
    if gap:
        true = basis[:, np.argsort(-values)]
        signs = np.sign(np.sum(vectors * true, axis=0))
        assert np.abs(vectors - true * signs).max() < max(1e-17, 1e-17 / gap)


def test_tables_without_variance(spark):
    empty = table(spark, [[1, 2]]).where("false")
    model = whitening.fit_whitening(empty)
    assert model.n == 0 and whitening.add_whitened(empty, model).count() == 0
    equal = table(spark, [[7, 8]] * 5)
    found = whitening.add_whitened(equal, whitening.fit_whitening(equal)).collect()
    assert [(r["whitened"], r["deviation"]) for r in found] == [([], 0)] * 5
    line = table(spark, [[1, 2], [3, 6], [5, 10]])
    assert whitening.fit_whitening(line).variances.shape == (1,)


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(3, np.array([0]), np.eye(1), np.ones(1))
    found = model.deviations(np.array([[0], [5], [1_012_000_000], [1_013_000_000], [2**40]])).to_pylist()
    assert found == [0, 225, (3 * 1_012_000_000) ** 2, None, None]
