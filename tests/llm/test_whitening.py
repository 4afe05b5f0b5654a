"""Whitening against a full eigendecomposition of the covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fieldweave.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def vectors(dims: int, n: int) -> list:
    rng = np.random.default_rng(dims)
    made = (rng.standard_normal((n, dims)) * np.linspace(3, 1, dims) + 5).astype(np.float32).tolist()
    odd = [None, [], [1.0] * (dims + 1), [None] + [1.0] * (dims - 1), [math.nan] * dims, [math.inf] * dims]
    return made + odd + [made[0]] * 50 + [[-0.0] * dims]


@pytest.mark.parametrize("dims, n", [(3, 40), (40, 300)])
def test_whitened_vectors(spark, dims, n):
    given = vectors(dims, n)
    kept = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(given)
            if v is not None and len(v) == dims and None not in v and np.isfinite(v).all()}
    fit = np.unique(list(kept.values()), axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    found = whiten(table(spark, given).repartition(3)).collect()
    count = min(4, dims)
    assert {(r.vec_id, r.component) for r in found} == {(i, k + 1) for i in kept for k in range(count)} and len(found) == count * len(kept)
    signs = {r.component: np.sign(r.whitened * ((kept[0] - fit.mean(axis=0)) @ axes[:, r.component - 1])) for r in found if r.vec_id == 0}
    for r in found:
        x, k = kept[r.vec_id], r.component - 1
        assert r.n == len(fit) and r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0)))
        assert abs(signs[r.component] * r.whitened - (x - fit.mean(axis=0)) @ axes[:, k] / values[k] ** 0.5) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(table(spark, [])).collect() == whiten(table(spark, [None, []])).collect() == []
    assert whiten(table(spark, [[1.0, 2.0]] * 9)).collect() == []
    assert {r.component for r in whiten(table(spark, [[1.0, 2.0], [2.0, 4.0]])).collect()} == {1}


def test_leading_eigenpairs_of_a_flat_spectrum():
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    spectrum = np.concatenate([[9, 2, 1.0001, 1.00005], np.linspace(1, 0.99, 296)])
    passes = []

    def multiply(block):
        passes.append(block.shape[1])
        return axes @ (spectrum[:, None] * (axes.T @ block))

    values, found = leading_eigenpairs(multiply, 300, 4)
    assert np.abs(values - spectrum[:4]).max() < 1e-12 and np.abs(np.abs((axes[:, :4] * found).sum(axis=0)) - 1).max() < 1e-12
