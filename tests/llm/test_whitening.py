"""Whitened embeddings against a dense decomposition of all vectors."""

import numpy as np
import pytest

from ratioflow.llm.whitening import Whitening, polar_factor, principal_components, whiten


@pytest.mark.parametrize("values", [[3.0], [2, 1], [2, 2, 1, 0, 0], [1] * 6, list(np.geomspace(1, 1e-9, 40))])
def test_components_diagonalise(values):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    a = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    found, vectors = principal_components((a + a.T) / 2)
    assert np.allclose(found, values, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a = np.array([[2.0, 1], [1, -3]])
    signs = np.linalg.eigvalsh(polar_factor(a))
    assert np.allclose(signs, [-1, 1])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).round(3)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7].tolist(), 0) for i in range(50)]  # copies, which must not weigh
    odd = [(2000, None, 0), (2001, [1.0] * 5 + [None], 0), (2002, [float("nan")] * 6, 0), (2003, [float("inf")] * 6, 0),
           (2004, [1.0], 0), (2005, [], 0)]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(5), most=4)
    found = found.orderBy("vec_id", "component").toPandas()
    assert found.vec_id.tolist() == [i for i, *_ in rows for _ in range(4)]

    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, turn = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert set(found.n) == {n}
    assert [int(d) for d in found.deviation[::4]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-10


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 3.0])], schema)).collect()
    assert [r.component for r in flat] == [1, 1] and {abs(round(r.whitened, 9)) for r in flat} == {1.0}


def test_deviations_beyond_a_long():
    model = Whitening(10 ** 12, [10 ** 18, 0], np.zeros((2, 0)), np.zeros(0))
    assert model.deviations(np.array([[2_000_000, 1]])) == [(2 * 10 ** 18 - 10 ** 18) ** 2 + 10 ** 24]
