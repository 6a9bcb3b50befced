"""Whitening against a dense eigendecomposition, and the eigen solver on its own."""

import numpy as np

from portage.llm.eigen import largest_eigenpairs
from portage.llm.whitening import deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, ids int"


def test_whitened_vectors_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    c = (rng.normal(size=(700, 40)) * np.linspace(0.2, 3, 40)).astype(np.float32)
    c[10:200] = c[10]
    rows = [(i, v.tolist(), i, None) for i, v in enumerate(c)]
    odd = [(900, None, 1, 1), (901, [1.0, None] * 20, 1, 1), (902, [float("nan")] * 40, 1, 1), (903, [], 1, 1), (904, [1.0], 1, 1),
           (905, [float("inf")] * 40, 1, 1)]
    again = [(None, c[0].tolist(), 0, 0), (3, c[3].tolist(), 0, 0)]
    got = whiten(spark.createDataFrame(rows + odd + again, SCHEMA), 32).toPandas()
    x = np.floor(64 * np.vstack([c, c[[0, 3]]]).astype(float)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    value, vector = value[::-1][:32], vector[:, ::-1][:, :32]
    assert len(got) == 32 * n and (got.n == n).all() and got.vec_id.isna().sum() == 32
    apart = {i: sum(int(v) ** 2 for v in n * x[i] - x.sum(axis=0)) for i in range(700)}
    once = got[got.vec_id.notna()].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert once.groupby("vec_id").deviation.first().astype(object).to_dict() == apart
    z, expected = once.whitened.to_numpy().reshape(700, 32), centred[:700] @ vector / np.sqrt(value)
    assert np.abs(z * np.sign((z * expected).sum(axis=0)) - expected).max() < 1e-9
    assert np.allclose(once.explained[:32], value / np.trace(centred.T @ centred / n), rtol=1e-10)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10


def test_solver_finds_the_largest_pairs():
    for size, count, values in ((300, 32, 1 + np.arange(300) * 0.01), (200, 5, np.r_[np.ones(196), 5, 5, 5, 7.0]), (6, 32, np.arange(6.0))):
        turn = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
        matrix = (turn * values) @ turn.T
        value, vector = largest_eigenpairs(lambda x: matrix @ x, size, count)
        assert np.allclose(value, np.sort(values)[::-1][:count], atol=1e-12)
        assert np.abs(matrix @ vector - vector * value).max() < 1e-12
        assert np.abs(vector.T @ vector - np.eye(len(value))).max() < 1e-12


def test_deviations_beyond_a_long_are_null():
    x = np.array([[0, 0], [1 << 40, 0]])
    assert deviations(x, 1, np.array([1 << 31, 0])) == [1 << 62, None]


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, 1)] * 3, SCHEMA)).collect() == []
    assert {r.component for r in whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, 1), (2, [3.0, 9.0], 1, 1)], SCHEMA)).collect()} == {1}
