import numpy as np
import pytest

from tokenferry.llm import whitening


def test_characteristic_polynomial_is_exact(spark):
    m = np.array([[4, 1, 0], [1, 4, 0], [0, 0, 5]], object)
    assert whitening.characteristic_polynomial(spark, m) == [1, -13, 55, -75]  # roots 5, 5, 3
    assert whitening.roots_above([1, -13, 55, -75], 4) == 2
    assert whitening.roots_above([1, -13, 55, -75], 5) == 0


def test_equal_and_nearly_equal_eigenvalues(spark):
    # 10**20 + 1 and 10**20 can't be told apart in double precision.
    m = np.diag(np.array([10**20, 7, 10**20 + 1, 7, 0], object))
    found = whitening.components(spark, m)
    vectors = np.array([v for _, v in found])
    assert [round(e) for e, _ in found[2:]] == [7, 7]
    assert abs(vectors[0][2]) == pytest.approx(1, abs=1e-15)
    assert abs(vectors[1][0]) == pytest.approx(1, abs=1e-15)
    assert np.abs(vectors @ vectors.T - np.eye(4)).max() < 1e-15


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, `a.b` int, n int")


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [nan] * 5, [1.0, inf, 0.0, 0.0, 0.0]]
    rows = [(i, v.tolist(), "x", 1, 2) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), None, None, None), (None, vectors[1].tolist(), None, None, None)]
    got = whitening.whiten(_frame(spark, rows + [(99, v, None, None, None) for v in odd]), count=3).collect()
    assert len(got) == len(rows) * 3 and 99 not in {r["vec_id"] for r in got}

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, centred = len(fit), x - fit.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    deviation = {i: int(s) for i, s in enumerate(((n * x - fit.sum(axis=0)) ** 2).sum(axis=1))}
    for r in got:
        if r["vec_id"] is None:
            continue
        assert r["n"] == n and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        e, axis = values[-r["component"]], axes[:, -r["component"]]
        assert r["explained"] == pytest.approx(e / values.sum(), rel=1e-9)
        assert abs(r["whitened"]) == pytest.approx(abs(centred[r["vec_id"]] @ axis) / np.sqrt(e), abs=1e-7)


def test_far_entries_stay_exact(spark):
    rows = [(1, [3e8, 0.0], "", 0, 0), (2, [-3e8, 1.0], "", 0, 0), (3, [1e30], "", 0, 0), (4, [], "", 0, 0)]
    got = whitening.whiten(_frame(spark, rows)).collect()
    assert {r["vec_id"] for r in got} == {1, 2, 3, 4} and max(r["identity_error"] for r in got) < 1e-6
    y = np.array([[int(64 * np.float32(3e8)), 0], [int(-64 * np.float32(3e8)), 64], [1 << 40, 0], [0, 0]], object)
    exact = ((4 * y - y.sum(axis=0)) ** 2).sum(axis=1)
    assert {r["vec_id"]: r["deviation"] for r in got} == {i + 1: v if v < 1 << 63 else None for i, v in enumerate(exact)}


def test_without_spread_there_is_no_component(spark):
    assert whitening.whiten(_frame(spark, [])).count() == 0
    assert whitening.whiten(_frame(spark, [(1, [0.5, 1.0], "", 0, 0)] * 3)).count() == 0
    assert whitening.whiten(_frame(spark, [(1, [], "", 0, 0)])).count() == 0
