from fractions import Fraction

import numpy as np
import pytest

from carelake.llm import whitening


def test_common_bits_give_exact_products():
    rng = np.random.default_rng(5)
    for high in (1, 2, 300, 10**6, 2**40):
        rows = rng.integers(-high, high, (130, 5)) + high * 3
        rows[:, 2] = 7
        exact = rows.astype(object)
        assert (whitening.product_sums(rows) == exact.T @ exact).all()


def _table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(3)


def test_whitens_like_fractions_do(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 500).astype(np.float32)
    table = _table(spark, vectors.tolist())
    model = whitening.fit_whitening(table, components=4)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    mean = [Fraction(int(s), 300) for s in x.sum(axis=0)]
    for i in range(300):
        assert got[i].deviation == sum((300 * (int(v) - m)) ** 2 for v, m in zip(x[i], mean))
    white = np.array([got[i].whitened for i in range(300)])
    assert np.abs(white.T @ white / 300 - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.explained == pytest.approx((values / values.sum())[:4].tolist())


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [3.0, 1.0], [3.0, 1.0], [0.5, -4.0]]
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    table = _table(spark, good + bad)
    model = whitening.fit_whitening(table)
    assert model.n == 4 and len(model.explained) == 2
    assert sorted(r.vec_id for r in whitening.whiten(table, model).collect()) == [0, 1, 2, 3]
    assert whitening.whiten(table.limit(0), whitening.fit_whitening(table.limit(0))).count() == 0
    same = _table(spark, [[1.0, 1.0]] * 3)
    model = whitening.fit_whitening(same)
    assert model.explained == [] and [list(r.whitened) for r in whitening.whiten(same, model).collect()] == [[]] * 3
