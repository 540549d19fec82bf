import math

import numpy as np

from carteira.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def expected(vectors, count):
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors], dtype=np.int64)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True).reshape(x.shape[1], x.shape[1])
    values, components = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:count]
    white = (x - fit.mean(axis=0)) @ components[:, order] / np.sqrt(values[order])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), white, deviation, values[order] / np.trace(covariance)


def check(spark, vectors, count=4):
    n, white, deviation, shares = expected(vectors, count)
    rows = whitening.whiten(table(spark, vectors), count).collect()
    assert len(rows) == white.size
    got = np.zeros_like(white)
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert abs(r.explained / shares[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((got * white).sum(axis=0))
    assert np.allclose(got * signs, white, atol=1e-7)


def test_components_match_a_floating_point_solver(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))).tolist()
    check(spark, vectors + vectors[:100] + [vectors[0]] * 50)


def test_few_dimensions_and_large_numbers(spark):
    rng = np.random.default_rng(6)
    check(spark, (rng.standard_normal((50, 2)) * [3000, 1]).tolist())
    check(spark, rng.standard_normal((50, 1)).tolist())


def test_equal_variances_give_orthogonal_components(spark):
    corners = [[a, b, c] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    rows = whitening.whiten(table(spark, corners)).collect()
    white = np.zeros((8, 3))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert abs(r.explained - 1 / 3) < 1e-12
    assert np.allclose(white.T @ white / 8, np.eye(3))


def test_polynomial_and_roots_are_exact(spark):
    matrix = np.diag([7, 5, 5, 2, 0]).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [round(c) for c in np.poly([7, 5, 5, 2, 0])[::-1]]
    assert whitening.largest_roots(polynomial, 19, 3) == [(6, 1), (4, 2)]


def test_sums_hold_numbers_of_any_size(spark):
    rows = [[2**62, -3], [-(2**61), 5], [7, 2**40]]
    total = whitening.moments(spark.createDataFrame([(r,) for r in rows], "x array<long>"), 2)
    exact = np.array([[1, *r] for r in rows], dtype=object)
    assert (total == exact.T @ exact).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0], [0.0, -0.0], [1.0, 2.0], [2.0, 1.0], [2.0, 1.0]]
    rows = whitening.whiten(table(spark, odd)).collect()
    assert {r.vec_id for r in rows} == {6, 7, 8, 9} and {r.n for r in rows} == {3}
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0
    huge = whitening.whiten(table(spark, [[3e38, 1.0], [-3e38, 2.0], [0.0, 4.0]])).collect()
    assert {r.component for r in huge} == {1, 2} and None in {r.deviation for r in huge}
