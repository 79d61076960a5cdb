import math

import numpy as np
import pytest

from revcycle.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("size,values", [(1, [2.0]), (2, [3.0, 1.0]), (30, None), (64, [5, 5, 5, 1] + [0.1] * 60), (20, [9, 1e-3, 1e-6]),
                                         (40, [1.0, 1 - 1e-9, 1 - 2e-9, 0.5] + [0.2] * 36), (5, [0.0] * 5)])
def test_components_equal_a_full_decomposition(size, values):
    random = np.random.default_rng(size)
    basis = np.linalg.qr(random.standard_normal((size, size)))[0]
    spectrum = np.sort(random.uniform(0, 4, size))[::-1] if values is None else np.append(values, np.zeros(size - len(values)))
    matrix = (basis * spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    expected = expected[expected > 1e-13 * spectrum[0]] if spectrum[0] else expected[:0]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_result_equals_plain_numpy(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((200, 6)) * [1, 2, 3, 4, 5, 6]).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0] * 5]
    rows = list(enumerate(vectors + vectors[:50] + [vectors[0]] * 100 + odd)) + [(0, vectors[0])]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, n int")
    found = whiten(frame).collect()
    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    n, sums = 200, x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    assert len(found) == 4 * 351
    for row in found:
        at = x[row.vec_id if row.vec_id < 200 else row.vec_id - 200 if row.vec_id < 250 else 0]
        assert row.n == n and row.deviation == ((n * at - sums) ** 2).sum() and row.identity_error < 1e-9
        value = values[-row.component]
        assert math.isclose(row.explained, value / values.sum(), rel_tol=1e-9)
        assert math.isclose(abs(row.whitened), abs((at - sums / n) @ basis[:, -row.component]) / value**0.5, abs_tol=1e-9)
    assert {round(np.sign(r.whitened * ((x[r.vec_id] - sums / n) @ basis[:, -1]))) for r in found
            if r.component == 1 and r.vec_id < 200} in ({1}, {-1})


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(k, [k * 1e7, 1.0]) for k in range(3)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r.vec_id, r.component, r.deviation) for r in sorted(found)] == [(0, 1, None), (1, 1, 0), (2, 1, None)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_tell_apart(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
