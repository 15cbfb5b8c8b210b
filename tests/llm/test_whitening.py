from fractions import Fraction

import numpy as np
import pytest

from scorelens.llm import whitening


def table(spark, vectors):
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, v array<double>").select(
        "vec_id", whitening.whole_vectors("v").alias("x"))


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 1, (400, 7)) @ rng.normal(0, 1, (7, 7)) + 5
    rows = table(spark, vectors).repartition(5)
    model = whitening.fit_whitening(rows, "x", components=4)
    whole = np.floor(64 * vectors).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(0)
    assert model.n == n and model.sums == sums.tolist()
    exact = [[float(Fraction(int(((n * whole[:, i] - sums[i]).astype(object) * (n * whole[:, j] - sums[j])).sum()), n ** 3))
              for j in range(7)] for i in range(7)]
    values, axes = np.linalg.eigh(np.array(exact))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(model.components), np.abs(axes[:, ::-1][:, :4]), atol=1e-9)
    assert whitening.identity_error(rows, "x", model) < 1e-9
    for r in whitening.whiten_vectors(rows, "x", model).collect():
        assert r.deviation == sum(int(n * c - s) ** 2 for c, s in zip(whole[r.vec_id], sums))
        want = (whole[r.vec_id] - sums / n) @ model.components / np.sqrt(values[::-1][:4])
        assert np.allclose(r.whitened, want, atol=1e-9)


def test_large_values_stay_exact(spark):
    vectors = [[1e12, 3.0], [-1e12, 4.5], [2e12, 1.0]]
    rows = table(spark, vectors)
    model = whitening.fit_whitening(rows, "x")
    whole = [[int(64 * c) + 1_000_000 for c in v] for v in vectors]
    assert model.sums == [sum(c) for c in zip(*whole)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten_vectors(rows, "x", model).collect()}
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, model.sums)) for i, v in enumerate(whole)}


@pytest.mark.parametrize("vectors", [[[1.0, 2.0]], [[1.0, 2.0]] * 5, [[1.0, 2.0], [3.0, 2.0]]])
def test_components_without_variance_are_null(spark, vectors):
    rows = table(spark, vectors)
    model = whitening.fit_whitening(rows, "x")
    varied = len({tuple(v) for v in vectors}) - 1
    assert (model.variances > 0).sum() == varied
    assert whitening.identity_error(rows, "x", model) < 1e-12
    for r in whitening.whiten_vectors(rows, "x", model).collect():
        assert [c is None for c in r.whitened] == [False] * varied + [True] * (2 - varied)


def test_unusable_vectors(spark):
    rows = spark.createDataFrame([(0, []), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [1.0, float("inf")])],
                                 "vec_id long, v array<double>")
    assert rows.where(whitening.whole_vectors("v").isNotNull()).count() == 0
    assert whitening.fit_whitening(rows.select(whitening.whole_vectors("v").alias("x")).where("x is not null"), "x") is None


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        whitening.fit_whitening(table(spark, [[1.0], [1.0, 2.0]]), "x")
