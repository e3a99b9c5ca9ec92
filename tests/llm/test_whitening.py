"""Whitening against numpy on made-up vectors, odd ones included."""

import math

import numpy as np
import pytest

from martlet.llm.whitening import fit_whitening, whole_number_vector

VECTORS = "id long, v array<float>, Whitened string"


def _whole(df):
    return df.withColumn("x", whole_number_vector("v", 64, 1_000_000))


@pytest.fixture(scope="module")
def rows():
    """Correlated vectors of very unequal spread; null, empty, too short, non-finite and repeated ones."""
    pick = np.random.default_rng(3)
    values = pick.normal(size=(300, 6)) @ np.diag([90, 20, 5, 1, 1, 0]) @ pick.normal(size=(6, 6)) + 40
    made = [(i, [float(x) for x in v.astype(np.float32)], "old") for i, v in enumerate(values)]
    bad = [None, [], [1.0] * 5, [math.nan] + [1.0] * 5, [math.inf] + [1.0] * 5, [None] + [1.0] * 5]
    return made + [made[5], made[5]] + [(1000 + i, v, None) for i, v in enumerate(bad)]


def test_whitened_vectors_equal_numpy(spark, rows):
    df = _whole(spark.createDataFrame(rows, VECTORS).repartition(5))
    fit = fit_whitening(df, "x", components=4)
    x = np.array([np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v, _ in rows if i < 1000])
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    assert fit.n == len(x)
    np.testing.assert_allclose(fit.variances, variances, rtol=1e-9)
    np.testing.assert_allclose(fit.explained, variances / centred.var(axis=0).sum(), rtol=1e-9)
    np.testing.assert_allclose(np.abs(np.sum(fit.axes * axes.T, axis=1)), 1, rtol=1e-9)
    assert fit.identity_error < 1e-9
    turned = {i: v for i, v in zip((r[0] for r in rows), centred @ axes / np.sqrt(variances))}
    found = fit.apply(df, "x").collect()
    assert len(found) == len(rows)
    assert [c.lower() for c in fit.apply(df, "x").columns].count("whitened") == 1
    for row in found:
        if row.id < 1000:
            np.testing.assert_allclose(np.abs(row.whitened), np.abs(turned[row.id]), atol=1e-7)
            whole = [int(n) for n in row.x]
            assert row.deviation == sum((len(x) * a - int(b)) ** 2 for a, b in zip(whole, x.sum(axis=0)))
        else:
            assert row.whitened is None and row.deviation is None


def test_directions_without_variance_are_left_out(spark):
    df = _whole(spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], None) for i in range(50)], VECTORS))
    assert len(fit_whitening(df, "x", components=3).axes) == 1


def test_equal_vectors_and_no_vectors(spark):
    same = _whole(spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(9)], VECTORS))
    fit = fit_whitening(same, "x", components=2)
    assert {(tuple(r.whitened), r.deviation) for r in fit.apply(same, "x").collect()} == {((), 0)}
    assert fit_whitening(_whole(spark.createDataFrame([(1, None, None)], VECTORS)), "x", components=2) is None


def test_a_deviation_beyond_a_long_is_null(spark):
    df = spark.createDataFrame([(1, [0]), (2, [1 << 40]), (3, [0])], "id long, x array<long>")
    assert {r.deviation for r in fit_whitening(df, "x", components=1).apply(df, "x").collect()} == {None}
