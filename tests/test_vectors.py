"""Scaling and principal components against hand-worked values and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.operators import vectors as V


def frame(spark, rows, groups=None):
    data = [(i, [float(x) for x in r], (groups[i] if groups else 0)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "track_id long, features array<double>, g int")


def by_id(df, col):
    return [r[col] for r in df.orderBy("track_id").collect()]


def test_standardize_uses_population_deviation(spark):
    df = frame(spark, [[1, 5], [2, 5], [3, 5]])
    out = by_id(V.standardize(df, "features", 2), "features")
    assert np.allclose(out, [[-1.224745, 0], [0, 0], [1.224745, 0]], atol=1e-6)


def test_standardize_stats_rows(spark):
    df = frame(spark, [[1, 5], [2, 5], [3, 5]])
    rows = {r["dim"]: r for r in V.standardize_stats(df, "features", 2).collect()}
    assert rows[0]["mean"] == pytest.approx(2.0) and rows[0]["stddev"] == pytest.approx(np.sqrt(2 / 3))
    assert rows[1]["stddev"] == 0 and rows[1]["count"] == 3


def test_one_component_is_centred(spark):
    z = V.standardize(frame(spark, [[1, 5], [2, 5], [3, 5]]), "features", 2)
    model = V.fit_pca(z, "features", 2, 1)
    out = by_id(model.transform(z, "features", "p"), "p")
    assert np.allclose(out, [[-1.224745], [0], [1.224745]], atol=1e-6)
    raw = V.fit_pca(frame(spark, [[1, 5], [2, 5], [3, 5]]), "features", 2, 1)
    assert np.allclose(by_id(raw.transform(frame(spark, [[1, 5], [2, 5], [3, 5]]), "features", "p"), "p"),
                       [[-1], [0], [1]], atol=1e-9)


def test_minmax_constant_dimension_is_half(spark):
    df = frame(spark, [[1, 5], [2, 5], [3, 5]])
    scaler = V.fit_minmax(df, "features", 2)
    assert by_id(scaler.transform(df, "features", "s"), "s") == [[0, 0.5], [0.5, 0.5], [1, 0.5]]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    df = frame(spark, x.tolist())
    model = V.fit_pca(df, "features", 6, 4)
    got = np.array(by_id(model.transform(df, "features", "p"), "p"))
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order][:, :4]
    for c in range(4):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    assert np.allclose(got, xc @ vecs, atol=1e-6)
    comps = np.array(model.components)
    assert np.allclose(comps @ comps.T, np.eye(4), atol=1e-9)
    assert np.allclose(model.variances, np.sort(vals)[::-1], atol=1e-9)


def test_grouped_pca_equals_separate_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 4))
    groups = [0] * 12 + [1] * 15 + [2] * 3
    df = frame(spark, x.tolist(), groups)
    z = V.standardize(df, "features", 4, by="g")
    out = V.reduce_pca_grouped(z, "features", 4, "g", 10, out="p")
    got = {r["track_id"]: r["p"] for r in out.collect()}
    for g in (0, 1, 2):
        idx = [i for i, gg in enumerate(groups) if gg == g]
        sub = x[idx]
        zs = (sub - sub.mean(axis=0)) / sub.std(axis=0)
        k = min(10, len(idx), 4)
        assert all(len(got[i]) == k for i in idx)
        proj = np.array([got[i] for i in idx])
        assert np.allclose(np.abs(proj[:, 0]), np.abs(zs @ np.linalg.eigh(np.cov(zs, rowvar=False))[1][:, -1]),
                           atol=1e-6)


def test_single_row_projects_to_zero(spark):
    df = frame(spark, [[1, 2, 3]])
    model = V.fit_pca(df, "features", 3, 10)
    assert by_id(model.transform(df, "features", "p"), "p") == [[0.0]]


def test_one_pass_standardised_pca_equals_two_pass(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(150, 5)) @ rng.normal(size=(5, 5)) + 40.0
    x[:, 3] = 7.0  # a constant dimension
    df = frame(spark, x.tolist())
    z = V.standardize(df, "features", 5)
    two = V.fit_pca(z, "features", 5, 4)
    scaler, one = V.fit_standardized_pca(df, "features", 5, 4)
    assert np.allclose(one.components, two.components, atol=1e-8)
    assert np.allclose(one.variances, two.variances, atol=1e-8)
    a = np.array(by_id(two.transform(z, "features", "p"), "p"))
    b = np.array(by_id(df.withColumn("p", V.raw_projection(scaler, one, "features")), "p"))
    assert np.allclose(a, b, atol=1e-8)
