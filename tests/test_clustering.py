"""K-means, assignment and quality measures against brute force."""

import numpy as np
import pytest

from tunelake.operators import clustering as C


def points(spark, rows, clusters):
    data = [(i, [float(v) for v in r], int(c)) for i, (r, c) in enumerate(zip(rows, clusters))]
    return spark.createDataFrame(data, "track_id long, scaled array<double>, cluster int")


def brute_silhouette(x, labels):
    s = []
    for i in range(len(x)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return np.array(s)


def test_worked_wssse_and_silhouette(spark):
    df = points(spark, [[0, 0], [0, 2], [10, 0], [10, 2]], [0, 0, 1, 1])
    centres = {0: [0.0, 1.0], 1: [10.0, 1.0]}
    assert C.wssse(df, centres).collect()[0][0] == pytest.approx(4.0)
    assert C.silhouette(df, 2).collect()[0][0] == pytest.approx(98 / 102)
    three = points(spark, [[0, 0], [0, 2], [10, 0]], [0, 0, 1])
    assert C.silhouette(three, 2).collect()[0][0] == pytest.approx(0.640513, abs=1e-6)


def test_single_cluster_silhouette_is_null(spark):
    df = points(spark, [[0, 0], [1, 1]], [0, 0])
    assert C.silhouette(df, 2).collect()[0][0] is None


def test_missing_centre_makes_wssse_null(spark):
    df = points(spark, [[0, 0], [1, 1]], [0, 5])
    assert C.wssse(df, {0: [0.0, 0.0]}).collect()[0][0] is None


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.random((120, 3))
    labels = rng.integers(0, 4, 120)
    labels[0] = 9  # a one-member cluster
    df = points(spark, x.tolist(), labels.tolist())
    per_point = {r["track_id"]: r["silhouette"] for r in
                 C.silhouette_scores(df, C.cluster_moments(df, 3)).collect()}
    ref = brute_silhouette(x, labels)
    assert np.allclose([per_point[i] for i in range(120)], ref, atol=1e-9)
    per_cluster = {r["cluster"]: (r["size"], r["silhouette"]) for r in C.silhouette_per_cluster(df, 3).collect()}
    for c in set(labels.tolist()):
        assert per_cluster[c][0] == (labels == c).sum()
        assert per_cluster[c][1] == pytest.approx(ref[labels == c].mean())


def test_approximate_silhouette_within_bound(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(0, 0.1, (20000, 2)), rng.normal(1, 0.1, (20000, 2))])
    labels = np.array([0] * 20000 + [1] * 20000)
    df = points(spark, x.tolist(), labels.tolist())
    exact = C.silhouette(df, 2).collect()[0][0]
    approx = C.approximate_silhouette(df, 2, error=0.05).collect()[0][0]
    assert abs(approx - exact) <= max(0.05, 0.05 * abs(exact))
    assert C.hoeffding_sample_size(0.02, 0.01) > 20000


def test_kmeans_recovers_separated_blobs_and_assigns_to_nearest(spark):
    rng = np.random.default_rng(4)
    centres = np.array([[0.1, 0.1], [0.9, 0.1], [0.5, 0.9]])
    x = np.concatenate([c + rng.normal(0, 0.02, (50, 2)) for c in centres])
    df = points(spark, x.tolist(), [0] * 150).drop("cluster")
    fit = C.kmeans_fit(df, "scaled", k=3, seed=1)
    got = np.array(sorted(fit.centres))
    assert np.allclose(got, np.array(sorted(centres.tolist())), atol=0.02)
    assigned = C.assign_clusters(df, dict(enumerate(fit.centres))).collect()
    for r in assigned:
        d = [((np.array(r["scaled"]) - np.array(c)) ** 2).sum() for c in fit.centres]
        assert r["cluster"] == int(np.argmin(d))


def test_ties_go_to_lowest_cluster(spark):
    df = points(spark, [[0.5, 0.0]], [0]).drop("cluster")
    out = C.assign_clusters(df, {3: [0.0, 0.0], 1: [1.0, 0.0]}).collect()[0]
    assert out["cluster"] == 1


def test_cluster_summary(spark):
    df = points(spark, [[0, 0], [0, 2], [10, 0]], [0, 0, 1])
    rows = {r["cluster"]: r for r in C.cluster_summary(df, 2).collect()}
    assert rows[0]["size"] == 2 and rows[0]["mean"] == [0.0, 1.0]
    assert (rows[0]["min_track_id"], rows[0]["max_track_id"]) == (0, 1)
