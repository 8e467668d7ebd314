"""A clustering that grows by batches, against fits of all tracks at once. Tracks are made up."""

import numpy as np
import pytest

from tunelake.operators.clustering import kmeans_fit
from tunelake.operators.growing_clusters import GrowingClusters


def cost(points, centres, low, high):
    scale = lambda x: (x - low) / np.where(high > low, high - low, 1)
    a, b = scale(points), scale(np.asarray(centres))
    return ((a[:, None] - b[None]) ** 2).sum(2).min(1).sum()


def table(spark, points):
    return spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "track_id long, features array<double>")


@pytest.mark.parametrize("groups", [1000, 60])
def test_updates_come_close_to_a_full_fit(spark, scratch, groups):
    rng = np.random.default_rng(4)
    middles = rng.uniform(-50, 50, (9, 3))
    points = np.concatenate([rng.normal(m, 6, (150, 3)) for m in middles] + [np.tile(middles[0], (40, 1))])
    points[:, 2] = np.round(points[:, 2]) * 1000
    model = GrowingClusters(spark, scratch, 3, k=6, groups=groups)
    batches = [points[:300], points[300:310], points[310:]]
    assert all(model.update(table(spark, part), number) for number, part in enumerate(batches))
    got = model.clusters().collect()
    assert not any(model.update(table(spark, part), number) for number, part in enumerate(batches))
    assert model.clusters().collect() == got and model.log.latest()[0] == 2
    assert sum(r["tracks"] for r in got) == len(points) and [r["cluster"] for r in got] == list(range(6))
    assert len(model.log.latest()[1]["sizes"]) <= groups
    low, high = points.min(0), points.max(0)
    full = []
    for seed in range(5):
        scaled = (points - low) / (high - low)
        centres = np.array(kmeans_fit(table(spark, scaled), "features", k=6, seed=seed).centres) * (high - low) + low
        full.append(cost(points, centres, low, high))
    assert cost(points, [r["centre"] for r in got], low, high) <= 1.1 * np.median(full)


def test_few_distinct_and_no_tracks(spark, scratch):
    model = GrowingClusters(spark, scratch, 2, k=4)
    assert not model.update(table(spark, np.empty((0, 2))), 0)
    assert model.clusters().count() == 0
    assert model.update(table(spark, np.array([[1.0, 5.0]] * 3)), 1)
    assert model.update(table(spark, np.array([[1.0, 5.0], [2.0, 5.0]])), 2)
    assert sorted((r["centre"], r["tracks"]) for r in model.clusters().collect()) == [([1.0, 5.0], 4), ([2.0, 5.0], 1)]
