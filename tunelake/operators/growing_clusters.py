"""A clustering that takes in new tracks without reading earlier ones again.

The model keeps a bounded number of small groups of tracks, each as its size and
its sum of vectors. A batch is reduced to such groups by Spark, joins the stored
ones, and the clusters are found among the groups. Only the groups, never
tracks, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.vectors import fit_minmax, sql_array
from tunelake.sources.versions import VersionLog

GROUPS = 1000


@dataclass
class Groups:
    """Groups of tracks in the features' own units, and the bounds of all their tracks."""

    sizes: np.ndarray
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.sums / self.sizes[:, None]

    def scaled(self) -> np.ndarray:
        """The groups' means between the bounds; a constant dimension doesn't count."""
        width = self.high - self.low
        return (self.means - self.low) / np.where(width > 0, width, 1.0)

    def merged(self, labels: np.ndarray) -> Groups:
        """One group for each label that occurs."""
        _, place = np.unique(labels, return_inverse=True)
        sizes, sums = np.zeros(place.max() + 1), np.zeros((place.max() + 1, self.sums.shape[1]))
        np.add.at(sizes, place, self.sizes)
        np.add.at(sums, place, self.sums)
        return Groups(sizes, sums, self.low, self.high)


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, starts: int = 1, rounds: int = 50, seed: int = 1) -> np.ndarray:
    """The cluster of each point, from the best of several k-means fits; no cluster is empty unless points repeat."""

    def distances(centres):
        return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0)

    best = (np.inf, np.zeros(len(points), int))
    for start in range(starts):
        rng = np.random.default_rng([seed, start])
        chosen = [int(rng.choice(len(points), p=weights / weights.sum()))]
        nearest = distances(points[chosen])[:, 0]
        while len(chosen) < min(k, len(points)) and (nearest * weights).sum() > 0:
            chosen.append(int(rng.choice(len(points), p=nearest * weights / (nearest * weights).sum())))
            nearest = np.minimum(nearest, distances(points[chosen[-1:]])[:, 0])
            nearest[chosen] = 0
        centres, labels = points[chosen], None
        for _ in range(rounds):
            far = distances(centres)
            now, cost = far.argmin(1), far.min(1) * weights
            for empty in np.setdiff1d(np.arange(len(centres)), now):
                now[cost.argmax()] = empty
                cost[cost.argmax()] = 0
            if labels is not None and (now == labels).all():
                break
            labels, total = now, np.bincount(now, weights, len(centres))
            sums = np.zeros_like(centres)
            np.add.at(sums, labels, points * weights[:, None])
            centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-300)[:, None], centres)
        cost = (weights * ((points - centres[labels]) ** 2).sum(1)).sum()
        if cost < best[0]:
            best = cost, labels
    return best[1]


def grouped(tracks: DataFrame, dims: int, groups: int = GROUPS, seed: int = 1) -> Groups | None:
    """``tracks`` (``features``) as at most ``groups`` groups; equal vectors are one group if there are few enough."""
    parts = sql_array([f"features[{d}]" for d in range(dims)])
    distinct = tracks.groupBy(parts.alias("features")).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        found = distinct.count()
        if not found:
            return None
        scaler = fit_minmax(distinct, "features", dims)
        if found > groups:
            points = scaler.transform(distinct, "features", "scaled").withColumn("point", array_to_vector("scaled"))
            model = KMeans(k=groups, seed=seed, maxIter=5, initSteps=2, featuresCol="point", predictionCol="near", weightCol="n").fit(points)
            sums = sql_array([f"sum(features[{d}] * n)" for d in range(dims)])
            rows = model.transform(points).groupBy("near").agg(F.sum("n").alias("n"), sums.alias("sums")).collect()
        else:
            rows = distinct.select("n", F.transform("features", lambda x: x * F.col("n")).alias("sums")).collect()
        return Groups(np.array([r["n"] for r in rows], float), np.array([r["sums"] for r in rows], float),
                      np.array(scaler.mins, float), np.array(scaler.maxs, float))
    finally:
        distinct.unpersist()


class GrowingClusters:
    """The clustering stored below ``folder``, one version for each batch it has taken in."""

    def __init__(self, spark: SparkSession, folder: str, dims: int, k: int = 10, groups: int = GROUPS):
        self.spark, self.dims, self.k, self.groups = spark, dims, k, groups
        self.log = VersionLog(spark, folder)

    def update(self, tracks: DataFrame, batch: int) -> bool:
        """Take in ``tracks`` (``features``), the batch numbered ``batch``.

        Batches are numbered in the order they arrive; one that is not above the
        newest number has been taken in before, and changes nothing. Returns
        whether the model changed.
        """
        version, state = self.log.latest()
        if state and batch <= state["batch"]:
            return False
        new = grouped(tracks, self.dims, self.groups)
        while True:
            groups = self._with(state, new)
            if groups is None:
                return False
            stored = {"batch": batch, **{name: getattr(groups, name).tolist() for name in ("sizes", "sums", "low", "high")}}
            stored["clusters"] = weighted_kmeans(groups.scaled(), groups.sizes, self.k, starts=20).tolist()
            if self.log.publish(version + 1, stored):
                return True
            version, state = self.log.latest()
            if batch <= state["batch"]:
                return False

    def _with(self, state: dict, new: Groups | None) -> Groups | None:
        """The stored groups and ``new`` together, merged to the allowed number."""
        if not state or new is None:
            return new
        old = Groups(*(np.array(state[name], float) for name in ("sizes", "sums", "low", "high")))
        both = Groups(np.concatenate([old.sizes, new.sizes]), np.concatenate([old.sums, new.sums]),
                      np.minimum(old.low, new.low), np.maximum(old.high, new.high))
        return both if len(both.sizes) <= self.groups else both.merged(
            weighted_kmeans(both.scaled(), both.sizes, self.groups, rounds=10))

    def clusters(self) -> DataFrame:
        """``cluster, centre, tracks``: each cluster's mean in the features' own units, and how many tracks it counts."""
        state, rows = self.log.latest()[1], []
        if state:
            groups = Groups(*(np.array(state[name], float) for name in ("sizes", "sums", "low", "high"))).merged(np.array(state["clusters"]))
            rows = [(i, centre.tolist(), int(n)) for i, (centre, n) in enumerate(zip(groups.means, groups.sizes))]
        return self.spark.createDataFrame(rows, "cluster int, centre array<double>, tracks long")
