"""Approximate neighbours against an exhaustive search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunelake.operators.neighbors import _neighbours_of_neighbours, approximate_neighbors


def test_recall_and_true_distances(spark):
    rng = np.random.default_rng(11)
    x = rng.random((600, 4))
    x[100:160] = x[100]  # a group of identical vectors
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "track_id long, scaled array<double>")
    got = approximate_neighbors(df, "scaled", 10, tile=64).collect()
    by_seed = {}
    for r in got:
        by_seed.setdefault(r["seed_id"], []).append(r)
    hits, total = 0, 0
    for s, recs in by_seed.items():
        d = np.sqrt(((x - x[s]) ** 2).sum(axis=1))
        d[s] = np.inf
        kth = np.sort(d)[9]
        assert sorted(r["rank"] for r in recs) == list(range(1, len(recs) + 1))
        for r in recs:
            assert r["track_id"] != s
            assert abs(r["distance"] - d[r["track_id"]]) < 1e-9
            hits += d[r["track_id"]] <= kth + 1e-12
            total += 1
    assert len(by_seed) == 600
    assert hits / total >= 0.9


def test_fewer_tracks_than_neighbours(spark):
    rows = [(i, [float(i), 0.0]) for i in range(5)]
    df = spark.createDataFrame(rows, "track_id long, scaled array<double>")
    got = {(r["seed_id"], r["rank"]): r["track_id"] for r in approximate_neighbors(df, "scaled", 2).collect()}
    assert got[(0, 1)] == 1 and got[(0, 2)] == 2 and got[(4, 1)] == 3 and len(got) == 10
    one = df.where("track_id = 3")
    assert approximate_neighbors(one, "scaled", 2).count() == 0
    assert approximate_neighbors(df.limit(0), "scaled", 2).count() == 0


@pytest.mark.parametrize("size", [2_000, 16_000])
def test_recall_on_uniform_vectors(spark, scratch, size):
    x = np.random.default_rng(5).random((size, 10))
    rows = pd.DataFrame({"track_id": np.arange(size), "scaled": x.tolist()})
    spark.createDataFrame(rows, "track_id long, scaled array<double>").write.parquet(scratch)
    asked = list(range(0, size, size // 200))
    got = approximate_neighbors(spark.read.parquet(scratch), "scaled", 10).where(F.col("seed_id").isin(asked)).collect()
    limits = {s: np.sort(((x - x[s]) ** 2).sum(axis=1))[10] ** 0.5 for s in asked}
    assert sum(r["distance"] <= limits[r["seed_id"]] + 1e-12 for r in got) >= 0.9 * 10 * len(asked)


def test_refinement_passes_on_only_pairs_that_can_count(spark):
    """On a line, 0 knows 4 alone; 4 knows 3, and 9 knows 4."""
    groups = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(10)], "vid long, v array<double>")
    near = spark.createDataFrame([(0, 4, 16.0), (4, 3, 1.0), (9, 4, 25.0)], "qid long, vid long, d2 double")
    got = {tuple(r) for r in _neighbours_of_neighbours(near, groups, 1).collect()}
    assert got == {(0, 4, 16.0), (0, 3, 9.0), (4, 3, 1.0), (9, 4, 25.0)}
