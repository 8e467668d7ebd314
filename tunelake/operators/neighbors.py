"""Approximate nearest tracks by Euclidean distance.

1. Identical vectors are collapsed first, so a large group of copies becomes one
   row (its members are kept as a short list of the lowest ids, enough to fill n).
2. A few times over, all vectors are sorted along a space-filling curve, each
   time through other axes, and compared within tiles of neighbours on the curve.
3. Neighbours of neighbours are likely neighbours: each round of refinement
   compares every vector with those of its neighbours and keeps the nearest.
   Vectors travel once for each link, not for each pair, and pairs that are no
   nearer than the neighbours already found go no further.
4. Results are expanded back to tracks: other copies of the seed's own vector
   first (distance 0), then members of the nearest other vectors.

No index is fitted and tiles have a fixed size wherever the vectors lie, so the
work per vector does not depend on how many there are or how they crowd.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import new_run_dir, ship_package

#: Bits of a place on the curve.
CURVE_BITS = 60
#: Tiles that one task compares. Vectors at the ends of its stretch of the curve miss neighbours beyond them.
TASK_TILES = 32


def curve_places(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray, turn: int) -> np.ndarray:
    """The place of each vector on a Z-order curve through axes that ``turn`` chooses."""
    rng = np.random.default_rng(turn)
    axes, _ = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))
    shown = ((x - mean) / deviation @ axes)[:, :CURVE_BITS]
    bits = min(16, CURVE_BITS // shown.shape[1])
    shift = rng.uniform(-0.125, 0.125, shown.shape[1])
    cells = (np.clip((shown + 2) / 4 + shift, 0, 1 - 1e-9) * (1 << bits)).astype(np.int64)
    places = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for column in cells.T:
            places = places << 1 | column >> bit & 1
    return places


def nearest_in_tile(ids: np.ndarray, x: np.ndarray, n: int) -> pd.DataFrame:
    """The n nearest others of every vector of a tile: ``qid, vid, d2``."""
    n = min(n, len(ids) - 1)
    norms = (x * x).sum(axis=1)
    distances = norms[:, None] + norms - 2 * x @ x.T
    np.fill_diagonal(distances, np.inf)
    near = np.argpartition(distances, n - 1, axis=1)[:, :n] if n else np.zeros((len(ids), 0), int)
    exact = ((x[:, None] - x[near]) ** 2).sum(axis=2)
    return pd.DataFrame({"qid": np.repeat(ids, n), "vid": ids[near].ravel(), "d2": exact.ravel()})


def _sorted_pass(vectors: DataFrame, mean: np.ndarray, deviation: np.ndarray, turn: int, tile: int, n: int,
                 tasks: int) -> DataFrame:
    """Compare all vectors with those beside them on one curve."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(place=curve_places(np.stack(batch["v"]), mean, deviation, turn))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = tile // 2
        before = rest = None  # each half tile is compared with itself and the one before
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= half:
                part, rest = rest.iloc[:half], rest.iloc[half:]
                yield tile_of(before, part)
                before = part
        if rest is not None and len(rest):
            yield tile_of(before, rest)

    def tile_of(before: pd.DataFrame | None, part: pd.DataFrame) -> pd.DataFrame:
        both = part if before is None else pd.concat([before, part])
        return nearest_in_tile(both["vid"].to_numpy(), np.stack(both["v"]), n)

    placed = vectors.mapInPandas(place, "vid long, v array<double>, place long")
    ranged = placed.repartitionByRange(tasks, "place", "vid")
    return ranged.sortWithinPartitions("place", "vid").mapInPandas(compare, "qid long, vid long, d2 double")


def _nearest(pairs: DataFrame, n: int) -> DataFrame:
    """The n nearest of each query; a pair found several times counts once."""
    order = Window.partitionBy("qid").orderBy("d2", "vid")
    once = pairs.repartition("qid").groupBy("qid", "vid").agg(F.min("d2").alias("d2"))
    return once.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= n).drop("_r")


def _neighbours_of_neighbours(near: DataFrame, groups: DataFrame, n: int) -> DataFrame:
    """``qid, vid, d2`` of vectors near to those that ``near`` links with a query, unless all its n are nearer."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            qid, limit = (batch.column(i).to_numpy() for i in (0, 1))
            v = batch.column(2).flatten().to_numpy().reshape(len(qid), -1)
            link = np.repeat(np.arange(len(qid)), batch.column(3).value_lengths().to_numpy())
            around = batch.column(3).flatten()
            vid, other = around.field("vid").to_numpy(), around.field("v").flatten().to_numpy().reshape(len(link), -1)
            d2 = ((v[link] - other) ** 2).sum(axis=1)
            kept = (d2 <= limit[link]) & (vid != qid[link])
            yield pa.RecordBatch.from_arrays([pa.array(qid[link][kept]), pa.array(vid[kept]), pa.array(d2[kept])], names=["qid", "vid", "d2"])

    forward = near.select("qid", F.col("vid").alias("via"))
    links = forward.unionByName(forward.select(F.col("via").alias("qid"), F.col("qid").alias("via"))).distinct()
    limits = near.groupBy("qid").agg(F.when(F.count(F.lit(1)) == n, F.max("d2")).otherwise(float("inf")).alias("limit"))
    asked = limits.join(groups.withColumnRenamed("vid", "qid"), "qid")
    # A vector stands beside itself, as a reversed link is a candidate too.
    beside = near.select(F.col("qid").alias("via"), "vid").join(groups, "vid")
    beside = beside.unionByName(groups.select(F.col("vid").alias("via"), "vid", "v"))
    around = beside.groupBy("via").agg(F.collect_list(F.struct("vid", "v")).alias("around"))
    return links.join(asked, "qid").join(around, "via").select("qid", "limit", "v", "around").mapInArrow(
        measure, "qid long, vid long, d2 double")


def approximate_neighbors(points: DataFrame, col: str = "scaled", n: int = 10, tile: int = 512,
                          passes: int = 4, rounds: int = 2) -> DataFrame:
    """``seed_id, rank, track_id, distance`` for up to n other tracks per track.

    ``points`` is read several times: pass a stored table. More ``passes`` or
    ``rounds`` find more of the true neighbours.
    """
    spark = points.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "neighbours")
    tracks = points.select("track_id", F.col(col).cast("array<double>").alias("v"))
    # One row per distinct vector, with its lowest n + 1 member ids (enough for any seed).
    tracks.groupBy("v").agg(F.min("track_id").alias("vid")).write.parquet(f"{work}/vectors")
    groups = spark.read.parquet(f"{work}/vectors").select("vid", "v")
    lowest = Window.partitionBy("v").orderBy("track_id")
    member_ids = (
        tracks.withColumn("_r", F.row_number().over(lowest)).filter(F.col("_r") <= n + 1)
        .join(groups, "v")
        .select("vid", "track_id")
    )
    spread = groups.select(F.posexplode("v").alias("d", "x")).groupBy("d").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation")).orderBy("d").collect()
    mean = np.array([r["mean"] for r in spread])
    deviation = np.array([r["deviation"] or 1.0 for r in spread])
    tasks = max(1, math.ceil(groups.count() / (TASK_TILES * tile)))
    found = _sorted_pass(groups, mean, deviation, 0, tile, n, tasks)
    for turn in range(1, passes):
        found = found.unionByName(_sorted_pass(groups, mean, deviation, turn, tile, n, tasks))
    _nearest(found, n).write.parquet(f"{work}/round-0")
    near_vectors = spark.read.parquet(f"{work}/round-0")
    for number in range(1, rounds + 1):
        nearer = _neighbours_of_neighbours(near_vectors, groups, n).unionByName(near_vectors)
        _nearest(nearer, n).write.parquet(f"{work}/round-{number}")
        near_vectors = spark.read.parquet(f"{work}/round-{number}")
    # Candidate tracks per query vector: its own other copies at distance 0, then members of near vectors.
    own = member_ids.select(F.col("vid").alias("qid"), "track_id", F.lit(0.0).alias("d2"))
    others = near_vectors.join(member_ids, "vid").select("qid", "track_id", "d2")
    candidates = own.unionByName(others)
    seeds = tracks.join(groups.select("vid", "v"), "v").select(F.col("track_id").alias("seed_id"),
                                                                F.col("vid").alias("qid"))
    ranked = (
        seeds.join(candidates, "qid")
        .filter(F.col("track_id") != F.col("seed_id"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("seed_id").orderBy("d2", "track_id")))
        .filter(F.col("rank") <= n)
    )
    return ranked.select("seed_id", F.col("rank").cast("int").alias("rank"), "track_id",
                         F.sqrt("d2").alias("distance"))
