"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table of the index projects vectors onto a few normal random directions and
cuts each projection into cells; cells of all directions form a bucket. A query
visits its own bucket and then perturbed ones, in the order in which they are
likely to hold its neighbours (by the distances to the crossed cell borders).
Buckets meet their queries in shared tasks, which rerank by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.columns import map_text, whole_groups
from tunelake.llm.vectors import matrix, usable_vectors
from tunelake.session import broadcast_if_small, new_run_dir

#: Rows of one bucket, and queries that visit it, that meet in one piece.
PIECE, QUERIES = 20_000, 2_000
#: Vector components that a task holds at a time (about).
COMPONENTS = 8_000_000


@dataclass(frozen=True)
class StableHash:
    """Size of the index. ``width`` is the cell width in standard deviations of the data."""

    tables: int = 6
    projections: int = 6
    width: float = 2.0
    probes: int = 40
    seed: int = 7

    def places(self, vectors: np.ndarray, table: int, spread: float) -> np.ndarray:
        """Each vector's place in every projection, in cells."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((vectors.shape[1], self.projections))
        return vectors @ directions / (self.width * spread) + rng.random(self.projections)

    def keys(self, cells: np.ndarray, table: int) -> np.ndarray:
        """One number per bucket (a hash of its cells and its table)."""
        key = np.full(cells.shape[:-1], table + 1, np.uint64)
        for j in range(self.projections):
            key = (key ^ cells[..., j].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key.view(np.int64)

    def visits(self, places: np.ndarray, table: int) -> np.ndarray:
        """For each query, the buckets it visits, likeliest first."""
        moves = np.array(list(product((0, 1, -1), repeat=self.projections)))
        cells = np.floor(places)
        inside = places - cells
        cost = ((1 - inside) ** 2) @ (moves == 1).T + (inside**2) @ (moves == -1).T
        best = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
        return self.keys(cells[:, None, :] + moves[best], table)


def nearest_in_groups(units: DataFrame, dimensions: int, k: int) -> DataFrame:
    """In every unit, each query's ``k`` nearest rows by Euclidean distance in double precision."""

    def compare(batches):
        for table in whole_groups(batches, "unit", max(1, COMPONENTS // dimensions)):
            unit, ids = table["unit"].to_numpy(), table["vec_id"].to_numpy()
            is_query, vectors = table["is_query"].to_numpy(), matrix(table["vector"], dimensions)
            edges = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] + 1))
            for start, end in zip(edges, edges[1:]):
                asks, rows = start + np.flatnonzero(is_query[start:end]), start + np.flatnonzero(~is_query[start:end])
                if not len(asks) or not len(rows):
                    continue
                held = vectors[rows]
                for ask in asks:
                    distance = np.sqrt(((held - vectors[ask]) ** 2).sum(axis=1))
                    distance[ids[rows] == ids[ask]] = np.inf
                    if len(rows) > k:
                        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
                    else:
                        near = np.arange(len(rows))
                    near = near[np.lexsort((ids[rows[near]], distance[near]))][:k]
                    near = near[np.isfinite(distance[near])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), ids[ask])), pa.array(ids[rows[near]]), pa.array(distance[near])],
                        names=["query_id", "vec_id", "score"])

    return map_text(units.repartition("unit").sortWithinPartitions("unit"), compare, "query_id long, vec_id long, score double")


def nearest_neighbors(data: DataFrame, queries: DataFrame, k: int = 10, index: StableHash = StableHash(),
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest rows of ``data`` among those that the index finds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance), nearest first, ties to the smaller id. A row with the query's own
    id is no candidate. Null, empty and zero vectors, vectors with null or
    non-finite components or of another length than most, and rows without an
    id take no part. Of equal vectors only the ``k + 1`` smallest ids can be
    answers, so larger groups shrink to them before anything is compared.
    Repeated rows count once. A query that finds fewer than ``k`` rows in its
    buckets is compared with all rows, in pieces.
    """
    spark = data.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows, dimensions = usable_vectors(data, id_column, vector_column)
    if not dimensions:
        return spark.createDataFrame([], schema)
    asked = (queries.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
             .join(rows.select("vec_id").distinct(), "vec_id", "left_semi"))
    asked, _ = usable_vectors(asked, "vec_id", "vector")
    asked = asked.where(F.size("vector") == dimensions).dropDuplicates(["vec_id"])
    order = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.distinct().withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")
    folder = new_run_dir(spark, "neighbors")
    rows.write.parquet(f"{folder}/rows")
    asked.write.parquet(f"{folder}/queries")
    rows, asked = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/queries")
    moments = rows.select(F.posexplode("vector").alias("j", "x")).groupBy("j").agg(F.var_pop("x").alias("v")).agg(F.sum("v")).first()
    spread = float(np.sqrt(moments[0])) or 1.0
    kind = rows.schema["vector"].dataType.simpleString()

    def hashed(is_query: bool):
        def kernel(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = matrix(batch.column("vector"), dimensions)
                for table in range(index.tables):
                    places = index.places(vectors, table, spread)
                    keys = index.visits(places, table) if is_query else index.keys(np.floor(places), table)[:, None]
                    row = pa.array(np.repeat(np.arange(len(vectors)), keys.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), batch.column("vec_id").take(row), batch.column("vector").take(row)],
                        names=["key", "vec_id", "vector"])
        return kernel

    held = map_text(rows, hashed(False), f"key long, vec_id long, vector {kind}")
    visited = map_text(asked, hashed(True), f"key long, vec_id long, vector {kind}")
    pieces = (map_text(rows, hashed(False), f"key long, vec_id long, vector {kind}").groupBy("key").count()
              .select("key", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")).where("pieces > 1"))
    asks = visited.groupBy("key").count().select("key", F.ceil(F.col("count") / QUERIES).cast("int").alias("shares")).where("shares > 1")
    crowded = broadcast_if_small(pieces.join(asks, "key", "full"), 1_000_000)
    units = _units(held.join(crowded, "key", "left"), visited.join(crowded, "key", "left"))
    found = nearest_in_groups(units, dimensions, k)
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").distinct()

    short = asked.join(found.groupBy("query_id").count().where(F.col("count") >= k),
                       asked["vec_id"] == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        everywhere = [F.lit(0).alias("key"), "*", F.lit(-(-rows.count() // PIECE)).alias("pieces"),
                      F.lit(-(-short.count() // QUERIES)).alias("shares")]
        units = _units(rows.select(everywhere), short.select(everywhere))
        found = found.unionByName(nearest_in_groups(units, dimensions, k)).distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _units(held: DataFrame, visited: DataFrame) -> DataFrame:
    """Cut a bucket's rows into ``pieces`` and its queries into ``shares``; each piece meets each share in a unit of its own."""
    pieces, shares = (F.coalesce(name, F.lit(1)).cast("long") for name in ("pieces", "shares"))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    held = held.withColumn("piece", own(pieces)).withColumn("share", every(shares)).withColumn("is_query", F.lit(False))
    visited = visited.withColumn("share", own(shares)).withColumn("piece", every(pieces)).withColumn("is_query", F.lit(True))
    columns = [F.xxhash64("key", "piece", "share").alias("unit"), "vec_id", "is_query", "vector"]
    return held.select(columns).unionByName(visited.select(columns))
