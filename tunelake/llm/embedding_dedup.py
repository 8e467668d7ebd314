"""Near-duplicate embeddings by products of int8 tiles with error bounds.

Vectors that fall on the same sides of some random hyperplanes share a cell, and
as many independent cells are used as it takes for a pair at the threshold to
meet almost surely. Inside a cell all pairs are compared as products of int8
vectors. The quantisation error of each vector is known, so it is certain for
most pairs on which side of the threshold they lie; the others are computed
again in full precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.columns import map_text, whole_groups
from tunelake.llm.components import LinkFold, connected_components
from tunelake.llm.vectors import matrix, usable, usable_vectors
from tunelake.session import broadcast_if_small, new_run_dir

#: Rows that a cell should hold, on average; the number of hyperplanes follows from it.
CELL = 1_000
#: Rows of one cell that are compared in one piece; larger cells are cut into pairs of pieces.
PIECE = 8_192
#: Rows of a tile.
TILE = 512
#: Vector components that a task holds at a time (about).
COMPONENTS = 8_000_000


def cells_needed(rows: int, threshold: float, missed: float) -> tuple[int, int]:
    """Hyperplanes per cell, and tables, so that a pair at the threshold is missed with chance ``missed``."""
    planes = max(1, math.ceil(math.log2(max(2, rows / CELL))))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log1p(-together)) if together < 1 else 1


def cell_codes(vectors: np.ndarray, planes: int, tables: int, seed: int = 11) -> np.ndarray:
    """Each vector's cell in every table.

    Vectors and planes are rounded to whole numbers whose products add up
    exactly, so a vector has the same cells in whatever company it is computed.
    """
    directions = np.rint(np.random.default_rng(seed).standard_normal((planes * tables, vectors.shape[1])).T * (1 << 10))
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    sides = np.rint(np.ldexp(vectors, 20 - exponent)) @ directions > 0
    return (sides.reshape(-1, tables, planes) @ (1 << np.arange(planes))).astype(np.int64)


def tile_links(vectors: np.ndarray, threshold: float):
    """Positions ``i < j`` of all pairs with a cosine of at least ``threshold``, tile by tile.

    With ``x = s q + e`` for the int8 vector ``q``, the cosine differs from the
    scaled int8 product by at most ``|e1| |s2 q2| + |e2| (|s1 q1| + |e1|)``.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    error = np.linalg.norm(unit - whole * scale, axis=1) + 1e-12
    size = np.linalg.norm(whole * scale, axis=1)
    # Sums of int8 products are exact in single precision up to 2^24, which BLAS multiplies fastest.
    exact = np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64
    factors = whole.astype(exact)
    for start in range(0, len(unit), TILE):
        rows = slice(start, start + TILE)
        near = (factors[rows] @ factors[start:].T) * (scale[rows] * scale[start:].T)
        bound = error[rows, None] * size[None, start:] + (size + error)[rows, None] * error[None, start:]
        i, j = np.nonzero(near + bound >= threshold - 1e-6)
        ahead = j > i
        i, j = i[ahead], j[ahead]
        unsure = np.flatnonzero(near[i, j] - bound[i, j] < threshold + 1e-6)
        linked = np.ones(len(i), bool)
        for part in range(0, len(unsure), 1 << 16):
            some = unsure[part : part + (1 << 16)]
            a, b = vectors[start + i[some]], vectors[start + j[some]]
            cosine = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
            linked[some] = cosine >= threshold
        yield start + i[linked], start + j[linked]


def cell_links(units: DataFrame, dimensions: int, threshold: float, planes: int) -> DataFrame:
    """Per unit and row, the copies it links to (``links``) and a row of its component (``root``).

    A pair that shares several cells counts in the first of them only. In units
    of two pieces only pairs across the pieces count.
    """

    def compare(batches):
        for table in whole_groups(batches, "unit", max(1, COMPONENTS // dimensions)):
            unit, ids, copies = (table[c].to_numpy() for c in ("unit", "vec_id", "copies"))
            place, piece, cross = (table[c].to_numpy() for c in ("place", "piece", "cross"))
            vectors = matrix(table["vector"], dimensions)
            codes = cell_codes(vectors, planes, int(place.max()) + 1)
            edges = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] + 1))
            for start, end in zip(edges, edges[1:]):
                if end - start < 2:
                    continue
                own, links, count = codes[start:end, : place[start]], LinkFold(end - start), np.zeros(end - start)
                for a, b in tile_links(vectors[start:end], threshold):
                    links.add(a, b)
                    if cross[start]:
                        apart = piece[start + a] != piece[start + b]
                        a, b = a[apart], b[apart]
                    new = np.ones(len(a), bool)
                    for earlier in own.T:
                        new &= earlier[a] != earlier[b]
                    a, b = a[new], b[new]
                    count += np.bincount(a, weights=copies[start + b], minlength=end - start)
                    count += np.bincount(b, weights=copies[start + a], minlength=end - start)
                root = links.fold()
                told = np.flatnonzero((count > 0) | (root != np.arange(end - start)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start + told]), pa.array(count[told].astype(np.int64)), pa.array(ids[start + root[told]])],
                    names=["vec_id", "links", "root"])

    return map_text(units.repartition("unit").sortWithinPartitions("unit"), compare, "vec_id long, links long, root long")


def near_duplicate_embeddings(data: DataFrame, threshold: float = 0.9, missed: float = 1e-6,
                              id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and name their components.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (it is its own component's name), one
    row per input row. No link below the threshold is returned; one at the
    threshold is missed with a chance of ``missed`` at most, closer ones with
    far less. Equal vectors are compared once and counted as often as they
    occur. Null, empty and zero vectors, vectors with null or non-finite
    components or of another length than most, and rows without an id link with
    nothing and name themselves.
    """
    spark = data.sparkSession
    every = data.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    rows, dimensions = usable_vectors(data, id_column, vector_column)
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
             F.col("vec_id").isNotNull().alias("kept")]
    if not dimensions:
        return every.select("vec_id", *alone)
    folder = new_run_dir(spark, "embeddings")
    nodes = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    planes, tables = cells_needed(nodes.count(), threshold, missed)

    def hashed(batches):
        for batch in batches:
            if batch.num_rows:
                codes = cell_codes(matrix(batch.column("vector"), dimensions), planes, tables)
                own = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, tables), pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, own], names=[*batch.schema.names, "codes"])

    kind = nodes.schema["vector"].dataType.simpleString()
    coded = map_text(nodes, hashed, f"vector {kind}, vec_id long, copies long, codes array<long>")
    placed = (coded.select("*", F.posexplode("codes").alias("place", "code"))
              .withColumn("key", F.xxhash64("place", "code")))
    crowded = (placed.groupBy("key").count().where(F.col("count") > PIECE)
               .select("key", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")))
    placed = (placed.join(broadcast_if_small(crowded, 100_000), "key", "left")
              .withColumn("piece", F.expr("cast(pmod(xxhash64(vec_id), coalesce(pieces, 1)) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, coalesce(pieces, 1) - 1)"))))
    units = placed.select(F.expr("xxhash64(key, least(piece, other), greatest(piece, other))").alias("unit"),
                          "vec_id", "copies", "place", "piece", F.expr("piece <> other").alias("cross"), "vector")
    found = cell_links(units, dimensions, threshold, planes)
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (nodes.join(links, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "vec_id").alias("component_id")))
    linked = rows.join(named, "vector").select("vec_id", "n_links", "component_id",
                                               (F.col("vec_id") == F.col("component_id")).alias("kept"))
    takes_part = F.col("vec_id").isNotNull() & usable(F.col("vector")) & (F.size("vector") == dimensions)
    return linked.unionByName(every.where(~takes_part).select("vec_id", *alone))
