"""Vectors as operators see them: which rows take part, and arrays of them in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and hold only finite numbers."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """The rows that take part as (``vec_id``, ``vector``), and their number of dimensions.

    If lengths differ, the most frequent one (of equals, the larger) takes part.
    Rows without an id do not. Dimensions are 0 if no row is left.
    """
    rows = df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    return rows.where(F.size("vector") == size), size


def matrix(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    """A list column as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.float64)
