"""Positions and neighbouring values within groups that may be very large.

``row_number() over (partition by key order by ...)`` sends a whole group to
one task. When one key can hold a large share of all rows (one listener with a
huge library, one cluster holding most tracks), that task becomes the job.
Here rows are range-partitioned on ``(key, order)`` instead, so a large group is
cut into several partitions; each piece is numbered locally and the piece
offsets (one small row per piece) are summed and added back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import ensure_checkpoint_dir, shuffle_partitions


def positions_within_groups(
    df: DataFrame,
    keys: list[str],
    order: list,
    out: str = "position",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based (or ``start``-based) position of each row within its
    ``keys`` group, ordered by ``order``. ``keys + order`` must identify a row."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    local = _in_pieces(df, keys, order_cols, "_local", lambda piece: F.row_number().over(piece) - 1, partitions)
    sizes = local.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).filter(
        F.col("_offset") > 0).select(*keys, "_piece", "_offset")
    # Only a group that continues from an earlier partition has a non-zero offset,
    # and at most one group starts each partition that way: offsets has at most
    # ``parts`` rows, so broadcasting it is safe.
    joined = local.join(F.broadcast(offsets), [*keys, "_piece"], "left")
    return joined.withColumn(
        out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(start)).cast("long")
    ).drop("_piece", "_local", "_offset")


def with_previous(df: DataFrame, keys: list[str], order: list[str], column: str, out: str) -> DataFrame:
    """Add ``out``: the value of ``column`` in the row before, within ``keys`` and by ``order``; null in first rows.

    ``column`` holds no nulls, and ``keys + order`` identify a row.
    """
    local = _in_pieces(df, keys, [F.col(o) for o in order], "_before", lambda piece: F.lag(column).over(piece))
    ends = local.groupBy(*keys, "_piece").agg(F.max_by(column, F.struct(*order)).alias("_end"))
    carried = ends.withColumn("_carried", F.lag("_end").over(Window.partitionBy(*keys).orderBy("_piece"))).where(
        "_carried IS NOT NULL").select(*keys, "_piece", "_carried")
    # At most one group goes on from one partition to the next, so this has no more rows than there are partitions.
    joined = local.join(F.broadcast(carried), [*keys, "_piece"], "left")
    return joined.withColumn(out, F.coalesce("_before", "_carried")).drop("_piece", "_before", "_carried")


def _in_pieces(df: DataFrame, keys: list[str], order: list[Column], name: str, value: Callable, partitions: int | None = None) -> DataFrame:
    """Cut groups into range partitions (``_piece``) and add ``value`` of the ordered window over each piece.

    The pieces are written once (a reliable checkpoint in the shared folder), so
    that what is computed for a piece and the rows it is joined to come from the
    same range cut.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(parts, *[F.col(k) for k in keys], *order).withColumn("_piece", F.spark_partition_id())
    ensure_checkpoint_dir(df.sparkSession)
    piece = Window.partitionBy(*keys, "_piece").orderBy(*order)
    return ranged.withColumn(name, value(piece)).checkpoint(eager=True)
