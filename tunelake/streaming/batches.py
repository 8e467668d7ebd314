"""Micro-batch plumbing shared by the stream jobs.

Each micro-batch writes its outputs below ``<out>/<name>/batch_id=<id>`` with
overwrite: when a query restarts from its checkpoint and replays a batch, the
replay replaces that batch's folder, so no record is stored twice. Reading
``<out>/<name>`` sees every batch (``batch_id`` becomes a column), and the
current state is reduced from it on read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def batch_path(out_dir: str, name: str, batch_id: int) -> str:
    return f"{out_dir}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out_dir, name, batch_id))


def read_batches(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """All batches written under ``name``; an empty table when none were written."""
    from pyspark.sql.types import LongType, StructField

    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(f"{out_dir}/{name}")
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``, so running again resumes where the last
    run stopped and only new input is processed.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
