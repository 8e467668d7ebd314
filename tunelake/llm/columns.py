"""Helpers for operators that run NumPy or plain Python over text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.session import ship_package, shuffle_partitions

#: Text bytes that one step of a kernel sees at most; a longer text is a step of its own.
STEP_BYTES = 8 << 20


#: Bytes that a task gets at least and at most, if it is dealt stored data.
LEAST_TASK_BYTES, TASK_BYTES = 4 << 20, 256 << 20


def tasks_for(spark: SparkSession, size: int | None) -> int:
    """How many tasks ``size`` bytes are dealt to: those of a shuffle, if that leaves each a fair share."""
    size = size or 0
    return max(size // TASK_BYTES, min(size // LEAST_TASK_BYTES, shuffle_partitions(spark))) + 1


def in_steps(batches: Iterator[pa.RecordBatch], column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each part stay below ``step_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > step_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``rows`` rows that never cut a value of ``key``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        if size >= rows:
            last = held[-1].column(key)[-1]
            cut = int(np.searchsorted(keys.to_numpy(zero_copy_only=False) != last.as_py(), True))
            if cut < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; null reads as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def append(batch: pa.RecordBatch, keep: list[str], **added: pa.Array) -> pa.RecordBatch:
    """The columns ``keep`` of ``batch`` followed by the given arrays."""
    arrays = [batch.column(name) for name in keep] + list(added.values())
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *added])


def map_text(df: DataFrame, kernel: Callable, schema: str | StructType) -> DataFrame:
    """Run ``kernel`` (an iterator of Arrow batches to another) without a shuffle."""
    ship_package(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents that no classifier learns from (CRC-32 of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled training documents (text, label), repeatable, held-out fold excluded.

    Ids are chosen by hash, so the sample depends only on the labels table. It
    is a bounded side: the join sends the ids to the documents, not the texts
    to the ids.
    """
    known = (labels.select(F.col("doc_id").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .where("label = other").drop("other"))
    total = known.count()
    if total > max_rows:
        share = int(max_rows / total * (1 << 30))
        known = known.where(F.expr(f"pmod(xxhash64(doc_id), {1 << 30}) < {share}"))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")


def broadcast_value(spark: SparkSession, value):
    """Send a model of fixed size to every executor once."""
    return spark.sparkContext.broadcast(value)
