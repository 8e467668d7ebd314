"""Packing tokenised documents into sequences of fixed length by minimum bin slack.

A document is cut into full windows and a rest. How many rests there are of
each length is a table of at most one row per length, whatever the size of the
corpus. From it the windows are planned: the longest rest opens a window, and a
subset-sum over a bitset of reachable fills picks the lengths that come closest
to its capacity. The same choice is repeated as often as the counts allow, so
the plan has about as many patterns as there are lengths.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.columns import in_steps, map_text, texts
from tunelake.llm.id_encoder import id_encoder
from tunelake.session import broadcast_if_small, new_run_dir

CAPACITY = 2048


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """Choose from ``counts`` (length to number) the lengths whose sum is the largest up to ``capacity``."""
    every = (1 << capacity + 1) - 1
    reachable, steps = 1, []
    for length in sorted((k for k in counts if k <= capacity), reverse=True):
        left, share = min(counts[length], capacity // length), 1
        while left:
            share = min(share, left)
            steps.append((length, share, reachable))
            reachable |= reachable << length * share & every
            left, share = left - share, share * 2
        if reachable >> capacity & 1:
            break
    fill, chosen = reachable.bit_length() - 1, Counter()
    for length, share, before in reversed(steps):
        if not before >> fill & 1:
            fill -= length * share
            chosen[length] += share
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place the rests of each length into windows.

    Each row (length, from, until, each, window, offset) says: of the pieces of
    that length, those numbered from ``from`` up to ``until`` go, ``each`` to a
    window, into the windows from ``window`` on, the first at ``offset``.
    """
    counts = {length: number for length, number in counts.items() if length and number}
    used: Counter = Counter()
    rows, window = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: n for k, n in counts.items() if n}, capacity - longest) + Counter([longest])
        counts[longest] += 1
        times = min(counts[length] // number for length, number in chosen.items())
        offset = 0
        for length, number in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + number * times, number, window, offset))
            used[length] += number * times
            offset += length * number
            counts[length] -= number * times
            if not counts[length]:
                del counts[length]
        window += times
    return rows


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Cut each document's ids into full windows and a rest.

    ``task`` and ``place`` number the pieces of each length within a task.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"] + ["ids"] * with_ids

    def kernel(batches):
        encoder, task, seen = id_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_steps(batches, "text"):
            row, out, held = [], [], []
            for i, text in enumerate(texts(batch, "text")):
                ids = encoder.encode(text).tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    row.append(i)
                    out.append((start, length, zlib.crc32(part), total, task, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        held.append(part)
            columns = [pa.array(column, pa.int64()) for column in zip(*out)] + [pa.array(held, pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *columns], names=names)

    return map_text(docs.select("doc_id", "text"), kernel,
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long,"
                    " doc_tokens long, task long, place long" + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, and, if
    asked for, the ``ids`` themselves (see ``sequences``). Sequences have no gaps. Null and empty texts are packed as ``end_id`` alone. Each
    input row is packed by itself, repeated rows included; other columns are
    neither read nor returned.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "pieces")
    cut = document_pieces(docs, vocabulary, end_id, capacity, with_ids)
    cut.write.parquet(path)
    pieces = spark.read.schema(cut.schema).parquet(path)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_windows(counts, capacity),
                                 "length long, low long, high long, each long, window long, shift long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # A row for each task and length that it met: if that is little, the pieces need no shuffle.
    numbered = pieces.join(broadcast_if_small(per_task, 1_000_000), ["length", "task"]).withColumn("number", F.col("earlier") + F.col("place"))
    # The plan has a few rows per possible length, however large the corpus is.
    placed = numbered.join(F.broadcast(plan), "length").where("number >= low and number < high")
    within = F.col("number") - F.col("low")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("window") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("shift") + within % F.col("each") * F.col("length")).alias("offset"), *["ids"] * with_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` (little-endian 32-bit) of every sequence, from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # a sequence is no longer than the capacity
    joined = F.aggregate(parts, F.lit(b""), lambda held, part: F.concat(held, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
