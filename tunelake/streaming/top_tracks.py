"""Each day's most played tracks, kept up to date while plays stream in.

Two tables outlive a micro-batch: plays per day and track, and which records
have been counted, as a bitmap for every 32,768 offsets of a topic partition.
Both change at once, so a record counts once however often it is delivered, and
a late one still counts on its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.operators.listening import utc_day, with_track_id
from tunelake.sources.versions import MergedTables
from tunelake.streaming.batches import read_batches, run_available, write_batch
from tunelake.streaming.plays import decoded_plays, distinct_records, read_play_stream

COUNTS = "day date, track_id long, plays long"
COUNTED = "topic string, partition int, block long, offsets binary"
RANKING = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rank", T.IntegerType()),
    T.StructField("track_id", T.LongType()), T.StructField("plays", T.LongType()),
])
RECORD_BLOCK = ["topic", "partition", "block"]


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "track_id").agg(F.sum("plays").alias("plays"))


def united(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*RECORD_BLOCK).agg(F.bitmap_or_agg("offsets").alias("offsets"))


def not_yet_counted(records: DataFrame, counted: DataFrame) -> DataFrame:
    """Records (with ``block`` and ``place`` of their offset) that no bitmap of ``counted`` holds."""
    byte = F.conv(F.hex(F.expr("substring(offsets, CAST(place DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    known = F.expr("shiftright(byte, CAST(place % 8 AS INT)) & 1")
    return records.join(counted, RECORD_BLOCK, "left").withColumn("byte", byte).where(
        F.col("offsets").isNull() | (known == 0)).drop("offsets", "byte")


def top_tracks(counts: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("day").orderBy(F.desc("plays"), "track_id")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("day", "rank", "track_id", "plays")


def daily_top_tracks(spark: SparkSession, source: str, out_dir: str, checkpoint: str, n: int = 10, **read_options) -> DataFrame:
    """Count streamed plays by UTC day and track; returns ``day, rank, track_id, plays``.

    After each micro-batch, the rankings of the days it touched are written to
    ``ranking``; a day's newest one holds. One stream at a time may use ``out_dir``.
    """
    tables = MergedTables(spark, f"{out_dir}/counts", {"counts": (COUNTS, summed), "counted": (COUNTED, united)})

    def handle(batch: DataFrame, batch_id: int) -> None:
        plays = distinct_records(with_track_id(decoded_plays(batch))).select(
            "topic", "partition", F.bitmap_bucket_number("offset").alias("block"), F.bitmap_bit_position("offset").alias("place"),
            utc_day("timestamp").alias("day"), "track_id").persist()
        new = not_yet_counted(plays, tables.read("counted")).persist()
        tables.merge(counts=new.select("day", "track_id", F.lit(1).cast("long").alias("plays")),
                     counted=new.groupBy(*RECORD_BLOCK).agg(F.bitmap_construct_agg("place").alias("offsets")))
        # Days of all the batch's records: a batch that is run again finds them counted, and writes the same ranking.
        touched = tables.read("counts").join(plays.select("day").distinct(), "day", "left_semi")
        write_batch(top_tracks(touched, n), out_dir, "ranking", batch_id)
        new.unpersist()
        plays.unpersist()

    run_available(read_play_stream(spark, source, **read_options), handle, checkpoint)
    rankings = read_batches(spark, out_dir, "ranking", RANKING)
    newest = rankings.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return rankings.join(newest, ["day", "batch_id"], "left_semi").select("day", "rank", "track_id", "plays")
