"""Listening sessions, kept up to date while plays stream in, however late.

Plays are reduced to slots as long as the pause that ends a session. All plays
of one slot belong together, so a slot needs only its first and last instant
and its number of plays, and slots merge by plain aggregation in any order. A
listener has at most one slot for each half hour, however much they play, so
sessions are found in one window per listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources.versions import MergedTables
from tunelake.streaming.batches import read_batches, run_available, write_batch
from tunelake.streaming.plays import decoded_plays, distinct_records, read_play_stream
from tunelake.streaming.top_tracks import COUNTED, RECORD_BLOCK, not_yet_counted, united

SLOTS = "email string, slot long, first timestamp, last timestamp, plays long"
SONGS = "email string, slot long, song string"
SESSIONS = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("plays", T.LongType()), T.StructField("songs", T.LongType()),
])


def merged_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("email", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays"))


def with_session(slots: DataFrame, pause_minutes: int) -> DataFrame:
    """Add ``session_start`` to each slot: the first instant of the session it belongs to."""
    history = Window.partitionBy("email").orderBy("slot")
    starts = F.col("before").isNull() | (F.unix_micros("first") - F.unix_micros("before") > pause_minutes * 60_000_000)
    return slots.withColumn("before", F.lag("last").over(history)).withColumn(
        "session_start", F.last(F.when(starts, F.col("first")), ignorenulls=True).over(history)).drop("before")


def sessions_of(slots: DataFrame, songs: DataFrame) -> DataFrame:
    """``email, session_start, session_end, plays, songs`` from slots with their session and the songs of each slot."""
    key = ["email", "session_start"]
    heard = songs.join(slots.select("email", "slot", "session_start"), ["email", "slot"]).select(*key, "song").distinct()
    return slots.groupBy(*key).agg(F.max("last").alias("session_end"), F.sum("plays").alias("plays")).join(
        heard.groupBy(*key).agg(F.count(F.lit(1)).alias("songs")), key)


def newest_sessions(written: DataFrame) -> DataFrame:
    """The sessions that hold, of all that were ever written (with ``batch_id``).

    Sessions only grow or join, so one that lies within another of its listener
    is an earlier state of it.
    """
    longest = written.groupBy("email", "session_start").agg(
        F.max_by(F.struct("session_end", "plays", "songs"), F.struct("session_end", "batch_id")).alias("s")).select("email", "session_start", "s.*")
    earlier = Window.partitionBy("email").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    reached = longest.withColumn("reached", F.max("session_end").over(earlier))
    return reached.where("reached IS NULL OR session_start > reached").drop("reached")


def listening_sessions(spark: SparkSession, source: str, out_dir: str, checkpoint: str, pause_minutes: int = 30,
                       **read_options) -> DataFrame:
    """Group each listener's streamed plays into sessions that a pause of more than ``pause_minutes`` ends.

    Returns ``email, session_start, session_end, plays, songs``. After each
    micro-batch, the sessions it changed are written to ``sessions``; a session
    replaces the earlier ones of its listener that lie within it. A record
    counts once however often it is delivered. One stream at a time may use
    ``out_dir``, always with the same pause.
    """
    tables = MergedTables(spark, f"{out_dir}/plays", {
        "slots": (SLOTS, merged_slots), "songs": (SONGS, DataFrame.distinct), "counted": (COUNTED, united)})
    slot = F.floor(F.unix_micros("timestamp") / F.lit(pause_minutes * 60_000_000))

    def handle(batch: DataFrame, batch_id: int) -> None:
        plays = distinct_records(decoded_plays(batch)).select(
            "topic", "partition", F.bitmap_bucket_number("offset").alias("block"), F.bitmap_bit_position("offset").alias("place"),
            "email", slot.alias("slot"), "song", "timestamp").persist()
        new = not_yet_counted(plays, tables.read("counted")).persist()
        tables.merge(
            slots=new.select("email", "slot", F.col("timestamp").alias("first"), F.col("timestamp").alias("last"), F.lit(1).cast("long").alias("plays")),
            songs=new.select("email", "slot", "song"),
            counted=new.groupBy(*RECORD_BLOCK).agg(F.bitmap_construct_agg("place").alias("offsets")))
        # Slots of all the batch's records: a batch that is run again finds them counted, and writes the same sessions.
        touched = plays.select("email", "slot").distinct().persist()
        slots = with_session(tables.read("slots").join(touched.select("email").distinct(), "email", "left_semi"), pause_minutes)
        changed = slots.join(touched, ["email", "slot"], "left_semi").select("email", "session_start").distinct()
        write_batch(sessions_of(slots.join(changed, ["email", "session_start"], "left_semi"), tables.read("songs")), out_dir, "sessions", batch_id)
        for used in (touched, new, plays):
            used.unpersist()

    run_available(read_play_stream(spark, source, **read_options), handle, checkpoint)
    return newest_sessions(read_batches(spark, out_dir, "sessions", SESSIONS))
