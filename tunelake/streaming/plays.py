"""The play topic: decoding records and the stream jobs that consume it.

A record's key is the listener email and its value the played file name, both
as UTF-8 bytes. Decoding is row-local and works the same on a batch read of an
exported log and on a streaming read; records that do not decode go to a
rejects output instead of stopping the consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions import parsing as P
from tunelake.operators.recommend import cluster_top_n, first_document_per_email, recommend_beside_owned
from tunelake.schemas import PLAY_LOG
from tunelake.session import broadcast_if_small
from tunelake.sources.listener_store import ListenerStore
from tunelake.streaming.batches import read_batches, run_available, write_batch

PLAY_COLUMNS = ["topic", "partition", "offset", "email", "song", "timestamp"]


def read_play_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                     **options) -> DataFrame:
    """Open the play topic as a stream from the earliest record.

    ``fmt='kafka'`` reads a broker (pass ``kafka.bootstrap.servers`` and
    ``subscribe``; needs the Kafka connector on the classpath); file formats read
    an exported log folder with the same record schema.
    """
    if fmt == "kafka":
        return spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options).load()
    reader = spark.readStream.schema(PLAY_LOG).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_location(spark, source, reader))


def stream_location(spark: SparkSession, source: str, reader) -> str:
    """File streams watch a folder: a single exported file is watched through its
    folder with a file-name filter."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        reader.option("pathGlobFilter", path.getName())
        return path.getParent().toString()
    return source


def decoded_plays(records: DataFrame) -> DataFrame:
    """Records whose key and value are valid UTF-8, as ``topic, partition, offset, email, song, timestamp``."""
    email = P.utf8_or_null("key")
    song = P.utf8_or_null("value")
    return records.select("topic", "partition", "offset", email.alias("email"), song.alias("song"), "timestamp").filter(
        F.col("email").isNotNull() & F.col("song").isNotNull()
    )


def play_rejects(records: DataFrame) -> DataFrame:
    """Records that do not decode: ``topic, partition, offset, reason, value``."""
    key_text, value_text = P.utf8_text("key"), P.utf8_text("value")
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~F.is_valid_utf8(key_text), F.lit("bad_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(value_text), F.lit("bad_value"))
    )
    return records.select("topic", "partition", "offset", reason.alias("reason"), "value").filter(
        F.col("reason").isNotNull()
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """A record is identified by (topic, partition, offset): exported copies count once."""
    return df.dropDuplicates(["topic", "partition", "offset"])


PLAYS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("song", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
RECS_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("track_id", T.LongType()),
])


# ------------------------------------------------------------------ consume_plays

def consume_plays(spark: SparkSession, source: str, out_dir: str, checkpoint: str, **read_options) -> DataFrame:
    """Decode the topic into ``plays`` and ``rejects`` tables; returns the decoded plays.

    Returns ``partition, offset, email, song, timestamp``, one row per record.
    """
    stream = read_play_stream(spark, source, **read_options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(decoded_plays(batch), out_dir, "plays", batch_id)
        write_batch(play_rejects(batch), out_dir, "rejects", batch_id)
        batch.unpersist()

    run_available(stream, handle, checkpoint)
    return consumed_plays(spark, out_dir)


def consumed_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    plays = distinct_records(read_batches(spark, out_dir, "plays", PLAYS_SCHEMA))
    return plays.select("partition", "offset", "email", "song", "timestamp")


def consumed_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    rejects = distinct_records(read_batches(spark, out_dir, "rejects", REJECTS_SCHEMA))
    return rejects.select("partition", "offset", "reason", "value")


# ------------------------------------------------------------------ plays into the listener store

def store_plays(spark: SparkSession, source: str, store: ListenerStore, out_dir: str, checkpoint: str, **read_options) -> None:
    """Merge every micro-batch of plays into the listener store; records that don't decode go to ``rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(play_rejects(batch), out_dir, "rejects", batch_id)
        store.add_plays(decoded_plays(batch))
        batch.unpersist()

    run_available(read_play_stream(spark, source, **read_options), handle, checkpoint)


def play_event_stream(spark: SparkSession, source: str, listeners: DataFrame, out_dir: str, checkpoint: str,
                      **read_options) -> DataFrame:
    """Keep each known listener's last played song as their recommendations.

    The listener store of ``out_dir`` starts with ``listeners`` on the first
    run. Returns ``_id, email, recommendations`` for listeners with an accepted
    play.
    """
    store = ListenerStore(spark, f"{out_dir}/listeners", listeners)
    store_plays(spark, source, store, out_dir, checkpoint, **read_options)
    return store.last_songs()


def stream_library_updates(spark: SparkSession, source: str, listeners: DataFrame, out_dir: str, checkpoint: str,
                           **read_options) -> DataFrame:
    """Append each newly played song to the listener's library, in offset order.

    The listener store of ``out_dir`` starts with ``listeners`` on the first
    run. Returns ``_id, pos, song`` for every listener document.
    """
    store = ListenerStore(spark, f"{out_dir}/listeners", listeners)
    store_plays(spark, source, store, out_dir, checkpoint, **read_options)
    return store.libraries().select("_id", "pos", "song")


def activity_recommendations(spark: SparkSession, source: str, listeners: DataFrame, assignments: DataFrame, out_dir: str,
                             n: int = 10, **read_options) -> DataFrame:
    """Add the plays since the last run to the listener store, and recommend from all stored libraries.

    Store, checkpoint and the recommendations of each run are kept below
    ``out_dir``; a run without new plays changes none of them. Every track that
    a library names, by file name or as 'Song 17', stands for its cluster in
    ``assignments`` (``track_id, cluster``). Returns ``email, track_id``.
    """
    store = ListenerStore(spark, f"{out_dir}/listeners", listeners)
    store_plays(spark, source, store, out_dir, f"{out_dir}/checkpoint", **read_options)
    songs = store.libraries().join(store.owners().select("_id"), "_id", "left_semi")
    named = songs.select("email", F.coalesce(P.song_track_id("song"), played_track_id("song")).alias("track_id"))
    target = f"{out_dir}/recommendations/version={store.version}"
    recommend_beside_owned(named, assignments, n).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ recommendations from the last play

def played_track_id(song) -> F.Column:
    """Track id of a played file name: its integer stem ('000017.mp3' -> 17)."""
    return P.integer_key(P.strip_extension(song))


def realtime_play_recommendations(spark: SparkSession, source: str, listeners: DataFrame, assignments: DataFrame,
                                  out_dir: str, checkpoint: str, n: int = 10, **read_options) -> DataFrame:
    """Per listener, the n lowest ids of the cluster of the track they played last.

    The last play per listener is kept in Spark's state store by a streaming
    aggregation in update mode, so each micro-batch emits only the listeners it
    changed, with their latest play over the whole stream. Their lists are
    written to the ``recommendations`` log (a listener whose last track has no
    cluster gets an empty marker row), so a listener's latest batch is its
    current list. Undecodable records go to ``rejects`` through a second query.
    Returns ``email, rank, track_id`` from the merged state.
    """
    owners = first_document_per_email(listeners.select("_id", "email"))
    top = broadcast_if_small(cluster_top_n(assignments, n), 2_000_000)

    def lists_for(last: DataFrame) -> DataFrame:
        with_cluster = last.select("email", played_track_id("song").alias("seed")).join(
            assignments.select(F.col("track_id").alias("seed"), "cluster"), "seed", "left")
        recs = with_cluster.join(top, "cluster", "left")
        return recs.select("email", F.col("rank").cast("int").alias("rank"), "track_id")

    plays = decoded_plays(read_play_stream(spark, source, **read_options)).join(
        owners.select("email"), "email", "left_semi")
    latest = plays.groupBy("email").agg(F.max("offset").alias("offset"), F.max_by("song", "offset").alias("song"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        write_batch(changed.select("email", "offset", "song"), out_dir, "last_play", batch_id)
        write_batch(lists_for(changed), out_dir, "recommendations", batch_id)
        changed.unpersist()

    query = (latest.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{checkpoint}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

    def handle_rejects(batch: DataFrame, batch_id: int) -> None:
        write_batch(play_rejects(batch), out_dir, "rejects", batch_id)

    run_available(read_play_stream(spark, source, **read_options), handle_rejects, f"{checkpoint}/rejects")
    return current_recommendations(spark, out_dir)


def current_recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each listener's rows from the latest batch that changed it (marker rows dropped)."""
    log = read_batches(spark, out_dir, "recommendations", RECS_SCHEMA)
    newest = log.groupBy("email").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["email", "batch_id"], "left_semi").filter(F.col("rank").isNotNull()).select(
        "email", "rank", "track_id")
