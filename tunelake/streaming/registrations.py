"""Sign-up requests processed continuously.

Each micro-batch is checked against the emails already known: the listener
table plus the listeners accepted by earlier micro-batches. Accepted listeners
and request statuses are written per batch id, so a replayed batch replaces its
own output and never appends a listener twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.operators.users import accepted_listeners, registration_status
from tunelake.schemas import LISTENERS, SIGNUPS
from tunelake.streaming.plays import stream_location
from tunelake.streaming.batches import read_batches, run_available, write_batch

STATUS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
])


def stream_registrations(spark: SparkSession, source: str, listeners: DataFrame, out_dir: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Returns ``seq, email, status`` for every request processed so far."""
    reader = spark.readStream.schema(SIGNUPS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(stream_location(spark, source, reader))
    existing = listeners.select("email")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, out_dir, "accepted", LISTENERS).filter(F.col("batch_id") < batch_id)
        known = existing.unionByName(earlier.select("email"))
        statuses = registration_status(batch, known).persist()
        write_batch(accepted_listeners(statuses), out_dir, "accepted", batch_id)
        write_batch(statuses.select("seq", "email", "status"), out_dir, "statuses", batch_id)
        statuses.unpersist()

    run_available(stream, handle, checkpoint)
    return read_batches(spark, out_dir, "statuses", STATUS_SCHEMA).drop("batch_id")
