"""Declared schemas of the service's tables (no inference on the way in)."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUDIO_FILES = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), True),
    StructField("length", LongType(), True),
    StructField("content", BinaryType(), True),
])

FEATURE_SNAPSHOT = StructType([
    StructField("_id", StringType(), True),
    StructField("track_id", StringType(), True),
    StructField("audio_features", StringType(), True),
])

LISTENERS = StructType([
    StructField("_id", StringType(), True),
    StructField("name", StringType(), True),
    StructField("email", StringType(), True),
    StructField("birthday", StringType(), True),
    StructField("music", ArrayType(StringType()), True),
    StructField("genres", ArrayType(StringType()), True),
    StructField("recommendations", ArrayType(StringType()), True),
])

SIGNUPS = StructType([
    StructField("seq", LongType(), True),
    StructField("submitted_at", TimestampType(), True),
    StructField("name", StringType(), True),
    StructField("email", StringType(), True),
    StructField("birthday", StringType(), True),
    StructField("password", StringType(), True),
])

GENRE_CHANGES = StructType([
    StructField("seq", LongType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("email", StringType(), True),
    StructField("genres", ArrayType(StringType()), True),
])

LIBRARY_CHANGES = StructType([
    StructField("seq", LongType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("email", StringType(), True),
    StructField("op", StringType(), True),
    StructField("song", StringType(), True),
])

# The play topic in the record layout of a message log (key/value bytes plus envelope).
PLAY_LOG = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

TABLE_SCHEMAS = {
    "audio_files": AUDIO_FILES,
    "feature_snapshot": FEATURE_SNAPSHOT,
    "listeners": LISTENERS,
    "signups": SIGNUPS,
    "genre_changes": GENRE_CHANGES,
    "library_changes": LIBRARY_CHANGES,
    "play_log": PLAY_LOG,
}
