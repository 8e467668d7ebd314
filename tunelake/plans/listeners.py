"""Jobs over listener tables: sign-ups, libraries, genres, profiles and audits."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions import parsing as P
from tunelake.operators import users as U
from tunelake.operators.listening import cohort_activity
from tunelake.operators.recommend import first_document_per_email
from tunelake.plans import features as PF
from tunelake.session import new_run_dir
from tunelake.sources.tables import read_table
from tunelake.streaming.plays import decoded_plays, distinct_records


def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return U.validate_registrations(read_table(spark, folder, "signups"))


def registration_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Statuses of all sign-ups; accepted listeners and rejected requests are written.

    Outputs are written with overwrite into this run's folder, so re-running the
    job after a stop replaces them instead of appending listeners twice.
    """
    out_dir = out_dir or new_run_dir(spark, "registrations")
    listeners = read_table(spark, folder, "listeners")
    statuses = U.registration_status(read_table(spark, folder, "signups"), listeners.select("email"))
    statuses.write.mode("overwrite").parquet(f"{out_dir}/statuses")
    statuses = spark.read.parquet(f"{out_dir}/statuses")
    U.accepted_listeners(statuses).write.mode("overwrite").parquet(f"{out_dir}/new_listeners")
    statuses.filter(F.col("status") != "accepted").select("seq", "email", "status").write.mode("overwrite").parquet(
        f"{out_dir}/rejected")
    return statuses.select("seq", "email", "status")


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the emails that appear in library change requests."""
    emails = read_table(spark, folder, "library_changes").select("email")
    return U.user_profiles(read_table(spark, folder, "listeners"), emails)


def user_library(spark: SparkSession, folder: str) -> DataFrame:
    return U.user_library(read_table(spark, folder, "listeners"))


def library_update_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New libraries after a batch of play/add requests, written with the ignored-change count."""
    out_dir = out_dir or new_run_dir(spark, "library-update")
    library, ignored = U.apply_library_changes(read_table(spark, folder, "listeners"),
                                               read_table(spark, folder, "library_changes"))
    library.write.mode("overwrite").parquet(f"{out_dir}/library")
    count = ignored.count()
    spark.createDataFrame([(json.dumps({"ignored_changes": count}),)], "report string").coalesce(1).write.mode(
        "overwrite").text(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/library")


def genre_update_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "genre-update")
    genres = U.set_genres(read_table(spark, folder, "listeners"), read_table(spark, folder, "genre_changes"))
    genres.write.mode("overwrite").parquet(f"{out_dir}/genres")
    return spark.read.parquet(f"{out_dir}/genres")


def known_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Emails of listeners plus those whose sign-up would be accepted."""
    listeners = read_table(spark, folder, "listeners")
    statuses = U.registration_status(read_table(spark, folder, "signups"), listeners.select("email"))
    return listeners.select("email").unionByName(statuses.filter(F.col("status") == "accepted").select("email"))


def orphan_changes(spark: SparkSession, folder: str) -> DataFrame:
    return U.orphan_changes(read_table(spark, folder, "genre_changes"), read_table(spark, folder, "library_changes"),
                            known_emails(spark, folder))


def publish_plays(changes: DataFrame) -> DataFrame:
    """``seq, key, value``: one record per signed-in play request (distinct seq)."""
    plays = U.distinct_changes(changes.filter(F.col("op") == "play"))
    return plays.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "seq", F.encode("email", "UTF-8").alias("key"), F.encode("song", "UTF-8").alias("value"))


def publish_plays_job(spark: SparkSession, folder: str, out_dir: str | None = None, topic: str = "user-activity",
                      partitions: int = 8, fmt: str = "parquet", **options) -> DataFrame:
    """Publish play requests to the topic, keyed by email.

    With ``fmt='kafka'`` the records go to a broker (the connector assigns
    partitions by key); with a file format they are hash-partitioned by key into
    ``partitions`` topic partitions and written once into this run's folder.
    """
    records = publish_plays(read_table(spark, folder, "library_changes"))
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()
        return records
    out_dir = out_dir or new_run_dir(spark, "play-topic")
    # The request number orders a partition's records and is unique, which is all that an offset has to be.
    keyed = records.withColumns({
        "topic": F.lit(topic), "partition": F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"),
        "offset": F.col("seq"), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
    keyed.repartition("partition", F.pmod("seq", F.lit(8))).write.mode("overwrite").partitionBy("partition").format(fmt).save(
        f"{out_dir}/topic")
    return spark.read.format(fmt).load(f"{out_dir}/topic").select("seq", "key", "value")


def catalog_feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per played file name: plays, its track id and whether that track has usable features."""
    log = distinct_records(read_table(spark, folder, "play_log"))
    names = log.select(P.utf8_or_null("value").alias("file_name")).filter(F.col("file_name").isNotNull())
    counts = names.groupBy("file_name").agg(F.count(F.lit(1)).alias("plays"))
    with_id = counts.withColumn("track_id", P.integer_key(P.strip_extension("file_name")))
    valid = PF.valid_tracks(spark, folder).select("track_id", F.lit(True).alias("_valid"))
    return with_id.join(valid, "track_id", "left").select(
        "file_name", "plays", "track_id", F.coalesce("_valid", F.lit(False)).alias("has_features"))


def play_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from tunelake.streaming.plays import play_rejects

    return distinct_records(play_rejects(read_table(spark, folder, "play_log"))).select(
        "partition", "offset", "reason", "value")


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the listeners who first played in a week, how many still play in each later one."""
    return cohort_activity(decoded_plays(read_table(spark, folder, "play_log")))


def listener_snapshot_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The next listener snapshot: sign-ups, genre changes, library changes and plays.

    Requests are ordered across the change tables by ``seq``: a change applies to
    a listener only if the listener exists at that point, so a change for an
    email registered later in the batch is ignored. New listeners get empty
    lists. The last decoded play of each listener becomes its recommendations.
    Returns documents ``_id, name, email, birthday, music, genres, recommendations``;
    libraries are rebuilt from the ordered long form, one document per listener.
    """
    out_dir = out_dir or new_run_dir(spark, "listener-snapshot")
    listeners = read_table(spark, folder, "listeners")
    statuses = U.registration_status(read_table(spark, folder, "signups"), listeners.select("email"))
    created = U.accepted_listeners(statuses).withColumn("_since", F.col("_id")).join(
        statuses.filter(F.col("status") == "accepted").select("email", F.col("seq").alias("_since_seq")), "email")
    base = listeners.withColumn("_since_seq", F.lit(None).cast("long"))
    docs = base.unionByName(created.drop("_since"))
    docs.write.mode("overwrite").parquet(f"{out_dir}/base")
    docs = spark.read.parquet(f"{out_dir}/base")
    owners = first_document_per_email(docs.select("_id", "email", "music", "_since_seq"))

    def effective(changes: DataFrame) -> DataFrame:
        # Only changes after the listener existed apply.
        return changes.join(owners.select("email", "_since_seq"), "email").filter(
            F.col("_since_seq").isNull() | (F.col("seq") > F.col("_since_seq"))).drop("_since_seq")

    genre_changes = effective(read_table(spark, folder, "genre_changes"))
    genres = U.set_genres(docs.select("_id", "email", "genres"), genre_changes)
    lib_changes = effective(U.distinct_changes(read_table(spark, folder, "library_changes")))
    library, _ = U.apply_library_changes(docs.select("_id", "email", "music"), lib_changes)
    library.write.mode("overwrite").parquet(f"{out_dir}/library")
    library = spark.read.parquet(f"{out_dir}/library")
    music = library.groupBy("_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "song"))), lambda x: x["song"]).alias("_music"))
    plays = decoded_plays(read_table(spark, folder, "play_log")).join(owners.select("email"), "email", "left_semi")
    last = plays.groupBy("email").agg(F.max_by("song", "offset").alias("_last"))
    last = last.join(owners.select("email", F.col("_id").alias("_owner")), "email")
    snapshot = (
        docs.drop("genres", "_since_seq")
        .join(genres.select("_id", "genres"), "_id", "left")
        .join(music, "_id", "left")
        .join(last.select(F.col("_owner").alias("_id"), "_last"), "_id", "left")
        .select(
            "_id", "name", "email", "birthday",
            F.coalesce("_music", F.array().cast("array<string>")).alias("music"),
            "genres",
            F.when(F.col("_last").isNotNull(), F.array("_last")).otherwise(F.col("recommendations")).alias(
                "recommendations"),
        )
    )
    snapshot.write.mode("overwrite").parquet(f"{out_dir}/snapshot")
    return spark.read.parquet(f"{out_dir}/snapshot")


# ------------------------------------------------------------------ reference SQL (DuckDB)

REGISTRATION_REASON_SQL = r"""CASE
  WHEN email IS NULL OR NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+') THEN 'invalid_email'
  WHEN password IS NULL OR length(password) < 8 THEN 'short_password' END"""

REGISTRATION_REASONS_SQL = f"SELECT seq, email, {REGISTRATION_REASON_SQL} AS reason FROM signups"

REGISTRATION_STATUS_CTE = f"""
checked AS (SELECT seq, email, {REGISTRATION_REASON_SQL} AS reason FROM signups),
first_ok AS (SELECT email, min(seq) AS first_seq FROM checked WHERE reason IS NULL GROUP BY email),
statuses AS (
  SELECT c.seq, c.email, CASE
    WHEN c.reason IS NOT NULL THEN c.reason
    WHEN c.email IN (SELECT email FROM listeners WHERE email IS NOT NULL) THEN 'duplicate'
    WHEN c.seq = f.first_seq THEN 'accepted'
    ELSE 'duplicate' END AS status
  FROM checked c LEFT JOIN first_ok f ON c.email = f.email
)"""

REGISTRATION_STATUS_SQL = f"WITH {REGISTRATION_STATUS_CTE} SELECT seq, email, status FROM statuses"

OWNER_DOCUMENTS_CTE = """
owners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY _id) AS rn
                 FROM listeners WHERE email IS NOT NULL) WHERE rn = 1
), owned_songs AS (
  SELECT DISTINCT email, song FROM (SELECT email, unnest(music) AS song FROM owners)
), stored_library AS (
  SELECT _id, pos, song FROM (SELECT _id, unnest(music) AS song, generate_subscripts(music, 1) - 1 AS pos FROM listeners)
)"""

PROFILES_SQL = f"""WITH {OWNER_DOCUMENTS_CTE}
SELECT email, name, birthday FROM owners
WHERE email IN (SELECT email FROM library_changes WHERE email IS NOT NULL)"""

LIBRARY_ENTRIES_SQL = """SELECT _id, email, pos, song FROM (
  SELECT _id, email, unnest(music) AS song, generate_subscripts(music, 1) - 1 AS pos FROM listeners)"""

UPDATED_LIBRARIES_SQL = f"""WITH {OWNER_DOCUMENTS_CTE},
changes AS (SELECT DISTINCT seq, email, op, song FROM library_changes),
known AS (
  SELECT c.*, o._id, len(o.music) AS base, min(c.seq) OVER (PARTITION BY c.email, c.song) AS first_seq
  FROM changes c JOIN owners o ON c.email = o.email
), kept AS (
  SELECT k.* FROM known k
  WHERE k.op = 'add'
     OR (k.op = 'play' AND k.seq = k.first_seq
         AND NOT EXISTS (SELECT 1 FROM owned_songs h WHERE h.email = k.email AND h.song = k.song))
)
SELECT _id, pos, song FROM stored_library
UNION ALL
SELECT _id, base + row_number() OVER (PARTITION BY _id ORDER BY seq) - 1 AS pos, song FROM kept"""

UPDATED_GENRES_SQL = """WITH
latest AS (SELECT email, arg_max(genres, seq) AS g FROM genre_changes WHERE email IS NOT NULL GROUP BY email),
owner AS (SELECT email, min(_id) AS oid FROM listeners WHERE email IS NOT NULL GROUP BY email)
SELECT l._id, l.email,
       CASE WHEN l._id = o.oid AND n.email IS NOT NULL THEN n.g ELSE l.genres END AS genres
FROM listeners l LEFT JOIN owner o ON l.email = o.email LEFT JOIN latest n ON l.email = n.email"""

PUBLISHED_PLAYS_SQL = """SELECT DISTINCT seq, encode(email) AS key, encode(song) AS value
FROM library_changes WHERE op = 'play' AND email IS NOT NULL AND email <> ''"""

PLAY_REJECTS_SQL = """SELECT DISTINCT "partition", "offset", reason, value FROM (
  SELECT topic, "partition", "offset", value, CASE
    WHEN key IS NULL THEN 'null_key'
    WHEN try(decode(key)) IS NULL THEN 'bad_key'
    WHEN value IS NULL THEN 'null_value'
    WHEN try(decode(value)) IS NULL THEN 'bad_value' END AS reason
  FROM play_log) WHERE reason IS NOT NULL"""

RETENTION_SQL = f"""WITH {PF.DECODED_PLAYS_CTE},
weeks AS (SELECT DISTINCT email, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week FROM ok_plays),
members AS (SELECT email, min(week) AS cohort FROM weeks GROUP BY email),
calendar AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM weeks)
SELECT m.cohort, c.week, count(DISTINCT m.email) AS started, count(DISTINCT w.email) AS active
FROM members m JOIN calendar c ON c.week >= m.cohort LEFT JOIN weeks w ON w.email = m.email AND w.week = c.week
GROUP BY m.cohort, c.week"""

ORPHAN_CHANGES_SQL = f"""WITH {REGISTRATION_STATUS_CTE},
known AS (
  SELECT email FROM listeners WHERE email IS NOT NULL
  UNION SELECT email FROM statuses WHERE status = 'accepted'
), changes AS (
  SELECT 'genre' AS source, seq, email FROM genre_changes
  UNION SELECT 'library' AS source, seq, email FROM library_changes
)
SELECT source, seq, email, CASE WHEN email IS NULL THEN 'no_email' ELSE 'unknown_email' END AS reason
FROM changes WHERE email IS NULL OR email NOT IN (SELECT email FROM known)"""

CATALOG_COVERAGE_SQL = f"""WITH {PF.FEATURE_STATUS_CTE},
records AS (SELECT DISTINCT topic, "partition", "offset", value FROM play_log),
names AS (SELECT decode(value) AS file_name FROM records WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL),
counts AS (SELECT file_name, count(*) AS plays FROM names GROUP BY file_name),
ids AS (
  SELECT file_name, plays,
         CASE WHEN regexp_matches(file_name, '^.+\\.[^.]*$') THEN regexp_extract(file_name, '^(.+)\\.[^.]*$', 1)
              ELSE file_name END AS stem
  FROM counts
)
SELECT file_name, plays,
       CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS track_id,
       COALESCE((CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END)
                IN (SELECT track_id FROM training), false) AS has_features
FROM ids"""
