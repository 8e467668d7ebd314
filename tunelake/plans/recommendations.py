"""Recommendation jobs: lists per seed track and per listener library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions import parsing as P
from tunelake.operators import listening as H
from tunelake.operators import recommend as R
from tunelake.operators import together as G
from tunelake.operators import users as U
from tunelake.operators.clustering import assign_clusters
from tunelake.operators.preferences import fit_preferences, recommend_unheard
from tunelake.plans import features as PF
from tunelake.plans.features import DECODED_PLAYS_CTE, FEATURE_STATUS_CTE
from tunelake.plans.clusters import TrackModel, track_model
from tunelake.session import broadcast_if_small, new_run_dir
from tunelake.sources.tables import read_table
from tunelake.streaming.plays import decoded_plays, distinct_records, played_track_id

N = 10


def played_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Seed ids taken from the play topic: the integer stem of each played file name."""
    plays = decoded_plays(read_table(spark, folder, "play_log"))
    return plays.select(P.integer_key(P.strip_extension("song")).alias("track_id"))


def cluster_top_n(spark: SparkSession, folder: str, n: int = N, model_dir: str | None = None) -> DataFrame:
    return R.cluster_top_n(track_model(spark, folder, model_dir).assignments, n)


def recommend_for_tracks(spark: SparkSession, folder: str, n: int = N, model_dir: str | None = None) -> DataFrame:
    m = track_model(spark, folder, model_dir)
    return R.recommend_for_tracks(played_track_ids(spark, folder), m.assignments, n)


def track_recommendations_job(spark: SparkSession, folder: str, out_dir: str | None = None, n: int = N,
                              model_dir: str | None = None) -> DataFrame:
    """Every assigned track as a seed; the table is written and read back."""
    out_dir = out_dir or new_run_dir(spark, "track-lists")
    recs = R.recommend_for_assigned(track_model(spark, folder, model_dir).assignments, n)
    recs.write.mode("overwrite").parquet(f"{out_dir}/track_recommendations")
    return spark.read.parquet(f"{out_dir}/track_recommendations")


def recommend_new_tracks(tracks: DataFrame, model: TrackModel, n: int = N) -> DataFrame:
    """Lists for tracks (``track_id, features``) that the stored ``model`` was not fitted on.

    Each track takes the list of its nearest centre. Nothing is fitted, and a
    track's list does not depend on the other new tracks.
    """
    scaled = model.scaler.transform(tracks, "features", "scaled")
    placed = assign_clusters(scaled, model.centres, "scaled").select("track_id", "cluster")
    return R.recommend_for_assigned(placed, n, R.cluster_top_n(model.assignments, n))


def library_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.library_track_ids(read_table(spark, folder, "listeners"))


def library_candidates(spark: SparkSession, folder: str, n: int = N, model_dir: str | None = None) -> DataFrame:
    m = track_model(spark, folder, model_dir)
    return R.library_candidates(read_table(spark, folder, "listeners"), m.assignments, n)


def listener_recommendations_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 n: int = N, model_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "listener-lists")
    m = track_model(spark, folder, model_dir)
    recs = R.recommend_for_users(read_table(spark, folder, "listeners"), m.assignments, m.scaled, n)
    recs.write.mode("overwrite").parquet(f"{out_dir}/listener_recommendations")
    return spark.read.parquet(f"{out_dir}/listener_recommendations")


def next_track_recommendations(spark: SparkSession, folder: str, n: int = N) -> DataFrame:
    """For every played track, the tracks that listeners most often play directly after it."""
    return H.next_tracks(distinct_records(decoded_plays(read_table(spark, folder, "play_log"))), n)


def recommendation_hit_rate(spark: SparkSession, folder: str, cut_off: str = "2026-04-13 00:00:00", n: int = N,
                            model_dir: str | None = None) -> DataFrame:
    """How many tracks recommended from plays before ``cut_off`` (UTC) each listener went on to play."""
    plays = decoded_plays(read_table(spark, folder, "play_log"))
    emails = read_table(spark, folder, "listeners").select("email")
    return H.hit_rate(plays, emails, track_model(spark, folder, model_dir).assignments, cut_off, n)


def play_recommendation_history(spark: SparkSession, folder: str, n: int = N, model_dir: str | None = None) -> DataFrame:
    """Per listener and day, the lists that their plays were answered with, and how often they changed."""
    plays = distinct_records(decoded_plays(read_table(spark, folder, "play_log")))
    emails = read_table(spark, folder, "listeners").select("email")
    return H.served_lists(plays, emails, track_model(spark, folder, model_dir).assignments, n)


def collaborative_recommendations(spark: SparkSession, folder: str, cut_off: str = "2026-04-13 00:00:00", n: int = N,
                                  out_dir: str | None = None) -> DataFrame:
    """Tracks that each listener has not played, by tastes learned from all plays before ``cut_off`` (UTC).

    The fitted model is written below ``out_dir``.
    """
    plays = distinct_records(decoded_plays(read_table(spark, folder, "play_log"))).where(
        F.col("timestamp") < F.to_timestamp(F.lit(f"{cut_off}+00:00")))
    counts = H.with_track_id(plays).groupBy("email", "track_id").agg(F.count(F.lit(1)).alias("plays"))
    known = counts.join(read_table(spark, folder, "listeners").select("email").distinct(), "email", "left_semi")
    return recommend_unheard(*fit_preferences(known, out_dir or new_run_dir(spark, "preferences")), n)


def kept_together_recommendations(spark: SparkSession, folder: str, n: int = N, least: int = 5, share: float = 0.1,
                                  out_dir: str | None = None) -> DataFrame:
    """Tracks that other listeners keep together with what a listener's library holds.

    Libraries are taken after all requested changes. Every set of tracks that at
    least ``least`` libraries and a ``share`` of them hold is written to
    ``frequent_sets`` below ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "together")
    listeners = read_table(spark, folder, "listeners")
    library, _ = U.apply_library_changes(listeners, read_table(spark, folder, "library_changes"))
    owners = listeners.where("email IS NOT NULL").groupBy("email").agg(F.min("_id").alias("_id"))
    named = library.join(owners, "_id").select("email", F.coalesce(P.song_track_id("song"), played_track_id("song")).alias("track_id"))
    named.where("track_id IS NOT NULL").distinct().write.mode("overwrite").parquet(f"{out_dir}/owned")
    owned = spark.read.parquet(f"{out_dir}/owned")
    G.frequent_baskets(owned, least, share).write.mode("overwrite").parquet(f"{out_dir}/baskets")
    baskets = spark.read.parquet(f"{out_dir}/baskets")
    G.frequent_sets(baskets, G.least_libraries(owned, least, share)).write.mode("overwrite").parquet(f"{out_dir}/frequent_sets")
    return G.recommend_companions(baskets, G.companion_rules(spark.read.parquet(f"{out_dir}/frequent_sets")), n)


def recommendation_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """File names of the track ids named in listener libraries."""
    ids = R.library_track_ids(read_table(spark, folder, "listeners")).select("track_id")
    return R.recommendation_file_names(ids, PF.valid_tracks(spark, folder))


def library_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return R.library_parse_rejects(read_table(spark, folder, "listeners"), PF.valid_tracks(spark, folder))


def genre_recommendations(spark: SparkSession, folder: str, n: int = N) -> DataFrame:
    """Tracks for each listener from the genres they chose.

    Tracks carry no genre of their own, so a genre's tracks are learned from the
    listeners who chose it: a track's score in a genre is the number of distinct
    listeners with that genre whose library holds it. Each listener gets, per
    chosen genre, the n best-scoring valid tracks (ties to the lower id) that the
    library does not already hold. Output: ``email, genre, rank, track_id, score``.
    """
    listeners = R.first_document_per_email(read_table(spark, folder, "listeners"))
    tracks = PF.valid_tracks(spark, folder).select("track_id")
    genres = listeners.select("email", F.explode(F.array_distinct("genres")).alias("genre"))
    owned = R.library_track_ids(listeners).select("email", "track_id").distinct()
    scores = (
        owned.join(tracks, "track_id", "left_semi")
        .join(genres, "email")
        .groupBy("genre", "track_id")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    # Keep, per genre, enough top tracks to fill n after removing what a listener owns.
    # A listener owns at most |library| of them, so the per-genre list is cut at
    # n + the longest library, which keeps the result exact.
    longest = owned.groupBy("email").count().agg(F.max("count")).collect()[0][0] or 0
    keep = n + int(longest)
    from pyspark.sql import Window

    w = Window.partitionBy("genre").orderBy(F.col("score").desc(), F.col("track_id"))
    top = scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= keep).drop("_r")
    # Few genres exist, so a shuffle join on the genre would use a handful of tasks;
    # the per-genre lists are broadcast once their size is checked.
    top = broadcast_if_small(top, R.MAX_BROADCAST_ROWS)
    candidates = genres.join(top, "genre").join(owned, ["email", "track_id"], "left_anti")
    w2 = Window.partitionBy("email", "genre").orderBy(F.col("score").desc(), F.col("track_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w2))
        .filter(F.col("rank") <= n)
        .select("email", "genre", F.col("rank").cast("int").alias("rank"), "track_id", "score")
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)

SONG_TRACK_ID_SQL = r"""CASE WHEN regexp_full_match(regexp_extract(song, '^\s*\S+\s+(\S+)', 1), '[+-]?[0-9]+')
  THEN TRY_CAST(regexp_extract(song, '^\s*\S+\s+(\S+)', 1) AS BIGINT) END"""

LIBRARY_ENTRIES_CTE = f"""
entries AS (
  SELECT _id, email, pos, song, {SONG_TRACK_ID_SQL} AS track_id FROM (
    SELECT _id, email, unnest(music) AS song, generate_subscripts(music, 1) - 1 AS pos FROM listeners)
)"""

LIBRARY_TRACK_IDS_SQL = f"""WITH {LIBRARY_ENTRIES_CTE}
SELECT _id, email, pos, track_id FROM entries WHERE track_id IS NOT NULL"""

LIBRARY_FILE_NAMES_SQL = f"""WITH {FEATURE_STATUS_CTE}, {LIBRARY_ENTRIES_CTE}
SELECT track_id, track_key || '.mp3' AS file_name FROM training
WHERE track_id IN (SELECT track_id FROM entries WHERE track_id IS NOT NULL)"""

LIBRARY_PARSE_REJECTS_SQL = f"""WITH {FEATURE_STATUS_CTE}, {LIBRARY_ENTRIES_CTE}
SELECT _id, pos, song, CASE WHEN track_id IS NULL THEN 'no_id' ELSE 'unknown_track' END AS reason
FROM entries WHERE track_id IS NULL OR track_id NOT IN (SELECT track_id FROM training)"""


def approximate_track_neighbors(spark: SparkSession, folder: str, n: int = N) -> DataFrame:
    """For every valid track, its n nearest other tracks in the scaled feature space."""
    from tunelake.operators.neighbors import approximate_neighbors

    scaled, _ = PF.scaled_tracks(spark, folder)
    stored = f"{new_run_dir(spark, 'scaled-tracks')}/scaled"
    scaled.write.parquet(stored)
    return approximate_neighbors(spark.read.parquet(stored), "scaled", n)


# Reference SQL for the list queries, over the tables plus an ``assignments``
# view (track_id, cluster) of a fitted clustering.

CLUSTER_LISTS_SQL = """SELECT cluster, CAST(rank AS INTEGER) AS rank, track_id FROM (
  SELECT cluster, track_id, row_number() OVER (PARTITION BY cluster ORDER BY track_id) AS rank FROM assignments)
WHERE rank <= 10"""

PLAYED_SEED_LISTS_SQL = f"""WITH {FEATURE_STATUS_CTE}, {DECODED_PLAYS_CTE},
lists AS ({CLUSTER_LISTS_SQL}),
seeds AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS seed_id
  FROM (SELECT CASE WHEN regexp_matches(song, '^.+\\.[^.]*$') THEN regexp_extract(song, '^(.+)\\.[^.]*$', 1)
                    ELSE song END AS stem FROM ok_plays)
)
SELECT s.seed_id, l.rank, l.track_id FROM seeds s JOIN assignments a ON s.seed_id = a.track_id
JOIN lists l ON l.cluster = a.cluster"""

SERVED_LISTS_SQL = f"""WITH {DECODED_PLAYS_CTE},
lists AS (SELECT cluster, list(track_id ORDER BY track_id) AS ids FROM ({CLUSTER_LISTS_SQL}) GROUP BY cluster),
plays AS (
  SELECT DISTINCT "partition", "offset", email, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         CASE WHEN regexp_matches(song, '(?s)^.+\\.[^.]*$') THEN regexp_extract(song, '(?s)^(.+)\\.[^.]*$', 1) ELSE song END AS stem
  FROM ok_plays WHERE email IN (SELECT email FROM listeners)
), served AS (
  SELECT p.*, COALESCE(l.ids, []) AS ids FROM plays p
  LEFT JOIN assignments a ON a.track_id = CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END
  LEFT JOIN lists l ON l.cluster = a.cluster
), compared AS (
  SELECT *, lag(ids) OVER (PARTITION BY email ORDER BY "offset", "partition") AS before,
         row_number() OVER (PARTITION BY email, day, ids ORDER BY "offset", "partition") AS nth FROM served
)
SELECT email, day, count(*) AS plays, count(*) FILTER (WHERE len(ids) = 0) AS empty_plays,
       count(*) FILTER (WHERE ids <> before) AS changes,
       list(ids ORDER BY "offset", "partition") FILTER (WHERE nth = 1) AS lists
FROM compared GROUP BY email, day"""

LIBRARY_CANDIDATES_SQL = f"""WITH {LIBRARY_ENTRIES_CTE}, lists AS ({CLUSTER_LISTS_SQL})
SELECT e._id, e.pos, l.rank, l.track_id FROM entries e JOIN assignments a ON e.track_id = a.track_id
JOIN lists l ON l.cluster = a.cluster"""

LISTENER_RECOMMENDATIONS_SQL = f"""WITH {FEATURE_STATUS_CTE}, lists AS ({CLUSTER_LISTS_SQL}),
owners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY _id) AS rn
                          FROM listeners WHERE email IS NOT NULL) WHERE rn = 1),
owned AS (
  SELECT DISTINCT email, {SONG_TRACK_ID_SQL} AS track_id
  FROM (SELECT email, unnest(music) AS song FROM owners)
)
SELECT DISTINCT o.email, l.track_id, t.track_key || '.mp3' AS file_name
FROM owned o JOIN assignments a ON o.track_id = a.track_id JOIN lists l ON l.cluster = a.cluster
JOIN training t ON t.track_id = l.track_id
WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.email = o.email AND x.track_id = l.track_id)"""


NEXT_TRACKS_SQL = f"""WITH {DECODED_PLAYS_CTE},
records AS (SELECT DISTINCT "partition", "offset", email, song FROM ok_plays),
named AS (
  SELECT email, "partition", "offset", CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS track_id
  FROM (SELECT *, CASE WHEN regexp_matches(song, '^.+\\.[^.]*$') THEN regexp_extract(song, '^(.+)\\.[^.]*$', 1)
                       ELSE song END AS stem FROM records)
),
steps AS (
  SELECT track_id, lead(track_id) OVER (PARTITION BY email ORDER BY "offset", "partition") AS next_id
  FROM named WHERE track_id IS NOT NULL
),
counted AS (SELECT track_id, next_id, count(*) AS times FROM steps WHERE next_id <> track_id GROUP BY ALL)
SELECT track_id, CAST(rank AS INTEGER), next_id, times FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY times DESC, next_id) AS rank FROM counted)
WHERE rank <= 10"""

HIT_RATE_SQL = f"""WITH {DECODED_PLAYS_CTE}, lists AS ({CLUSTER_LISTS_SQL}),
heard AS (
  SELECT email, a.track_id, a.cluster, bool_or("timestamp" < TIMESTAMPTZ '2026-04-13 00:00:00+00') AS before
  FROM (SELECT *, CASE WHEN regexp_matches(song, '^.+\\.[^.]*$') THEN regexp_extract(song, '^(.+)\\.[^.]*$', 1)
                       ELSE song END AS stem FROM ok_plays) p
  JOIN assignments a ON regexp_full_match(stem, '[0-9]+') AND TRY_CAST(stem AS BIGINT) = a.track_id
  WHERE email IN (SELECT email FROM listeners) GROUP BY ALL
),
offered AS (
  SELECT DISTINCT h.email, l.track_id FROM heard h JOIN lists l USING (cluster) WHERE h.before
  AND NOT EXISTS (SELECT 1 FROM heard x WHERE x.before AND x.email = h.email AND x.track_id = l.track_id)
)
SELECT email, count(*) FILTER (before), count(*) FILTER (NOT before),
       (SELECT count(*) FROM offered o WHERE o.email = heard.email),
       (SELECT count(*) FROM offered o JOIN heard x USING (email, track_id) WHERE o.email = heard.email)
FROM heard GROUP BY email HAVING bool_or(before)"""
