"""Stream jobs over a folder of tables: the play log and sign-ups read as streams.

Each call starts a fresh run folder (outputs and checkpoint) below the shared
folder and processes everything available, then returns the merged result.
Pass the same ``out_dir`` again to resume from the checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.clusters import track_model
from tunelake.plans.features import DECODED_PLAYS_CTE
from tunelake.plans.listeners import OWNER_DOCUMENTS_CTE
from tunelake.session import new_run_dir
from tunelake.sources.tables import read_table, table_path
from tunelake.streaming import plays as S
from tunelake.streaming.sessions import listening_sessions
from tunelake.streaming.top_tracks import daily_top_tracks
from tunelake.streaming.registrations import stream_registrations as run_registrations


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or new_run_dir(spark, name)
    return f"{out_dir}/out", f"{out_dir}/checkpoint"


def consume_plays(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "consume-plays", out_dir)
    return S.consume_plays(spark, table_path(folder, "play_log"), out, ckpt)


def play_event_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "play-events", out_dir)
    return S.play_event_stream(spark, table_path(folder, "play_log"), read_table(spark, folder, "listeners"),
                               out, ckpt)


def stream_library_updates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-library", out_dir)
    return S.stream_library_updates(spark, table_path(folder, "play_log"), read_table(spark, folder, "listeners"),
                                    out, ckpt)


def realtime_play_recommendations(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  model_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "realtime-recs", out_dir)
    model = track_model(spark, folder, model_dir)
    return S.realtime_play_recommendations(spark, table_path(folder, "play_log"),
                                           read_table(spark, folder, "listeners"), model.assignments, out, ckpt)


def daily_top_tracks_stream(spark: SparkSession, folder: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    out, ckpt = _dirs(spark, "daily-top", out_dir)
    return daily_top_tracks(spark, table_path(folder, "play_log"), out, ckpt, n)


def listening_sessions_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "sessions", out_dir)
    return listening_sessions(spark, table_path(folder, "play_log"), out, ckpt)


def stream_registrations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-registrations", out_dir)
    return run_registrations(spark, table_path(folder, "signups"), read_table(spark, folder, "listeners"), out, ckpt)


# ------------------------------------------------------------------ reference SQL (DuckDB)

CONSUMED_PLAYS_SQL = f"""WITH {DECODED_PLAYS_CTE}
SELECT DISTINCT "partition", "offset", email, song, CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp"
FROM ok_plays"""

DAILY_TOP_TRACKS_SQL = f"""WITH {DECODED_PLAYS_CTE},
plays AS (SELECT DISTINCT topic, "partition", "offset", song, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM ok_plays),
named AS (
  SELECT day, CASE WHEN regexp_matches(song, '(?s)^.+\\.[^.]*$') THEN regexp_extract(song, '(?s)^(.+)\\.[^.]*$', 1) ELSE song END AS stem
  FROM plays
), counts AS (
  SELECT day, TRY_CAST(stem AS BIGINT) AS track_id, count(*) AS plays FROM named
  WHERE regexp_full_match(stem, '[0-9]+') AND TRY_CAST(stem AS BIGINT) IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, track_id) AS INTEGER) AS rank, track_id, plays
FROM counts QUALIFY rank <= 10"""

LISTENING_SESSIONS_SQL = f"""WITH {DECODED_PLAYS_CTE},
plays AS (SELECT DISTINCT topic, "partition", "offset", email, song, CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS played FROM ok_plays),
steps AS (SELECT *, played - lag(played) OVER (PARTITION BY email ORDER BY played) > INTERVAL 30 MINUTE AS pause FROM plays),
numbered AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY email ORDER BY played) AS session FROM steps)
SELECT email, min(played) AS session_start, max(played) AS session_end, count(*) AS plays, count(DISTINCT song) AS songs
FROM numbered GROUP BY email, session"""

LAST_PLAY_RECOMMENDATIONS_SQL = f"""WITH {DECODED_PLAYS_CTE}, {OWNER_DOCUMENTS_CTE},
last AS (SELECT email, arg_max(song, "offset") AS song FROM ok_plays GROUP BY email)
SELECT o._id, o.email, [l.song] AS recommendations FROM owners o JOIN last l ON o.email = l.email"""

LIBRARIES_AFTER_PLAYS_SQL = f"""WITH {DECODED_PLAYS_CTE}, {OWNER_DOCUMENTS_CTE},
first AS (SELECT email, song, min("offset") AS first_offset FROM ok_plays GROUP BY email, song),
kept AS (
  SELECT f.*, o._id, len(o.music) AS base FROM first f JOIN owners o ON f.email = o.email
  WHERE NOT EXISTS (SELECT 1 FROM owned_songs h WHERE h.email = f.email AND h.song = f.song)
)
SELECT _id, pos, song FROM stored_library
UNION ALL
SELECT _id, base + row_number() OVER (PARTITION BY _id ORDER BY first_offset) - 1 AS pos, song FROM kept"""
