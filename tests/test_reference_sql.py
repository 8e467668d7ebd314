"""Each exactly specified query equals its reference SQL, run in DuckDB over the same tables."""

import duckdb
import pytest

from tests.conftest import data_root, rows_of
from tunelake.plans import audio as PA
from tunelake.plans import features as PF
from tunelake.plans import listeners as PL
from tunelake.plans import recommendations as PR
from tunelake.plans import streams as PS

TABLES = ["audio_files", "feature_snapshot", "listeners", "signups", "genre_changes", "library_changes", "play_log"]

CASES = {
    "validate_feature_vectors": (PF.validate_feature_vectors, PF.FEATURE_STATUS_SQL),
    "dedupe_feature_store": (PF.dedupe_feature_store, PF.TRAINING_TABLE_SQL),
    "standardize_stats": (PF.standardize_stats, PF.STANDARDIZE_STATS_SQL),
    "standardize": (PF.standardize, PF.STANDARDIZED_TRACKS_SQL),
    "minmax_stats": (PF.minmax_stats, PF.MINMAX_STATS_SQL),
    "minmax_scale": (PF.minmax_scale, PF.MINMAX_SCALED_SQL),
    "parse_feature_string": (PF.parse_feature_string, PF.PARSED_FEATURES_SQL),
    "lookup_track": (PF.lookup_track, PF.PLAYED_TRACK_LOOKUP_SQL),
    "validate_registrations": (PL.validate_registrations, PL.REGISTRATION_REASONS_SQL),
    "registration_job": (PL.registration_job, PL.REGISTRATION_STATUS_SQL),
    "stream_registrations": (PS.stream_registrations, PL.REGISTRATION_STATUS_SQL),
    "user_profiles": (PL.user_profiles, PL.PROFILES_SQL),
    "user_library": (PL.user_library, PL.LIBRARY_ENTRIES_SQL),
    "library_update_job": (PL.library_update_job, PL.UPDATED_LIBRARIES_SQL),
    "genre_update_job": (PL.genre_update_job, PL.UPDATED_GENRES_SQL),
    "publish_plays_job": (PL.publish_plays_job, PL.PUBLISHED_PLAYS_SQL),
    "play_log_rejects": (PL.play_log_rejects, PL.PLAY_REJECTS_SQL),
    "orphan_changes": (PL.orphan_changes, PL.ORPHAN_CHANGES_SQL),
    "next_track_recommendations": (PR.next_track_recommendations, PR.NEXT_TRACKS_SQL),
    "library_track_ids": (PR.library_track_ids, PR.LIBRARY_TRACK_IDS_SQL),
    "recommendation_file_names": (PR.recommendation_file_names, PR.LIBRARY_FILE_NAMES_SQL),
    "library_parse_rejects": (PR.library_parse_rejects, PR.LIBRARY_PARSE_REJECTS_SQL),
    "catalog_feature_coverage": (PL.catalog_feature_coverage, PL.CATALOG_COVERAGE_SQL),
    "consume_plays": (PS.consume_plays, PS.CONSUMED_PLAYS_SQL),
    "play_event_stream": (PS.play_event_stream, PS.LAST_PLAY_RECOMMENDATIONS_SQL),
    "stream_library_updates": (PS.stream_library_updates, PS.LIBRARIES_AFTER_PLAYS_SQL),
    "daily_top_tracks_stream": (PS.daily_top_tracks_stream, PS.DAILY_TOP_TRACKS_SQL),
    "listening_sessions_stream": (PS.listening_sessions_stream, PS.LISTENING_SESSIONS_SQL),
    "listener_retention": (PL.listener_retention, PL.RETENTION_SQL),
    "scan_audio_files": (PA.scan_audio_files, PA.SELECTED_AUDIO_FILES_SQL),
    "list_catalog": (PA.list_catalog, PA.CATALOG_ENTRIES_SQL),
    "read_collection": (PA.read_collection, PA.STORED_DOCUMENTS_SQL),
    "export_feature_snapshot": (PA.export_feature_snapshot, PA.STORED_DOCUMENTS_SQL),
    "read_features_csv": (PA.read_features_csv, PA.TYPED_SNAPSHOT_SQL),
}


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, data):
    folder = f"{data_root()}/{data}"
    job, sql = CASES[name]
    got = rows_of(job(spark, folder).collect())
    want = rows_of(duckdb_rows(folder, sql))
    assert len(got) == len(want)
    assert got == want
