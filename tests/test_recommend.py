"""Recommendation lists on the worked example: cluster 0 holds tracks 1-12, cluster 1 tracks 20-22."""

import pytest

from tunelake.operators import recommend as R
from tunelake.schemas import LISTENERS


@pytest.fixture
def assignments(spark):
    rows = [(t, 0) for t in range(1, 13)] + [(t, 1) for t in (20, 21, 22)]
    return spark.createDataFrame(rows, "track_id long, cluster int")


def seeds(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "track_id long")


def lists(df):
    out = {}
    for r in df.orderBy("seed_id", "rank").collect():
        out.setdefault(r["seed_id"], []).append(r["track_id"])
    return out


def test_lists_for_seeds(spark, assignments):
    got = lists(R.recommend_for_tracks(seeds(spark, [3, 12, 21, 99, None, 3]), assignments, 10))
    assert got == {3: list(range(1, 11)), 12: list(range(1, 11)), 21: [20, 21, 22]}


def test_cluster_top_n_ranks(spark, assignments):
    rows = R.cluster_top_n(assignments, 10).orderBy("cluster", "rank").collect()
    assert [(r["cluster"], r["rank"], r["track_id"]) for r in rows if r["cluster"] == 1] == [
        (1, 1, 20), (1, 2, 21), (1, 3, 22)]
    assert len(rows) == 13


def listeners(spark, libraries):
    rows = [(f"{i:024x}", f"n{i}", email, "", music, [], None) for i, (email, music) in enumerate(libraries)]
    return spark.createDataFrame(rows, LISTENERS)


def test_library_ids_candidates_and_user_lists(spark, assignments):
    lib = listeners(spark, [("u@x.y", ["Song 3", "Song 21", "Song 3", "000002.mp3", "Song 99"]),
                            ("v@x.y", ["Song 7.mp3", "Song", "Song 1.5"]),
                            ("w@x.y", [])])
    ids = [r["track_id"] for r in R.library_track_ids(lib).orderBy("pos").collect()]
    assert ids == [3, 21, 3, 99]
    assert R.library_candidates(lib, assignments, 10).count() == 23
    tracks = assignments.selectExpr("track_id", "lpad(cast(track_id as string), 6, '0') as track_key")
    recs = R.recommend_for_users(lib, assignments, tracks, 10).collect()
    assert sorted(r["track_id"] for r in recs) == [1, 2, 4, 5, 6, 7, 8, 9, 10, 20, 22]
    assert {r["email"] for r in recs} == {"u@x.y"}
    assert {r["file_name"] for r in recs if r["track_id"] == 20} == {"000020.mp3"}


def test_song_id_rule(spark):
    lib = listeners(spark, [("a@b.c", ["Song 17", "  song   17 ", "Canción 17", "Song 000017", "Song -3",
                                       "000017.mp3", "Song 17.mp3", "Song", "Song 1.5", "",
                                       "Song 99999999999999999999"])])
    got = [(r["pos"], r["track_id"]) for r in R.library_track_ids(lib).orderBy("pos").collect()]
    assert got == [(0, 17), (1, 17), (2, 17), (3, 17), (4, -3)]


def test_parse_rejects(spark, assignments):
    lib = listeners(spark, [("a@b.c", ["Song 3", "Song 55", "x.mp3"])])
    tracks = assignments.selectExpr("track_id", "cast(track_id as string) as track_key")
    got = sorted((r["pos"], r["reason"]) for r in R.library_parse_rejects(lib, tracks).collect())
    assert got == [(1, "unknown_track"), (2, "no_id")]
