"""The next listener snapshot applies changes in request order across tables."""

from datetime import datetime

from tunelake.plans import listeners as PL
from tunelake.schemas import GENRE_CHANGES, LIBRARY_CHANGES, LISTENERS, PLAY_LOG, SIGNUPS


def test_changes_apply_only_after_the_listener_exists(spark, scratch):
    t = datetime(2026, 2, 2)
    tables = {
        "listeners": spark.createDataFrame([("a1", "Old", "old@x.y", "", ["s1"], ["Pop"], None)], LISTENERS),
        "signups": spark.createDataFrame([(5, t, "New", "new@x.y", "", "p" * 8)], SIGNUPS),
        "genre_changes": spark.createDataFrame([(3, t, "new@x.y", ["Jazz"]), (7, t, "new@x.y", ["Rock"]),
                                                (8, t, "old@x.y", [])], GENRE_CHANGES),
        "library_changes": spark.createDataFrame([(2, t, "new@x.y", "add", "early"), (6, t, "new@x.y", "add", "late"),
                                                  (9, t, "old@x.y", "play", "s1"), (10, t, "old@x.y", "play", "s2")],
                                                 LIBRARY_CHANGES),
        "play_log": spark.createDataFrame([(b"old@x.y", b"s9", "t", 0, 1, t, 0), (b"old@x.y", b"s8", "t", 0, 2, t, 0),
                                           (None, b"s7", "t", 0, 3, t, 0)], PLAY_LOG),
    }
    folder = f"{scratch}/tables"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    docs = {r["email"]: r for r in PL.listener_snapshot_refresh(spark, folder, f"{scratch}/out").collect()}
    assert set(docs) == {"old@x.y", "new@x.y"}
    assert docs["new@x.y"]["music"] == ["late"] and docs["new@x.y"]["genres"] == ["Rock"]
    assert docs["old@x.y"]["music"] == ["s1", "s2"] and docs["old@x.y"]["genres"] == []
    assert docs["old@x.y"]["recommendations"] == ["s8"] and docs["new@x.y"]["recommendations"] is None
