"""The listener store: what one run adds, the next one reads. All listeners and plays are made up."""

import random

import pytest

from tests.test_streams import write_log
from tunelake.schemas import LISTENERS
from tunelake.sources.listener_store import ListenerStore
from tunelake.streaming.plays import activity_recommendations


@pytest.fixture
def listeners(spark):
    rows = [("1", "n", "u1", "", ["000001.mp3"], [], None), ("2", "n", "u2", "", ["Song 7", "Song 7"], [], None),
            ("0", "n", "u1", "", ["Song 2"], [], None)]
    return spark.createDataFrame(rows, LISTENERS)


def libraries(store):
    found = {}
    for row in store.libraries().orderBy("_id", "pos").collect():
        found.setdefault(row["_id"], []).append(row["song"])
    return found


def test_the_store_does_not_depend_on_batches(spark, scratch, listeners):
    rng = random.Random(1)
    plays = [(rng.choice(["u1", "u2", "ghost"]), f"{rng.randint(1, 9):06d}.mp3", i) for i in range(60)]
    plays.append(("u2", "Song 7", 61))
    results = []
    for name, size in (("whole", 61), ("parts", 25)):
        store = ListenerStore(spark, f"{scratch}/{name}", listeners)
        mixed = rng.sample(plays, len(plays))
        batches = [mixed[at : at + size] for at in range(0, len(mixed), size)]
        for batch in [*batches, batches[0]]:
            store.add_plays(spark.createDataFrame(batch, "email string, song string, offset long"))
        results.append((libraries(store), sorted(map(tuple, store.last_songs().select("_id", "email").collect())),
                        {r["_id"]: r["recommendations"] for r in store.last_songs().collect()}))
    assert results[0] == results[1]
    want, last = {"0": ["Song 2"], "1": ["000001.mp3"], "2": ["Song 7", "Song 7"]}, {}
    for email, song, _ in plays:
        owner = {"u1": "0", "u2": "2"}.get(email)
        if owner:
            last[owner] = [song]
            if song not in want[owner]:
                want[owner].append(song)
    assert results[0][0] == want and results[0][2] == last


def test_documents_are_replaced_by_id(spark, scratch, listeners):
    store = ListenerStore(spark, scratch, listeners)
    store.put(spark.createDataFrame([("2", "new", "u2", "", ["x"], ["Jazz"], None), ("3", "n", "u3", "", [], [], None)], LISTENERS))
    assert {r["_id"]: r["name"] for r in store.documents().collect()} == {"0": "n", "1": "n", "2": "new", "3": "n"}
    assert libraries(store) == {"0": ["Song 2"], "1": ["000001.mp3"], "2": ["x"]}


def test_a_play_counts_in_the_next_run(spark, scratch, listeners, tmp_path):
    source = tmp_path / "log"
    source.mkdir()
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (7, 1), (8, 1), (9, 2), (10, 2)], "track_id long, cluster int")
    run = lambda: activity_recommendations(spark, str(source), listeners, clusters, scratch, n=2)
    rows = lambda df: sorted(map(tuple, df.collect()))
    write_log(str(source), "a.parquet", [(b"ghost", b"000009.mp3", 1), (b"u2", b"000001.mp3", 2)])
    assert rows(run()) == [("u1", 1), ("u2", 2), ("u2", 8)]
    write_log(str(source), "b.parquet", [(b"u1", b"000009.mp3", 3), (b"u2", b"000001.mp3", 2)])
    second = rows(run())
    assert second == [("u1", 1), ("u1", 10), ("u2", 2), ("u2", 8)]
    version = ListenerStore(spark, f"{scratch}/listeners").version
    assert rows(run()) == second
    assert ListenerStore(spark, f"{scratch}/listeners").version == version
