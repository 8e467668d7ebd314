"""Jobs over listening history: order of arrival, hot listeners and learned tastes. Plays are made up."""

import random
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_root
from tunelake.operators.preferences import fit_preferences, recommend_unheard
from tunelake.operators.ranking import with_previous
from tunelake.operators.taste_search import TasteSearch, best_unheard, bunched
from tunelake.plans import recommendations as PR
from tunelake.sources.tables import read_table
from tunelake.streaming.top_tracks import daily_top_tracks


def write_plays(path, plays):
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    rows = [(b"u", song, "t", part, at, time, 0) for song, part, at, time in plays]
    pq.write_table(pa.table([list(c) for c in zip(*rows)], schema=schema), path)


def test_daily_ranking_does_not_depend_on_arrival_or_restarts(spark, scratch, tmp_path):
    rng = random.Random(7)
    offsets = rng.sample(range(100_000), 300)
    plays = [(f"{rng.choice([1, 1, 2, 3, 4]):06d}.mp3".encode(), part, at, datetime(2026, 3, rng.randint(1, 3), 23, tzinfo=timezone.utc))
             for at in offsets for part in (0, 1)] + [(b"x.mp3", 0, 100_001, datetime(2026, 3, 9, tzinfo=timezone.utc))]
    want = Counter((time.date(), int(song[:6])) for song, *_, time in plays if song != b"x.mp3")
    ranked = []
    for day in sorted({day for day, _ in want}):
        own = sorted((-n, track) for (d, track), n in want.items() if d == day)[:3]
        ranked += [(day, rank, track, -n) for rank, (n, track) in enumerate(own, 1)]
    source = tmp_path / "log"
    source.mkdir()
    rng.shuffle(plays)
    run = lambda: sorted(map(tuple, daily_top_tracks(spark, str(source), f"{scratch}/o", f"{scratch}/c", n=3, max_files_per_trigger=1).collect()))
    write_plays(source / "a.parquet", plays[:200])
    write_plays(source / "b.parquet", plays[150:400])
    run()
    write_plays(source / "c.parquet", plays[350:])
    assert run() == ranked
    assert run() == ranked


def test_previous_values_across_pieces(spark):
    rows = [("hot", i, i % 3) for i in range(500)] + [("one", 1, 5), ("two", 1, 6), ("two", 2, 7)]
    df = spark.createDataFrame(rows, "k string, at long, v int").repartition(6)
    got = {(r["k"], r["at"]): r["before"] for r in with_previous(df, ["k"], ["at"], "v", "before").collect()}
    values = {(k, at): v for k, at, v in rows}
    assert got == {(k, at): values.get((k, at - 1)) for k, at, _ in rows}


def test_learned_tastes_keep_to_unheard_tracks_and_find_groups(spark, scratch):
    rng = random.Random(3)
    plays = [(f"u{u}", t + 50 * (u % 2), rng.randint(1, 5)) for u in range(40) for t in rng.sample(range(20), 12)]
    plays += [("all", t + 50 * side, 1) for t in range(20) for side in (0, 1)]
    heard = {(email, track) for email, track, _ in plays}
    counts = spark.createDataFrame(plays, "email string, track_id long, plays long")
    got = recommend_unheard(*fit_preferences(counts, scratch), n=5).collect()
    lists = {}
    for row in sorted(got, key=lambda row: row["rank"]):
        assert (row["email"], row["track_id"]) not in heard
        lists.setdefault(row["email"], []).append((row["track_id"], row["score"]))
    assert set(lists) == {f"u{u}" for u in range(40)} and {len(own) for own in lists.values()} == {5}
    assert all([s for _, s in own] == sorted((s for _, s in own), reverse=True) for own in lists.values())
    same = sum((track >= 50) == (int(email[1:]) % 2 == 1) for email, own in lists.items() for track, _ in own)
    assert same > 0.95 * len(got)
    assert recommend_unheard(*fit_preferences(counts.where("false"), f"{scratch}/none")).count() == 0


def tastes(listeners, tracks):
    """Factors around 40 made-up directions, every tenth track a copy of the one before; and what each listener heard."""
    rng = np.random.default_rng(5)
    kinds = rng.normal(size=(40, 8))
    users, items = ((kinds[rng.integers(40, size=n)] + 0.05 * rng.normal(size=(n, 8))).astype(np.float32) for n in (listeners, tracks))
    items[1::10] = items[::10]
    return users, items, [rng.choice(tracks, size=rng.integers(1, 40), replace=False).tolist() for _ in range(listeners)]


def best_by_all_scores(own, items, heard, n):
    scores = np.zeros(len(items), np.float32)
    for a, b in zip(own, items.T):
        scores += a * b
    scores[heard] = -np.inf
    return [(int(i), float(scores[i])) for i in np.lexsort((np.arange(len(items)), -scores))[:n] if scores[i] > -np.inf]


def test_best_tracks_are_found_without_scoring_every_pair():
    users, items, heard = tastes(100, 20_000)
    search = TasteSearch(np.arange(100, dtype=np.int32), users, pa.array(heard, pa.list_(pa.int32())), 10)
    for block in (np.arange(0, 20_000, 2, dtype=np.int32), np.arange(1, 20_000, 2, dtype=np.int32)):
        block = block[bunched(items[block])]
        search.add(block, items[block])
    found = {}
    for row in search.rows().to_pylist():
        found.setdefault(row["user"], []).append((row["item"], row["rating"]))
    for user, own in found.items():
        assert sorted(own, key=lambda x: (-x[1], x[0])) == best_by_all_scores(users[user], items, heard[user], 10)
    assert len(found) == 100 and search.scored < 100 * 20_000 / 2


def test_best_tracks_over_groups_and_blocks(spark, monkeypatch):
    monkeypatch.setattr("tunelake.operators.taste_search.BLOCK", 300)
    users, items, heard = tastes(60, 1_000)
    heard[7] = list(range(4, 1_000))
    listeners = spark.createDataFrame([(i, own.tolist(), heard[i]) for i, own in enumerate(users)], "user int, features array<float>, heard array<int>")
    tracks = spark.createDataFrame([(i, own.tolist()) for i, own in enumerate(items)], "item int, features array<float>")
    got = {}
    for row in best_unheard(listeners, tracks, 6).orderBy("user", "rank").collect():
        got.setdefault(row["user"], []).append((row["item"], row["rating"]))
    assert got == {i: best_by_all_scores(own, items, heard[i], 6) for i, own in enumerate(users)}
    assert len(got[7]) == 4


def test_learned_tastes_hit_as_often_as_popular_tracks(spark):
    folder = f"{data_root()}/sf0.1"
    plays = PR.H.with_track_id(PR.distinct_records(PR.decoded_plays(read_table(spark, folder, "play_log"))))
    before = F.col("timestamp") < F.to_timestamp(F.lit("2026-04-13 00:00:00+00:00"))
    later = {tuple(r) for r in plays.where(~before).select("email", "track_id").distinct().collect()}
    train = plays.where(before).groupBy("email", "track_id").count().collect()
    got = PR.collaborative_recommendations(spark, folder).collect()
    emails, popular, heard = {r["email"] for r in got}, Counter(), set()
    for email, track, n in train:
        heard.add((email, track))
        if email in emails:
            popular[track] += n
    order = sorted(popular, key=lambda t: (-popular[t], t))
    base = 0
    for email in emails:
        own = [t for t in order if (email, t) not in heard][:10]
        base += sum((email, t) in later for t in own)
    hits = sum((r["email"], r["track_id"]) in later for r in got)
    assert len(got) == 10 * len(emails) and hits >= 0.7 * base > 0
