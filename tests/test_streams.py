"""Stream jobs over several files, with a restart, agree with the batch definitions."""

import pyarrow as pa
import pyarrow.parquet as pq

from tunelake.operators import users as U
from tunelake.schemas import LISTENERS
from tunelake.streaming import plays as S
from tunelake.streaming.registrations import stream_registrations


def write_log(folder, name, records):
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    cols = list(zip(*records))
    table = pa.table([list(cols[0]), list(cols[1]), ["t"] * len(records), [0] * len(records), list(cols[2]),
                      [0] * len(records), [0] * len(records)], schema=schema)
    pq.write_table(table, f"{folder}/{name}")


def listeners(spark):
    rows = [("1", "n", "u1", "", ["x"], [], None), ("2", "n", "u2", "", [], [], None),
            ("0", "n", "u1", "", [], [], None)]
    return spark.createDataFrame(rows, LISTENERS)


def test_last_play_survives_restart_and_rejects_bad_records(spark, scratch, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    write_log(str(src), "a.parquet", [(b"u1", b"a", 1), (b"u2", b"b", 2), (None, b"z", 3), (b"u2", b"\xff", 4),
                                      (b"ghost", b"q", 5)])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = S.play_event_stream(spark, str(src), listeners(spark), out, ckpt, max_files_per_trigger=1)
    assert {r["_id"]: r["recommendations"] for r in first.collect()} == {"0": ["a"], "2": ["b"]}
    write_log(str(src), "b.parquet", [(b"u1", b"c", 6), (b"u1", b"c", 6)])
    again = S.play_event_stream(spark, str(src), listeners(spark), out, ckpt, max_files_per_trigger=1)
    assert {r["_id"]: r["recommendations"] for r in again.collect()} == {"0": ["c"], "2": ["b"]}
    rejects = {r["offset"]: r["reason"] for r in S.consumed_rejects(spark, out).collect()}
    assert rejects == {3: "null_key", 4: "bad_value"}


def test_library_stream_appends_first_plays_in_offset_order(spark, scratch, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    write_log(str(src), "a.parquet", [(b"u1", b"x", 1), (b"u1", b"y", 3), (b"u1", b"y", 4)])
    write_log(str(src), "b.parquet", [(b"u1", b"w", 2), (b"u2", b"x", 5)])
    out = S.stream_library_updates(spark, str(src), listeners(spark), f"{scratch}/o", f"{scratch}/c",
                                   max_files_per_trigger=1)
    libs = {}
    for r in out.orderBy("_id", "pos").collect():
        libs.setdefault(r["_id"], []).append(r["song"])
    assert libs == {"1": ["x"], "0": ["x", "w", "y"], "2": ["x"]}


def test_stream_registrations_equal_batch(spark, scratch, tmp_path):
    src = tmp_path / "signups"
    src.mkdir()
    rows = [(1, "a@b.c", "p" * 8), (2, "a@b.c", "p" * 8), (3, "u1", "p" * 8), (4, "x@y.z", "p"), (5, "x@y.z", "p" * 9)]
    existing = listeners(spark)
    for i, part in enumerate([rows[:2], rows[2:4], rows[4:]]):
        df = spark.createDataFrame([(s, None, "n", e, "b", p) for s, e, p in part],
                                   "seq long, submitted_at timestamp, name string, email string, birthday string, "
                                   "password string")
        df.coalesce(1).write.parquet(f"{src}/part{i}")
    got = stream_registrations(spark, str(src) + "/*", existing, f"{scratch}/o", f"{scratch}/c",
                               max_files_per_trigger=1)
    batch = U.registration_status(spark.read.parquet(str(src) + "/*"), existing.select("email"))
    assert sorted(got.collect()) == sorted(batch.select("seq", "email", "status").collect())


def test_realtime_recommendations_follow_the_last_play(spark, scratch, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    assignments = spark.createDataFrame([(t, 0) for t in (1, 2, 3)] + [(t, 1) for t in (7, 8)],
                                        "track_id long, cluster int")
    write_log(str(src), "a.parquet", [(b"u1", b"000002.mp3", 1), (b"u2", b"000008.mp3", 2)])
    out, ckpt = f"{scratch}/o", f"{scratch}/c"
    first = S.realtime_play_recommendations(spark, str(src), listeners(spark), assignments, out, ckpt, n=2,
                                            max_files_per_trigger=1)
    assert sorted((r["email"], r["rank"], r["track_id"]) for r in first.collect()) == [
        ("u1", 1, 1), ("u1", 2, 2), ("u2", 1, 7), ("u2", 2, 8)]
    write_log(str(src), "b.parquet", [(b"u1", b"000007.mp3", 3), (b"u2", b"song.mp3", 4)])
    again = S.realtime_play_recommendations(spark, str(src), listeners(spark), assignments, out, ckpt, n=2,
                                            max_files_per_trigger=1)
    assert sorted((r["email"], r["rank"], r["track_id"]) for r in again.collect()) == [("u1", 1, 7), ("u1", 2, 8)]
