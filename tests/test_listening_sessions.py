"""Sessions from streamed plays, against a plain pass over all plays in order. Plays are made up."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tunelake.streaming.sessions import listening_sessions

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def write_log(path, plays):
    rows = [(email, song, "t", 0, at, time, 0) for at, email, song, time in plays]
    pq.write_table(pa.table([list(c) for c in zip(*rows)], schema=SCHEMA), path)


def expected(plays):
    found = []
    for email in {email for _, email, _, _ in plays if email is not None}:
        own = sorted((time, song) for _, e, song, time in plays if e == email)
        sessions = [[own[0]]]
        for before, play in zip(own, own[1:]):
            if play[0] - before[0] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(play)
        found += [(email.decode(), s[0][0].timestamp(), s[-1][0].timestamp(), len(s), len({song for _, song in s})) for s in sessions]
    return sorted(found)


def test_sessions_do_not_depend_on_arrival_or_restarts(spark, scratch, tmp_path):
    rng = random.Random(5)
    plays = [(at, rng.choice([b"hot", b"hot", b"hot", b"a", b"B", None]), rng.choice([b"1.mp3", b"2.mp3", b""]),
              START + timedelta(seconds=rng.randrange(0, 400_000))) for at in range(400)]
    # Exactly half an hour keeps a session together, a microsecond more ends it; the play between two sessions comes last.
    edge = [timedelta(0), timedelta(minutes=30), timedelta(minutes=60, microseconds=1), timedelta(hours=3), timedelta(hours=3, minutes=50)]
    plays += [(1000 + i, b"edge", b"x", START + time) for i, time in enumerate(edge)]
    rng.shuffle(plays)
    late = (2000, b"edge", b"y", START + timedelta(hours=3, minutes=25))
    source = tmp_path / "log"
    source.mkdir()

    def run():
        got = listening_sessions(spark, str(source), f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1).collect()
        return sorted((r["email"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["plays"], r["songs"]) for r in got)

    write_log(source / "a.parquet", plays[:250])
    write_log(source / "b.parquet", plays[200:])
    assert run() == expected(plays)
    write_log(source / "c.parquet", [late, *plays[:100]])
    assert run() == expected([*plays, late])
    assert run() == expected([*plays, late])
