"""Listener updates against the worked cases and a one-request-at-a-time model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunelake.operators import users as U
from tunelake.schemas import GENRE_CHANGES, LIBRARY_CHANGES, LISTENERS, SIGNUPS


def listeners(spark, docs):
    rows = [(i, f"n-{i}", email, "", music, genres, None) for i, email, music, genres in docs]
    return spark.createDataFrame(rows, LISTENERS)


def signups(spark, rows):
    return spark.createDataFrame([(s, None, "n", e, "b", p) for s, e, p in rows], SIGNUPS)


def library_changes(spark, rows):
    return spark.createDataFrame([(s, None, e, op, song) for s, e, op, song in rows], LIBRARY_CHANGES)


def test_registration_worked_case(spark):
    existing = listeners(spark, [("0", "old@b.c", [], [])])
    reqs = signups(spark, [(1, "a@b.c", "x" * 8), (2, "a@b.c", "x" * 8), (3, "a@b", "xyz"), (4, "x@y.z", "x" * 7),
                           (5, "x@y.z", "x" * 8), (6, "A@b.c", "x" * 8), (7, "old@b.c", "x" * 8),
                           (8, "a@b.c@d", "x" * 8), (9, None, "x" * 8), (10, " p@q.r", None)])
    got = {r["seq"]: r["status"] for r in U.registration_status(reqs, existing.select("email")).collect()}
    assert got == {1: "accepted", 2: "duplicate", 3: "invalid_email", 4: "short_password", 5: "accepted",
                   6: "accepted", 7: "duplicate", 8: "accepted", 9: "invalid_email", 10: "short_password"}
    new = U.accepted_listeners(U.registration_status(reqs, existing.select("email")))
    assert "password" not in new.columns and new.count() == 4


def library_of(df, doc_id):
    return [r["song"] for r in df.filter(df["_id"] == doc_id).orderBy("pos").collect()]


def test_plays_deduplicate_and_adds_do_not(spark):
    docs = listeners(spark, [("1", "u@x.y", [], [])])
    ch = library_changes(spark, [(1, "u@x.y", "play", "a"), (2, "u@x.y", "play", "a"), (3, "u@x.y", "add", "a"),
                                 (4, "u@x.y", "add", "b"), (5, "u@x.y", "play", "b"), (6, "u@x.y", "play", "c"),
                                 (6, "u@x.y", "play", "c"), (7, "nobody@x.y", "add", "z"), (8, None, "play", "q")])
    library, ignored = U.apply_library_changes(docs, ch)
    assert library_of(library, "1") == ["a", "a", "b", "c"]
    assert ignored.count() == 2
    assert library.filter("_id != '1'").count() == 0


def test_genres_replace_and_clear(spark):
    docs = listeners(spark, [("1", "u@x.y", [], ["Jazz"]), ("2", "u@x.y", [], ["Pop"]), ("3", "v@x.y", [], None)])
    ch = spark.createDataFrame([(1, None, "u@x.y", ["Rock", "Pop"]), (2, None, "u@x.y", []),
                                (3, None, "ghost@x.y", ["Rock"]), (4, None, None, ["Pop"])], GENRE_CHANGES)
    got = {r["_id"]: r["genres"] for r in U.set_genres(docs, ch).collect()}
    assert got == {"1": [], "2": ["Pop"], "3": None}


def sequential_libraries(docs, changes):
    """One request at a time, in seq order, as the service applies them."""
    owner = {}
    for doc_id, email, music, _ in sorted(docs):
        owner.setdefault(email, doc_id)
    libs = {doc_id: list(music) for doc_id, _, music, _ in docs}
    seen = set()
    for seq, email, op, song in sorted(changes, key=lambda c: c[0]):
        if seq in seen:
            continue
        seen.add(seq)
        if email not in owner:
            continue
        lib = libs[owner[email]]
        if op == "add" or song not in lib:
            lib.append(song)
    return libs


SONGS = st.sampled_from(["a", "b", "c", "A", "a ", "d"])
EMAILS = st.sampled_from(["u@x.y", "v@x.y", "w@x.y", None])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    initial=st.lists(st.lists(SONGS, max_size=3), min_size=3, max_size=3),
    changes=st.lists(st.tuples(EMAILS, st.sampled_from(["play", "add"]), SONGS), max_size=25),
)
def test_library_updates_match_sequential_model(spark, initial, changes):
    docs = [("1", "u@x.y", initial[0], []), ("2", "u@x.y", initial[1], []), ("3", "v@x.y", initial[2], [])]
    rows = [(i + 1, e, op, s) for i, (e, op, s) in enumerate(changes)]
    rows += rows[:3]  # a few requests delivered twice
    library, _ = U.apply_library_changes(listeners(spark, docs), library_changes(spark, rows))
    want = sequential_libraries(docs, rows)
    for doc_id in ("1", "2", "3"):
        assert library_of(library, doc_id) == want[doc_id]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(reqs=st.lists(st.tuples(st.sampled_from(["a@b.c", "A@b.c", "old@b.c", "bad", "x@y.z"]),
                               st.integers(min_value=5, max_value=9)), max_size=12))
def test_registrations_match_sequential_model(spark, reqs):
    existing = {"old@b.c"}
    rows = [(i + 1, e, "p" * n) for i, (e, n) in enumerate(reqs)]
    want = {}
    known = set(existing)
    for seq, email, pw in rows:
        if "@" not in email or "." not in email.split("@", 1)[1]:
            want[seq] = "invalid_email"
        elif len(pw) < 8:
            want[seq] = "short_password"
        elif email in known:
            want[seq] = "duplicate"
        else:
            want[seq] = "accepted"
            known.add(email)
    got = U.registration_status(signups(spark, rows), listeners(spark, [("0", "old@b.c", [], [])]).select("email"))
    assert {r["seq"]: r["status"] for r in got.collect()} == want


def test_orphans(spark):
    genre = spark.createDataFrame([(1, None, None, []), (2, None, "ghost@x.y", []), (3, None, "u@x.y", [])],
                                  GENRE_CHANGES)
    lib = library_changes(spark, [(4, "ghost@x.y", "add", "s"), (4, "ghost@x.y", "add", "s"), (5, "u@x.y", "add", "s")])
    known = spark.createDataFrame([("u@x.y",)], "email string")
    got = sorted((r["source"], r["seq"], r["reason"]) for r in U.orphan_changes(genre, lib, known).collect())
    assert got == [("genre", 1, "no_email"), ("genre", 2, "unknown_email"), ("library", 4, "unknown_email")]
