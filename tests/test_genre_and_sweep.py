"""Genre recommendations against a brute-force computation, and the k sweep's value ranges."""

from collections import defaultdict

from tests.conftest import data_root
from tunelake.functions import parsing as P
from tunelake.operators import recommend as R
from tunelake.plans import clusters as PC
from tunelake.plans import features as PF
from tunelake.plans import recommendations as PR
from tunelake.sources.tables import read_table


def test_genre_recommendations_match_brute_force(spark):
    folder = f"{data_root()}/sf0.01"
    got = {(r["email"], r["genre"], r["rank"]): (r["track_id"], r["score"])
           for r in PR.genre_recommendations(spark, folder, n=10).collect()}
    docs = R.first_document_per_email(read_table(spark, folder, "listeners")).collect()
    valid = {r["track_id"] for r in PF.valid_tracks(spark, folder).select("track_id").collect()}
    ids = {r["song"]: r["id"] for r in read_table(spark, folder, "listeners")
           .selectExpr("explode(music) AS song").select("song", P.song_track_id("song").alias("id")).collect()}
    owned = {d["email"]: {ids[s] for s in d["music"] if ids.get(s) is not None} for d in docs}
    genres = {d["email"]: set(d["genres"] or []) for d in docs}
    score = defaultdict(lambda: defaultdict(int))
    for email, tracks in owned.items():
        for g in genres[email]:
            for t in tracks & valid:
                score[g][t] += 1
    want = {}
    for email in owned:
        for g in genres[email]:
            ranked = sorted(((-c, t) for t, c in score[g].items() if t not in owned[email]))[:10]
            for rank, (neg, t) in enumerate(ranked, start=1):
                want[(email, g, rank)] = (t, -neg)
    assert got == want


def test_k_sweep_values_are_in_range(spark):
    rows = PC.kmeans_k_sweep(spark, f"{data_root()}/sf0.01", k_values=[2, 3, 4]).collect()
    assert sorted(r["k"] for r in rows) == [2, 3, 4]
    for r in rows:
        assert -1.0 <= r["silhouette"] <= 1.0 and r["wssse"] >= 0.0
