"""Queries over a fitted clustering equal reference SQL given the same assignment.

The brute-force silhouette statement compares every pair of tracks, which the
Spark job never does; it is only run here on the small table.
"""

import duckdb
import pytest

from tests.conftest import data_root, rows_of
from tests.test_reference_sql import TABLES
from tunelake.operators import clustering as C
from tunelake.operators import recommend as R
from tunelake.plans import audio as PA
from tunelake.plans import clusters as PC
from tunelake.plans import recommendations as PR
from tunelake.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark):
    folder = f"{data_root()}/sf0.01"
    model = PC.fit_track_model(spark, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.register("assignments", model.assignments.toPandas())
    con.register("scaled", model.scaled.select("track_id", "scaled").toPandas())
    con.register("centres", spark.read.parquet(f"{model.out_dir}/model/centres").toPandas())
    return folder, model, con


def compare(df, con, sql):
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want) and got == want


def test_cluster_lists(spark, fitted):
    folder, model, con = fitted
    compare(R.cluster_top_n(model.assignments, 10), con, PR.CLUSTER_LISTS_SQL)


def test_seed_lists_from_plays(spark, fitted):
    folder, model, con = fitted
    compare(R.recommend_for_tracks(PR.played_track_ids(spark, folder), model.assignments, 10), con,
            PR.PLAYED_SEED_LISTS_SQL)


def test_library_candidates(spark, fitted):
    folder, model, con = fitted
    compare(R.library_candidates(read_table(spark, folder, "listeners"), model.assignments, 10), con,
            PR.LIBRARY_CANDIDATES_SQL)


def test_listener_recommendations(spark, fitted):
    folder, model, con = fitted
    tracks = spark.read.parquet(f"{model.out_dir}/training").select("track_id", "track_key")
    compare(R.recommend_for_users(read_table(spark, folder, "listeners"), model.assignments, tracks, 10), con,
            PR.LISTENER_RECOMMENDATIONS_SQL)


def test_hit_rate(spark, fitted):
    folder, model, con = fitted
    compare(PR.recommendation_hit_rate(spark, folder, model_dir=model.out_dir), con, PR.HIT_RATE_SQL)


def test_served_lists(spark, fitted):
    folder, model, con = fitted
    compare(PR.play_recommendation_history(spark, folder, model_dir=model.out_dir), con, PR.SERVED_LISTS_SQL)


def test_stored_model_answers_without_a_fit(spark, fitted, monkeypatch):
    folder, model, con = fitted
    monkeypatch.setattr(C, "kmeans_fit", None)
    compare(PR.track_recommendations_job(spark, folder, model_dir=model.out_dir), con,
            f"""SELECT a.track_id, l.rank, l.track_id FROM assignments a JOIN ({PR.CLUSTER_LISTS_SQL}) l USING (cluster)""")
    compare(PC.assign_clusters(spark, folder, model.out_dir), con, "SELECT track_id, cluster FROM assignments")
    placed = PA.score_new_tracks(spark, f"{data_root()}/sf0.1", model_dir=model.out_dir).collect()
    assert placed and {r["cluster"] for r in placed} <= set(model.centres)


def test_new_tracks_take_the_list_of_their_nearest_centre(spark, fitted):
    _, model, _ = fitted
    tracks = spark.read.parquet(f"{model.out_dir}/training")
    got = PR.recommend_new_tracks(tracks.where("track_id % 7 = 0"), model)
    want = R.recommend_for_assigned(model.assignments).where("seed_id % 7 = 0")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_cluster_summary_and_wssse(spark, fitted):
    folder, model, con = fitted
    compare(C.cluster_summary(model.points, 10), con, PC.CLUSTER_SUMMARY_SQL)
    compare(C.wssse(model.points, model.centres), con, PC.WSSSE_SQL)


def test_silhouette_equals_pairwise_definition(spark, fitted):
    folder, model, con = fitted
    got = C.silhouette(model.points, 10).collect()[0][0]
    want = con.execute(PC.SILHOUETTE_SQL).fetchall()[0][0]
    assert got == pytest.approx(want, abs=1e-9)
