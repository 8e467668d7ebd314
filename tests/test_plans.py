"""Physical plans of the relational jobs: no pairwise joins and no row-at-a-time Python."""

import pytest

from tests.conftest import data_root
from tunelake.operators import features as FT
from tunelake.operators import recommend as R
from tunelake.operators import users as U
from tunelake.plans import features as PF
from tunelake.plans import listeners as PL
from tunelake.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def jobs(spark, folder):
    listeners = read_table(spark, folder, "listeners")
    tracks = PF.valid_tracks(spark, folder)
    assignments = tracks.selectExpr("track_id", "cast(pmod(track_id, 7) as int) as cluster")
    return {
        "validate": lambda: FT.validate_feature_vectors(PF.snapshot(spark, folder)),
        "user_recommendations": lambda: R.recommend_for_users(listeners, assignments, tracks, 10),
        "library_candidates": lambda: R.library_candidates(listeners, assignments, 10),
        "library_changes": lambda: U.apply_library_changes(listeners, read_table(spark, folder, "library_changes"))[0],
        "registrations": lambda: U.registration_status(read_table(spark, folder, "signups"), listeners.select("email")),
        "coverage": lambda: PL.catalog_feature_coverage(spark, folder),
    }


@pytest.mark.parametrize("name", ["validate", "user_recommendations", "library_candidates", "library_changes",
                                  "registrations", "coverage"])
def test_plan_has_no_pairwise_join_or_python(spark, name):
    plan = plan_of(jobs(spark, f"{data_root()}/sf0.01")[name]())
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_list_table_is_broadcast(spark):
    folder = f"{data_root()}/sf0.01"
    tracks = PF.valid_tracks(spark, folder)
    assignments = tracks.selectExpr("track_id", "cast(pmod(track_id, 7) as int) as cluster")
    plan = plan_of(R.library_candidates(read_table(spark, folder, "listeners"), assignments, 10))
    assert "BroadcastExchange" in plan
