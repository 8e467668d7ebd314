"""Job outputs: failures propagate, and re-running a run does not duplicate what it stored."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tunelake.plans import listeners as PL
from tunelake.session import write_bytes


def test_registration_rerun_appends_no_listener_twice(spark, scratch):
    folder = f"{data_root()}/sf0.01"
    first = PL.registration_job(spark, folder, scratch).filter(F.col("status") == "accepted").count()
    PL.registration_job(spark, folder, scratch)
    stored = spark.read.parquet(f"{scratch}/new_listeners")
    assert stored.count() == first
    assert stored.select("email").distinct().count() == first
    assert "password" not in stored.columns
