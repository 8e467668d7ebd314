"""Uploads to a real folder: each file is taken once, and vectors of all runs are comparable."""

import io
import wave

import numpy as np

from tunelake.operators import audio as A
from tunelake.operators.neighbors import approximate_neighbors


def tone(hertz, seconds=0.3, rate=22050):
    """A made-up clip: one tone with a little noise."""
    t = np.arange(int(seconds * rate)) / rate
    y = 0.4 * np.sin(2 * np.pi * hertz * t) + np.random.default_rng(int(hertz)).normal(0, 0.02, len(t))
    out = io.BytesIO()
    with wave.open(out, "wb") as file:
        file.setparams((1, 2, rate, 0, "NONE", ""))
        file.writeframes((y * 32767).astype("<i2").tobytes())
    return out.getvalue()


def upload(root, files):
    for path, content in files.items():
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)


def test_audio_jobs_leave_the_session_and_later_results_alone(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.random((700, 4)))], "track_id long, scaled array<double>")
    neighbours = lambda: sorted(map(tuple, approximate_neighbors(points, n=3, tile=64, rounds=0).collect()))
    before, settings = neighbours(), {r["key"]: r["value"] for r in spark.sql("SET").collect()}
    files = spark.createDataFrame([("/a.wav", tone(400)), ("/b.wav", None)], "path string, content binary")
    assert A.mfcc(files).count() > 0 and A.extract_features(files).where("error is null").count() == 1
    assert {r["key"]: r["value"] for r in spark.sql("SET").collect()} == settings
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert neighbours() == before
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
