"""Audio listing, extraction and the feature ETL on files built by the test."""

import io
import wave
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.operators import audio as A
from tunelake.plans.audio import run_feature_etl
from tunelake.schemas import AUDIO_FILES


def wav(seconds: float, rate: int, freq: float, channels: int = 1) -> bytes:
    n = int(seconds * rate)
    y = (0.3 * np.sin(2 * np.pi * freq * np.arange(n) / rate) * 32767).astype("<i2")
    if channels == 2:
        y = np.repeat(y, 2)
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(y.tobytes())
    return buf.getvalue()


@pytest.fixture
def files(spark):
    good = [
        ("/corpus/tracks/000/000002.wav", wav(1.0, 22050, 440)),
        ("/corpus/tracks/000/000003.wav", wav(0.5, 8000, 300)),
        ("/corpus/tracks/000/000004.wav", wav(0.7, 44100, 1000, channels=2)),
        ("/corpus/tracks/a.b.wav", wav(0.6, 16000, 2000)),
        ("/corpus/tracks/_hidden.wav", wav(0.4, 11025, 500)),
        ("/corpus/incoming/000002.wav", wav(0.3, 22050, 700)),
        ("/corpus/tracks/silence.wav", wav(0.5, 22050, 0)),
    ]
    bad = [
        ("/corpus/tracks/empty.wav", b""),
        ("/corpus/tracks/noise.wav", bytes(np.random.default_rng(0).integers(0, 256, 300, dtype=np.uint8))),
        ("/corpus/tracks/cut.wav", wav(0.2, 22050, 440)[:30]),
    ]
    skipped = [
        ("/corpus/tracks/UPPER.WAV", wav(0.2, 22050, 440)),
        ("/corpus/tracks/song.mp3", wav(0.2, 22050, 440)),
        ("/corpus/tracks/notes.txt", b"hello"),
        ("/elsewhere/x.wav", wav(0.2, 22050, 440)),
    ]
    rows = [(p, datetime(2026, 2, 2), len(c), bytearray(c)) for p, c in good + bad + skipped]
    return spark.createDataFrame(rows, AUDIO_FILES)


def test_selection_and_listing(spark, files):
    paths = {r["path"] for r in A.scan_audio_files(files).collect()}
    assert len(paths) == 10 and "/corpus/tracks/UPPER.WAV" not in paths and "/corpus/tracks/empty.wav" in paths
    listing = {r["name"]: r["is_dir"] for r in A.list_catalog(files, "/corpus/tracks").collect()}
    assert listing["000"] is True and listing["notes.txt"] is False and listing["UPPER.WAV"] is False
    assert "incoming" not in listing


def test_extraction_quarantines_failures_and_keeps_the_rest(spark, files):
    out = A.extract_features(A.select_audio_files(files)).collect()
    errors = {r["path"] for r in out if r["error"] is not None}
    assert errors == {"/corpus/tracks/empty.wav", "/corpus/tracks/noise.wav", "/corpus/tracks/cut.wav"}
    feats = {r["path"]: r["features"] for r in out if r["error"] is None}
    assert len(feats) == 7 and all(len(v) == 15 for v in feats.values())
    silence = feats["/corpus/tracks/silence.wav"]
    assert silence[0] == pytest.approx(-1131.3708, abs=1e-3) and np.allclose(silence[1:], 0)
    records = {r["path"]: (r["track_key"], r["track_id"])
               for r in A.feature_records(spark.createDataFrame([(p,) for p in feats], "path string")).collect()}
    assert records["/corpus/tracks/a.b.wav"] == ("a.b", None)
    assert records["/corpus/incoming/000002.wav"] == ("000002", 2)


def test_clips_and_properties(spark, files):
    props = {r["path"]: r for r in A.clip_properties(A.select_audio_files(files)).collect()}
    p = props["/corpus/tracks/000/000004.wav"]
    assert (p["sample_rate"], p["channels"], p["frames"], p["truncated"]) == (44100, 2, int(0.7 * 44100), False)
    clips = {r["path"]: r for r in A.load_clips(A.select_audio_files(files)).collect()}
    assert clips["/corpus/tracks/000/000003.wav"]["n_samples"] == int(np.ceil(4000 * 22050 / 8000))
    assert clips["/corpus/tracks/cut.wav"]["error"] is not None


def test_batches_number_paths_in_byte_order(spark):
    paths = spark.createDataFrame([(f"/c/{i:05d}.wav",) for i in range(2003)], "path string")
    rows = A.assign_batches(paths, 1000).collect()
    by_path = {r["path"]: (r["row_number"], r["batch_id"]) for r in rows}
    assert by_path["/c/00000.wav"] == (0, 0) and by_path["/c/02002.wav"] == (2002, 2)
    sizes = {}
    for r in rows:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sizes == {0: 1000, 1: 1000, 2: 3}


def test_batched_etl_fits_each_batch(spark, files, scratch):
    records = run_feature_etl(spark, A.select_audio_files(files), f"{scratch}/work", batch_size=4)
    widths = {r["batch_id"]: len(r["audio_features"]) for r in records.collect()}
    assert widths == {0: 4, 1: 3}


def test_sample_is_repeatable(spark, files):
    a = {r["path"] for r in A.sample_corpus(files, 0.5, seed=3).collect()}
    b = {r["path"] for r in A.sample_corpus(files.repartition(3), 0.5, seed=3).collect()}
    assert a == b and a <= {r["path"] for r in A.scan_audio_files(files).collect()}


def raw_float_decoder(raw: bytes):
    """A made-up container for the test: 4-byte rate, then float32 samples."""
    rate = int(np.frombuffer(raw[:4], dtype="<i4")[0])
    return np.frombuffer(raw[4:], dtype="<f4"), rate


def test_custom_decoder(spark):
    y = (0.25 * np.sin(2 * np.pi * 440 * np.arange(11025) / 11025)).astype("<f4")
    raw = np.array([11025], dtype="<i4").tobytes() + y.tobytes()
    files = spark.createDataFrame([("/corpus/x.raw", datetime(2026, 2, 2), len(raw), bytearray(raw))], AUDIO_FILES)
    clips = A.load_clips(files, decoder=raw_float_decoder).collect()
    assert clips[0]["error"] is None and clips[0]["n_samples"] == 22050


def test_sample_size_within_bound(spark):
    n, f = 20000, 0.1
    rows = [(f"/corpus/tracks/{i:06d}.wav", datetime(2026, 2, 2), 10, bytearray(b"x")) for i in range(n)]
    listing = spark.createDataFrame(rows, AUDIO_FILES)
    size = A.sample_corpus(listing, f, seed=11).count()
    assert abs(size - n * f) <= 4 * (n * f * (1 - f)) ** 0.5
