"""Recognising recordings in cut, quiet and noisy copies. All sounds are made up."""

import io
import wave

import numpy as np

from tunelake.operators.recordings import match_recordings, recognisable_clips

RATE = 22_050


def tune(seed, seconds=2.0):
    """A row of notes with overtones that fade."""
    rng, notes = np.random.default_rng(seed), []
    for _ in range(4):
        t = np.arange(int(seconds * RATE / 4)) / RATE
        notes.append(sum(np.sin(2 * np.pi * rng.uniform(100, 900) * k * t) / k for k in (1, 2, 3)) * np.exp(-2 * t))
    return (np.concatenate(notes) * 0.2).astype(np.float32)


def wav(samples):
    out = io.BytesIO()
    with wave.open(out, "wb") as file:
        file.setparams((1, 2, RATE, 0, "NONE", ""))
        file.writeframes((np.asarray(samples) * 32767).astype("<i2").tobytes())
    return out.getvalue()


def test_altered_copies_match_their_clips_only(spark, scratch):
    clips = {f"c{i}": tune(i) for i in range(12)} | {"copy": tune(3)}
    rng = np.random.default_rng(1)
    uploads = {f"u{i}": tune(i)[i * 1000:] * 0.3 for i in range(12)} | {"new": tune(99), "short": tune(5)[:1000]}
    uploads = {name: y + rng.normal(0, 0.05 * y.std(), len(y)) for name, y in uploads.items()}
    table = lambda rows: spark.createDataFrame([(name, [float(v) for v in y]) for name, y in rows.items()], "path string, samples array<float>")
    got = {(r["upload_path"], r["clip_path"]): r["offset_seconds"] for r in match_recordings(table(uploads), table(clips), scratch).collect()}
    want = {(f"u{i}", f"c{i}"): i * 1000 / RATE for i in range(12)} | {("u3", "copy"): 3000 / RATE}
    assert got.keys() == want.keys()
    assert all(abs(got[pair] - want[pair]) < 0.001 for pair in want)
    assert match_recordings(table(uploads).where("false"), table(clips), f"{scratch}/none").count() == 0


def test_clips_without_features_of_their_own_are_left_out(spark):
    buzz = np.where(np.arange(RATE) // 50 % 2, 0.25, -0.25)
    files = {"good": wav(tune(1)), "short": wav(tune(1)[:16_000]), "silence": wav(np.zeros(RATE)), "broken": b"RIFF", "empty": b"", "buzz": wav(buzz)}
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    assert [r["path"] for r in recognisable_clips(table).collect()] == ["good"]


def test_recordings_alike_by_chance_are_not_compared(spark, scratch):
    """Made-up noise below 2,500 Hz, so that most pairs share two or more marks."""
    rng, clips = np.random.default_rng(7), {}
    for number in range(8):
        spectrum = np.fft.rfft(rng.normal(size=5 * RATE))
        spectrum[5 * 2500:] = 0
        clips[f"c{number}"] = np.fft.irfft(spectrum, 5 * RATE).astype(np.float32)
    table = lambda rows: spark.createDataFrame([(name, y.tolist()) for name, y in rows.items()], "path string, samples array<float>")
    got = match_recordings(table({name: y[3000:] * 0.5 for name, y in clips.items()}), table(clips), scratch)
    assert sorted((r["upload_path"], r["clip_path"]) for r in got.collect()) == [(name, name) for name in clips]
    assert spark.read.parquet(f"{scratch}/compared").count() == len(clips)
