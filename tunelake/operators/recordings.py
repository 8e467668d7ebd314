"""Uploads that hold a recording the catalogue already has, even if cut, quieter or noisy.

Clips that share marks of their spectra are candidates; correlating the samples
of a candidate pair decides, and gives the offset. Equal clips of the catalogue
are compared once.

Among many recordings, some pairs share marks by chance, and their number grows
with the square of the catalogue. Samples are large, so a pair has to share more
than chance gives before its samples are brought together: peaks that agree
between the frequencies too, and a part of the upload's marks, as a clip that
holds the upload has most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import audio_dsp as dsp
from tunelake.functions.recordings import FINE, FINE_BITS, best_alignment, spectral_marks
from tunelake.operators.audio import load_clips
from tunelake.session import ship_package

CATALOGUE_HOP, UPLOAD_HOP = 128, 1024   # close frames on one side only: some lie near every frame of the other
LEAST_EVIDENCE = 5.0    # bits by which the shared marks agree better than chance
LEAST_SHARE = 0.005     # of the upload's marks


def recognisable_clips(files: DataFrame, least_seconds: float = 0.75, decoder=None) -> DataFrame:
    """``path, samples`` of clips long enough to recognise, without silence and steady buzz.

    Those keep one absolute value throughout, so nothing tells where they start.
    """

    def decode(raw):
        if decoder is None:
            info = dsp.parse_wav(raw)
            y, rate = dsp.mono_samples(info), info.sample_rate
        else:
            y, rate = decoder(raw)
            y = np.asarray(y, np.float64)
            y = y.mean(axis=1) if y.ndim == 2 else y
        if len(y) and np.ptp(np.abs(y)) == 0:
            raise dsp.DecodeError("one absolute value throughout")
        return y, rate

    clips = load_clips(files, decode).where("error IS NULL")
    return clips.where(F.col("n_samples") >= least_seconds * dsp.TARGET_RATE).select("path", "samples")


def _samples(column: pa.Array) -> Iterator[np.ndarray]:
    for clip in column:
        yield clip.values.to_numpy(zero_copy_only=False)


def marks(clips: DataFrame, hop: int) -> DataFrame:
    """``path, mark``: the spectral marks of each clip."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, y in zip(batch.column(0), _samples(batch.column(1))):
                found = spectral_marks(y, hop)
                yield pa.RecordBatch.from_arrays([pa.repeat(path, len(found)), pa.array(found)], names=["path", "mark"])

    ship_package(clips.sparkSession)
    return clips.select("path", "samples").mapInArrow(run, "path string, mark long")


def candidates(asked: DataFrame, known: DataFrame, shared_marks: int) -> DataFrame:
    """``upload_path, recording`` that share marks beyond chance, from the marks of both sides."""
    fine = [F.shiftright("mark", place * FINE_BITS).bitwiseAND(2**FINE_BITS - 1) for place in range(3)]

    def triples(marks: DataFrame, name: str, side: str) -> DataFrame:
        return marks.select(F.col("path").alias(name), F.shiftright("mark", 3 * FINE_BITS).alias("triple"), F.array(*fine).alias(side))

    apart = F.array_max(F.zip_with("asked", "known", lambda a, b: F.abs(a - b)))
    shared = triples(asked, "upload_path", "asked").join(triples(known, "recording", "known"), "triple").groupBy(
        "upload_path", "recording", "triple").agg(F.min(apart).alias("apart"))
    # Three peaks lie this close together by chance once in 2 ** bits times.
    bits = -3 * F.log2(F.least(F.lit(1.0), (2 * F.col("apart") + 1) / (FINE + 1)))
    pairs = shared.groupBy("upload_path", "recording").agg(F.count(F.lit(1)).alias("shared"), F.sum(bits).alias("evidence")).where(
        (F.col("shared") >= shared_marks) & (F.col("evidence") >= LEAST_EVIDENCE))
    sizes = asked.groupBy(F.col("path").alias("upload_path")).agg(F.count_distinct(F.shiftright("mark", 3 * FINE_BITS)).alias("marks"))
    return pairs.join(sizes, "upload_path").where(F.col("shared") >= LEAST_SHARE * F.col("marks")).select("upload_path", "recording")


def packed(clips: DataFrame, name: str, out: str) -> DataFrame:
    """Samples as 16-bit numbers of the clip's own range, half the size; correlation ignores volume."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, y in zip(batch.column(0), _samples(batch.column(1))):
                loudest = np.abs(y).max(initial=0) or 1
                yield pa.RecordBatch.from_arrays([pa.repeat(path, 1), pa.array([np.rint(y * (32767 / loudest)).astype("<i2").tobytes()])],
                                                 names=[name, out])

    return clips.select("path", "samples").mapInArrow(run, f"{name} string, {out} binary")


def aligned(pairs: DataFrame) -> DataFrame:
    """``upload_path, recording, score, offset_seconds`` for pairs with their ``packed`` samples ``part`` and ``whole``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_alignment(*(np.frombuffer(side.as_buffer(), "<i2") for side in sides)) for sides in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([score for score, _ in found], pa.float64()),
                 pa.array([at / dsp.TARGET_RATE for _, at in found], pa.float64())],
                names=["upload_path", "recording", "score", "offset_seconds"])

    ship_package(pairs.sparkSession)
    return pairs.select("upload_path", "recording", "part", "whole").mapInArrow(
        run, "upload_path string, recording string, score double, offset_seconds double")


def match_recordings(uploads: DataFrame, catalogue: DataFrame, out_dir: str, shared_marks: int = 2, least_score: float = 0.6) -> DataFrame:
    """``upload_path, clip_path, offset_seconds``: which clips hold an upload's recording, and where in them it starts.

    Both tables are ``path, samples``, as ``recognisable_clips`` gives them, with
    unique paths. A pair is compared if it shares ``shared_marks`` marks beyond
    chance, and matches from a correlation of ``least_score``. Marks and compared pairs are
    kept below ``out_dir``.
    """
    spark = catalogue.sparkSession
    # Two hashes that start differently, so that clips of one recording are equal beyond chance.
    sound = catalogue.select("path", F.struct(F.size("samples"), F.xxhash64("samples"), F.xxhash64(F.lit(1), "samples")).alias("sound"))
    sound.write.parquet(f"{out_dir}/sounds")
    sound = spark.read.parquet(f"{out_dir}/sounds")
    first = sound.groupBy("sound").agg(F.min("path").alias("recording"))
    recordings = catalogue.join(first.select(F.col("recording").alias("path")), "path", "left_semi")
    marks(recordings, CATALOGUE_HOP).write.parquet(f"{out_dir}/catalogue_marks")
    marks(uploads, UPLOAD_HOP).write.parquet(f"{out_dir}/upload_marks")
    found = candidates(spark.read.parquet(f"{out_dir}/upload_marks"), spark.read.parquet(f"{out_dir}/catalogue_marks"), shared_marks)
    found.write.parquet(f"{out_dir}/candidates")
    found = spark.read.parquet(f"{out_dir}/candidates")
    pairs = found.join(packed(uploads, "upload_path", "part"), "upload_path").join(packed(recordings, "recording", "whole"), "recording")
    aligned(pairs).write.parquet(f"{out_dir}/compared")
    copies = sound.join(first, "sound").select("recording", F.col("path").alias("clip_path"))
    return spark.read.parquet(f"{out_dir}/compared").where(F.col("score") >= least_score).join(copies, "recording").select(
        "upload_path", "clip_path", "offset_seconds")
