"""Audio files as a Spark job: selection, decoding, frame features and vectors.

Selection and listing are plain column filters over the file listing (the
binary content is never read for them). Decoding and feature extraction run
per clip in Arrow tasks: only ``path`` and ``content`` cross into Python, no
shuffle is involved, and a file that fails yields an error row instead of
failing the task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tunelake.functions import audio_dsp as dsp
from tunelake.functions import parsing as P
from tunelake.operators.ranking import positions_within_groups
from tunelake.session import ship_package

DEFAULT_ROOT = "/corpus"
DEFAULT_SUFFIX = ".wav"


def select_audio_files(files: DataFrame, root: str = DEFAULT_ROOT, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Files under ``root`` at any depth whose name ends with ``suffix`` (case-sensitive)."""
    prefix = root.rstrip("/") + "/"
    return files.filter(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))


def scan_audio_files(files: DataFrame, root: str = DEFAULT_ROOT, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return select_audio_files(files, root, suffix).select("path", "length")


def list_catalog(files: DataFrame, folder: str = "/corpus/tracks") -> DataFrame:
    """Entries directly inside ``folder``: files at depth one and the first level of subfolders."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    inside = files.filter(F.col("path").startswith(prefix)).select(rest.alias("rest"))
    entries = inside.select(
        F.substring_index("rest", "/", 1).alias("name"),
        F.col("rest").contains("/").alias("is_dir"),
    ).filter(F.col("name") != "")
    return entries.groupBy("name").agg(F.max("is_dir").alias("is_dir"))


def sample_corpus(files: DataFrame, fraction: float = 0.1, seed: int = 42, root: str = DEFAULT_ROOT,
                  suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Keep each selected file independently with probability ``fraction``.

    The draw is a hash of the path and the seed, so the sample does not depend
    on how the listing is partitioned.
    """
    u = (F.xxhash64(F.col("path"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return scan_audio_files(files, root, suffix).filter(u < F.lit(fraction))


def read_file(path: str) -> bytes:
    """The content of a file, from a task."""
    store, name = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    with store.open_input_stream(name, compression=None) as file:
        return file.read()


def _per_clip(files: DataFrame, columns: Callable[[Callable[[], bytes | None]], list | None], schema: str) -> DataFrame:
    """``path`` of every file, repeated over the rows of what ``columns(read)`` gives, and these columns.

    ``read`` gives the file's content: the ``content`` column or, without one,
    what the task reads from ``location``. Spark bounds the batches that reach
    Python by bytes, and each file leaves as a batch of its own.
    """
    target = to_arrow_schema(T.StructType.fromDDL(schema))
    stored = "content" in files.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, source in zip(*batch.columns):
                found = columns(source.as_py if stored else partial(read_file, source.as_py()))
                if found:
                    values = [value if isinstance(value, pa.Array) else pa.array(value, field.type)
                              for value, field in zip(found, list(target)[1:])]
                    yield pa.RecordBatch.from_arrays([pa.repeat(path, len(values[0])), *values], names=target.names)

    ship_package(files.sparkSession)
    return files.select("path", "content" if stored else "location").mapInArrow(run, schema)


def _error_text(err: Exception) -> str:
    return f"{type(err).__name__}: {err}"


def _rows(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    values = np.ascontiguousarray(values)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def load_clips(files: DataFrame, decoder=None) -> DataFrame:
    """``path, sample_rate, n_samples, samples, error``: mono clips of at most 30 s at 22,050 Hz."""

    def columns(read):
        try:
            y = dsp.load_clip(read(), decoder=decoder)[1]
            return [[dsp.TARGET_RATE], [len(y)], _rows(y.astype(np.float32)[None]), [None]]
        except Exception as err:
            return [[None], [None], [None], [_error_text(err)]]

    return _per_clip(files, columns, "path string, sample_rate int, n_samples int, samples array<float>, error string")


def clip_properties(files: DataFrame) -> DataFrame:
    """Header facts of each decodable file (no samples are decoded)."""

    def columns(read):
        try:
            info = dsp.parse_wav(read())
        except Exception:
            return None
        seconds = info.frames / info.sample_rate
        return [[info.sample_rate], [info.channels], [info.frames], [seconds], [seconds > dsp.MAX_SECONDS]]

    return _per_clip(files, columns, "path string, sample_rate int, channels int, frames long, seconds double, truncated boolean")


def _frame_stage(files: DataFrame, value: str, compute: Callable[[np.ndarray], np.ndarray | pa.Array], decoder) -> DataFrame:
    def columns(read):
        try:
            y = dsp.load_clip(read(), decoder=decoder)[1]
        except Exception:
            return None
        values = compute(y)
        return [np.arange(len(values), dtype=np.int32), values]

    return _per_clip(files, columns, f"path string, frame int, {value}")


def zero_crossing_rate(files: DataFrame, decoder=None) -> DataFrame:
    """``path, frame, rate`` per frame of every decodable clip."""
    return _frame_stage(files, "rate double", dsp.zero_crossing_rate, decoder)


def mfcc(files: DataFrame, decoder=None) -> DataFrame:
    """``path, frame, coefficients`` (13 per frame)."""
    return _frame_stage(files, "coefficients array<double>",
                        lambda y: _rows(np.asarray(dsp.mfcc_from_magnitude(dsp.magnitude_spectrogram(y)), np.float64)), decoder)


def spectral_centroid(files: DataFrame, decoder=None) -> DataFrame:
    """``path, frame, centroid_hz``."""
    return _frame_stage(files, "centroid_hz double", lambda y: dsp.centroid_from_magnitude(dsp.magnitude_spectrogram(y)), decoder)


def extract_features(files: DataFrame, decoder=None) -> DataFrame:
    """``path, features, error``: the 15-number vector, or the reason the file failed."""

    def columns(read):
        try:
            return [_rows(np.asarray(dsp.clip_features(dsp.load_clip(read(), decoder=decoder)[1]), np.float64)[None]), [None]]
        except Exception as err:
            return [[None], [_error_text(err)]]

    return _per_clip(files, columns, "path string, features array<double>, error string")


def feature_records(extracted: DataFrame, *keep: str) -> DataFrame:
    """``path, track_key, track_id`` from each file name, and the columns ``keep``."""
    key = P.track_key_of_path("path")
    return extracted.select("path", key.alias("track_key"), P.integer_key(key).alias("track_id"), *keep)


def assign_batches(extracted: DataFrame, size: int = 1000) -> DataFrame:
    """Number rows by path (byte order) from 0 and cut them into batches of ``size``.

    Numbering is a range-partitioned, offset-corrected row number, so no single
    task sees the whole table.
    """
    numbered = positions_within_groups(extracted.withColumn("_all", F.lit(0)), ["_all"], ["path"],
                                       out="row_number").drop("_all")
    return numbered.withColumn("batch_id", (F.col("row_number") / F.lit(size)).cast("int"))
