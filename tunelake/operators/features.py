"""Stored feature vectors: parsing, validation and one clean vector per track.

The store keeps vectors as text such as '[0.5, -1e-05, ...]' and may hold
several documents per track (re-runs), unparsable text, short vectors and keys
that are not numbers. Everything here is row-local except the choice of one
document per track, which is an aggregation with map-side combining, so a track
stored many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import parsing as P

FEATURE_DIMS = 10


def parse_feature_string(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse vector text into arrays of 32-bit floats.

    Returns ``(parsed, rejects)``: ``parsed`` has ``_id, track_id, features``
    (any length, NaN and infinities allowed), ``rejects`` has ``_id, audio_features``
    for null text, '[]' or any element that is not a number.
    """
    elems = P.vector_elements("audio_features")
    staged = snapshot.select(
        "_id", "track_id", "audio_features",
        F.coalesce(P.all_elements(elems, P.element_is_number), F.lit(False)).alias("_ok"),
        P.vector_values(elems, "float").alias("features"),
    )
    parsed = staged.filter("_ok").select("_id", "track_id", "features")
    rejects = staged.filter(~F.col("_ok")).select("_id", "audio_features")
    return parsed, rejects


def to_dense_vector(parsed: DataFrame, col: str = "features") -> DataFrame:
    """Turn an array column into the ML dense vector type (floats widen exactly to doubles)."""
    from pyspark.ml.functions import array_to_vector

    return parsed.select("_id", array_to_vector(F.transform(col, lambda x: x.cast("double"))).alias(col))


def _classified(snapshot: DataFrame, dims: int) -> DataFrame:
    """Row-local checks; ``status`` is null for rows that pass every check.

    Elements are tested one by one, because a pattern over the whole text needs
    stack space for each element and vectors can be very long.
    """
    inner = P.vector_inner_text("audio_features")
    staged = snapshot.select("_id", "track_id", "audio_features", inner.alias("_in"))
    parts = F.transform(F.split("_in", ","), lambda x: F.regexp_replace(x, P.OUTER_SPACE, ""))
    # Models read 32-bit numbers, so one beyond their range is as unusable as an infinite one.
    finite = lambda x: x.rlike(P.DECIMAL_NUMBER) & (F.abs(x.try_cast("double")).cast("float") < F.lit(float("inf")))
    staged = staged.select(
        "_id", "track_id", "audio_features",
        F.when(F.coalesce(F.col("track_id").rlike(P.DIGITS_ONLY), F.lit(False)),
               F.col("track_id").try_cast("long")).alias("id"),
        F.coalesce(F.forall(parts, P.element_is_number), F.lit(False)).alias("_numeric"),
        F.coalesce(F.forall(parts, finite), F.lit(False)).alias("_finite"),
        F.size(parts).alias("_n"),
        F.expr("array(" + ", ".join(
            f"try_cast(regexp_replace(get(split(_in, ','), {d}), '{P.OUTER_SPACE_SQL}', '') AS DOUBLE)"
            for d in range(dims)) + ")").alias("features"),
    )
    status = (
        F.when(F.col("id").isNull(), F.lit("bad_key"))
        .when(F.col("audio_features").isNull(), F.lit("null_vector"))
        .when(~F.col("_numeric"), F.lit("unparsable"))
        .when(~F.col("_finite"), F.lit("not_finite"))
        .when(F.col("_n") != dims, F.lit("wrong_length"))
    )
    return staged.select("_id", "track_id", "id", status.alias("status"), "features")


def validate_feature_vectors(snapshot: DataFrame, dims: int = FEATURE_DIMS) -> DataFrame:
    """Status of every stored row: the first failing check, 'superseded' or 'valid'.

    A valid row is superseded when another valid row of the same integer id has a
    greater ``_id``. Output: ``_id, track_id, status``.
    """
    rows = _classified(snapshot, dims)
    newest = (
        rows.filter(F.col("status").isNull())
        .groupBy("id")
        .agg(F.max("_id").alias("_newest"))
    )
    joined = rows.join(newest, "id", "left")
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("_id") < F.col("_newest"), F.lit("superseded"))
        .otherwise(F.lit("valid"))
    )
    return joined.select("_id", "track_id", status.alias("status"))


def valid_tracks(snapshot: DataFrame, dims: int = FEATURE_DIMS) -> DataFrame:
    """The training table: one clean vector per integer track id.

    Among valid rows sharing an id the greatest ``_id`` wins. Output:
    ``track_id bigint, track_key string, features array<double>``.
    """
    rows = _classified(snapshot, dims).filter(F.col("status").isNull())
    best = rows.groupBy("id").agg(
        F.max(F.struct("_id", F.col("track_id").alias("key"), "features")).alias("w")
    )
    return best.select(
        F.col("id").alias("track_id"),
        F.col("w.key").alias("track_key"),
        F.col("w.features").alias("features"),
    )


def as_float32(values_col: str = "features") -> "F.Column":
    """Narrow each element to a 32-bit float and widen it back, as model training reads them."""
    return F.transform(values_col, lambda x: x.cast("float").cast("double"))
