"""Jobs over the stored feature collection: validation, training table, scaling, PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import features as FT
from tunelake.operators import vectors as V
from tunelake.session import new_run_dir
from tunelake.sources.tables import read_table

DIMS = FT.FEATURE_DIMS


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_snapshot")


def valid_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return FT.valid_tracks(snapshot(spark, folder))


def training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tracks with their vectors narrowed to 32-bit floats, as training reads them."""
    return valid_tracks(spark, folder).select("track_id", "track_key", FT.as_float32("features").alias("features"))


def scaled_tracks(spark: SparkSession, folder: str) -> tuple[DataFrame, V.MinMaxScaler]:
    """Valid tracks min-max scaled over the whole table (``track_id, track_key, scaled``)."""
    data = training_vectors(spark, folder)
    scaler = V.fit_minmax(data, "features", DIMS)
    return scaler.transform(data, "features", "scaled").drop("features"), scaler


# ------------------------------------------------------------------ registered jobs

def validate_feature_vectors(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Status of every stored row; non-valid rows are written to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "feature-validation")
    FT.validate_feature_vectors(snapshot(spark, folder)).write.mode("overwrite").parquet(f"{out_dir}/status")
    status = spark.read.parquet(f"{out_dir}/status")
    status.filter(F.col("status") != "valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return status


def dedupe_feature_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The training table (one vector per track id), written and read back."""
    out_dir = out_dir or new_run_dir(spark, "training-table")
    valid_tracks(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/tracks")
    return spark.read.parquet(f"{out_dir}/tracks")


def parse_feature_string(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "parsed-features")
    parsed, rejects = FT.parse_feature_string(snapshot(spark, folder))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    return spark.read.parquet(f"{out_dir}/parsed")


def to_dense_vector(spark: SparkSession, folder: str) -> DataFrame:
    parsed, _ = FT.parse_feature_string(snapshot(spark, folder))
    return FT.to_dense_vector(parsed)


def standardize_stats(spark: SparkSession, folder: str) -> DataFrame:
    return V.standardize_stats(valid_tracks(spark, folder), "features", DIMS)


def standardize(spark: SparkSession, folder: str, by: str | None = None) -> DataFrame:
    tracks = valid_tracks(spark, folder)
    return V.standardize(tracks, "features", DIMS, by=by).select("track_id", "features")


def reduce_pca(spark: SparkSession, folder: str, n_components: int = 10) -> DataFrame:
    tracks = valid_tracks(spark, folder)
    scaler, model = V.fit_standardized_pca(tracks, "features", DIMS, n_components)
    return tracks.select("track_id", V.raw_projection(scaler, model, "features").alias("components"))


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    _, model = V.fit_standardized_pca(valid_tracks(spark, folder), "features", DIMS, DIMS)
    return V.pca_components_table(model, spark)


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    _, model = V.fit_standardized_pca(valid_tracks(spark, folder), "features", DIMS, DIMS)
    return V.pca_variance_table(model, spark)


def minmax_stats(spark: SparkSession, folder: str) -> DataFrame:
    return V.minmax_stats(training_vectors(spark, folder), "features", DIMS)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    scaled, _ = scaled_tracks(spark, folder)
    return scaled.select("track_id", "scaled")


def lookup_track(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled vectors of the tracks named by plays (ids parsed from played file names)."""
    from tunelake.operators.recommend import lookup_track as lookup
    from tunelake.streaming.plays import decoded_plays

    plays = decoded_plays(read_table(spark, folder, "play_log"))
    from tunelake.functions import parsing as P

    seeds = plays.select(P.integer_key(P.strip_extension("song")).alias("track_id"))
    scaled, _ = scaled_tracks(spark, folder)
    return lookup(seeds, scaled)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the queries above return, over views named like
# the tables; the tests run them in DuckDB and compare.

DECIMAL_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

FEATURE_STATUS_CTE = rf"""
parsed AS (
  SELECT _id, track_id, audio_features,
         CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS id,
         list_transform(string_split(trim(audio_features, '[]'), ','),
                        lambda e: regexp_replace(e, '^\s+|\s+$', '', 'g')) AS el
  FROM feature_snapshot
), classified AS (
  SELECT *, CASE
    WHEN id IS NULL THEN 'bad_key'
    WHEN audio_features IS NULL THEN 'null_vector'
    WHEN NOT list_bool_and(list_transform(el, lambda e: regexp_full_match(e, '{DECIMAL_NUMBER_RE}')
                                  OR regexp_full_match(lower(e), '[+-]?(nan|inf|infinity)'))) THEN 'unparsable'
    WHEN NOT list_bool_and(list_transform(el, lambda e: regexp_full_match(e, '{DECIMAL_NUMBER_RE}')
                                  AND isfinite(TRY_CAST(e AS FLOAT)))) THEN 'not_finite'
    WHEN len(el) <> 10 THEN 'wrong_length'
  END AS status
  FROM parsed
), ranked AS (
  SELECT *, max(CASE WHEN status IS NULL THEN _id END) OVER (PARTITION BY id) AS newest FROM classified
), training AS (
  SELECT id AS track_id, track_id AS track_key,
         list_transform(el, lambda e: CAST(e AS DOUBLE)) AS features
  FROM ranked WHERE status IS NULL AND _id = newest
), training32 AS (
  SELECT track_id, track_key, list_transform(features, lambda x: CAST(CAST(x AS FLOAT) AS DOUBLE)) AS features
  FROM training
), bounds AS (
  SELECT d, min(features[d + 1]) AS lo, max(features[d + 1]) AS hi FROM training32, range(10) t(d) GROUP BY d
), scaled AS (
  SELECT track_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (features[d + 1] - lo) / (hi - lo) END ORDER BY d) AS scaled
  FROM training32, bounds GROUP BY track_id
)"""

FEATURE_STATUS_SQL = f"""WITH {FEATURE_STATUS_CTE}
SELECT _id, track_id, COALESCE(status, CASE WHEN _id < newest THEN 'superseded' ELSE 'valid' END) AS status
FROM ranked"""

TRAINING_TABLE_SQL = f"WITH {FEATURE_STATUS_CTE} SELECT track_id, track_key, features FROM training"

STANDARDIZE_STATS_SQL = f"""WITH {FEATURE_STATUS_CTE}
SELECT d AS dim, avg(features[d + 1]) AS mean, stddev_pop(features[d + 1]) AS stddev, count(*) AS count
FROM training, range(10) t(d) GROUP BY d"""

STANDARDIZED_TRACKS_SQL = f"""WITH {FEATURE_STATUS_CTE},
stats AS (SELECT d, avg(features[d + 1]) AS m, stddev_pop(features[d + 1]) AS s FROM training, range(10) t(d) GROUP BY d)
SELECT track_id, list(CASE WHEN s = 0 THEN 0.0 ELSE (features[d + 1] - m) / s END ORDER BY d) AS features
FROM training, stats GROUP BY track_id"""

MINMAX_STATS_SQL = f"WITH {FEATURE_STATUS_CTE} SELECT d AS dim, lo AS min, hi AS max FROM bounds"

MINMAX_SCALED_SQL = f"WITH {FEATURE_STATUS_CTE} SELECT track_id, scaled FROM scaled"

PARSED_FEATURES_SQL = rf"""WITH {FEATURE_STATUS_CTE}
SELECT _id, track_id, list_transform(el, lambda e: CASE
         WHEN regexp_full_match(e, '{DECIMAL_NUMBER_RE}') THEN CAST(e AS FLOAT)
         WHEN regexp_full_match(lower(e), '[+-]?nan') THEN CAST('nan' AS FLOAT)
         WHEN regexp_full_match(lower(e), '\+?inf(inity)?') THEN CAST('inf' AS FLOAT)
         ELSE CAST('-inf' AS FLOAT) END) AS features
FROM parsed
WHERE audio_features IS NOT NULL
  AND list_bool_and(list_transform(el, lambda e: regexp_full_match(e, '{DECIMAL_NUMBER_RE}')
                                   OR regexp_full_match(lower(e), '[+-]?(nan|inf|infinity)')))"""

DECODED_PLAYS_CTE = """
ok_plays AS (
  SELECT topic, "partition", "offset", decode(key) AS email, decode(value) AS song, "timestamp"
  FROM play_log
  WHERE key IS NOT NULL AND value IS NOT NULL AND try(decode(key)) IS NOT NULL AND try(decode(value)) IS NOT NULL
)"""

PLAYED_TRACK_LOOKUP_SQL = f"""WITH {FEATURE_STATUS_CTE}, {DECODED_PLAYS_CTE},
seeds AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS track_id
  FROM (SELECT CASE WHEN regexp_matches(song, '^.+\\.[^.]*$') THEN regexp_extract(song, '^(.+)\\.[^.]*$', 1)
                    ELSE song END AS stem FROM ok_plays)
)
SELECT track_id, scaled FROM scaled WHERE track_id IN (SELECT track_id FROM seeds WHERE track_id IS NOT NULL)"""
