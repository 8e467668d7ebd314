"""Audio jobs: corpus listing, per-clip features and the feature ETL.

The ETL decodes and extracts once, writes the raw vectors (which cuts the
lineage and keeps the expensive stage from running twice), standardises and
reduces them, and appends the records to the feature store and to the CSV
interchange dataset. Each run writes into its own ``run_id`` folders with
overwrite, so restarting a stopped run stores each file's record once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import audio as A
from tunelake.operators import vectors as V
from tunelake.operators.clustering import assign_clusters
from tunelake.plans.clusters import track_model
from tunelake.session import new_run_dir
from tunelake.sources import collection as COL
from tunelake.sources.tables import read_table, table_path

RAW_DIMS = 15


def audio_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audio_files")


def selected_files(spark: SparkSession, folder: str, root: str = A.DEFAULT_ROOT,
                   suffix: str = A.DEFAULT_SUFFIX) -> DataFrame:
    return A.select_audio_files(audio_files(spark, folder), root, suffix)


def scan_audio_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.scan_audio_files(audio_files(spark, folder))


def list_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return A.list_catalog(audio_files(spark, folder))


def sample_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return A.sample_corpus(audio_files(spark, folder))


def load_clips(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decoded clips; undecodable files are written to a rejects table."""
    out_dir = out_dir or new_run_dir(spark, "clips")
    clips = A.load_clips(selected_files(spark, folder))
    clips.write.mode("overwrite").parquet(f"{out_dir}/clips")
    clips = spark.read.parquet(f"{out_dir}/clips")
    clips.filter(F.col("error").isNotNull()).select("path", "error").write.mode("overwrite").parquet(
        f"{out_dir}/rejects")
    return clips.filter(F.col("error").isNull()).drop("error")


def zero_crossing_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.zero_crossing_rate(selected_files(spark, folder))


def mfcc(spark: SparkSession, folder: str) -> DataFrame:
    return A.mfcc(selected_files(spark, folder))


def spectral_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return A.spectral_centroid(selected_files(spark, folder))


def clip_properties(spark: SparkSession, folder: str) -> DataFrame:
    return A.clip_properties(selected_files(spark, folder))


def extracted(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Run the extraction stage once and keep its result (``path, features, error``)."""
    A.extract_features(selected_files(spark, folder)).write.mode("overwrite").parquet(f"{out_dir}/raw")
    return spark.read.parquet(f"{out_dir}/raw")


def extract_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "extract")
    raw = extracted(spark, folder, out_dir)
    raw.filter(F.col("error").isNotNull()).select("path", "error").write.mode("overwrite").parquet(
        f"{out_dir}/rejects")
    return raw.filter(F.col("error").isNull()).select("path", "features")


def quarantine_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    raw = extracted(spark, folder, new_run_dir(spark, "extract"))
    return raw.filter(F.col("error").isNotNull()).select("path", "error")


def feature_records(spark: SparkSession, folder: str) -> DataFrame:
    raw = extracted(spark, folder, new_run_dir(spark, "extract"))
    return A.feature_records(raw.filter(F.col("error").isNull()))


def assign_batches(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    raw = extracted(spark, folder, new_run_dir(spark, "extract"))
    return A.assign_batches(raw.filter(F.col("error").isNull()).select("path"), size).select(
        "path", "row_number", "batch_id")


def run_feature_etl(spark: SparkSession, files: DataFrame, out_dir: str, run_id: str | None = None,
                    store: COL.FeatureStore | None = None, csv_dir: str | None = None,
                    batch_size: int | None = None, n_components: int = 10, decoder=None) -> DataFrame:
    """Decode, extract, standardise, reduce and store feature records.

    ``batch_size=None`` fits standardisation and components over all extracted
    files; a batch size fits them per batch of files in path order (vectors of
    different batches are then not comparable). Returns
    ``path, track_key, track_id, [batch_id,] audio_features``. ``decoder``
    replaces the built-in WAV reader (see ``audio_dsp.load_clip``).
    """
    spark = files.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    A.extract_features(files, decoder).write.mode("overwrite").parquet(f"{out_dir}/raw")
    raw = spark.read.parquet(f"{out_dir}/raw")
    raw.filter(F.col("error").isNotNull()).select("path", "error").write.mode("overwrite").parquet(
        f"{out_dir}/rejects")
    good = raw.filter(F.col("error").isNull()).select("path", "features")
    if batch_size is None:
        scaler, model = V.fit_standardized_pca(good, "features", RAW_DIMS, n_components)
        reduced = good.withColumn("audio_features", V.raw_projection(scaler, model, "features"))
    else:
        numbered = A.assign_batches(good, batch_size)
        z = V.standardize(numbered, "features", RAW_DIMS, by="batch_id")
        reduced = V.reduce_pca_grouped(z, "features", RAW_DIMS, "batch_id", n_components, out="audio_features")
    records = A.feature_records(reduced, *(["batch_id"] if batch_size else []), "audio_features")
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    if store is not None:
        store.append(records, run_id)
    if csv_dir is not None:
        COL.append_features_csv(records, csv_dir, run_id)
    return records


def audio_feature_etl(spark: SparkSession, folder: str, out_dir: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """The ETL into the store of ``out_dir``. A batch that is started again takes its ``run_id`` again."""
    out_dir = out_dir or new_run_dir(spark, "feature-etl")
    store = COL.FeatureStore(spark, f"{out_dir}/store", base=table_path(folder, "feature_snapshot"))
    return run_feature_etl(spark, selected_files(spark, folder), f"{out_dir}/work", run_id=run_id,
                           store=store, csv_dir=f"{out_dir}/features_csv")


def audio_feature_etl_batched(spark: SparkSession, folder: str, out_dir: str | None = None,
                              batch_size: int = 1000, run_id: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "feature-etl-batched")
    store = COL.FeatureStore(spark, f"{out_dir}/store", base=table_path(folder, "feature_snapshot"))
    return run_feature_etl(spark, selected_files(spark, folder), f"{out_dir}/work", run_id=run_id,
                           store=store, csv_dir=f"{out_dir}/features_csv", batch_size=batch_size)


def append_collection(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The store after appending the ETL's records to the delivered snapshot."""
    out_dir = out_dir or new_run_dir(spark, "append-collection")
    records = run_feature_etl(spark, selected_files(spark, folder), f"{out_dir}/work")
    store = COL.FeatureStore(spark, f"{out_dir}/store", base=table_path(folder, "feature_snapshot"))
    store.append(records, uuid.uuid4().hex[:12])
    return store.read()


def append_features_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The lines appended for the ETL's records, read back from the CSV dataset."""
    out_dir = out_dir or new_run_dir(spark, "append-csv")
    records = run_feature_etl(spark, selected_files(spark, folder), f"{out_dir}/work")
    target = COL.append_features_csv(records, f"{out_dir}/features_csv", uuid.uuid4().hex[:12])
    return COL.read_features_lines(spark, target)


def score_new_tracks(spark: SparkSession, folder: str, out_dir: str | None = None,
                     model_dir: str | None = None) -> DataFrame:
    """Place the ETL's new records into the clusters of a stored model.

    Without ``model_dir``, a model of the feature snapshot is stored first.
    Records of another length than the model's are written to ``rejects``.
    """
    out_dir = out_dir or new_run_dir(spark, "score-new")
    model = track_model(spark, folder, model_dir)
    records = run_feature_etl(spark, selected_files(spark, folder), f"{out_dir}/work")
    dims = len(model.scaler.mins)
    records.filter(F.size("audio_features") != dims).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    scaled = model.scaler.transform(records.filter(F.size("audio_features") == dims), "audio_features", "scaled")
    return assign_clusters(scaled, model.centres, "scaled").select("path", "track_key", "cluster")


def read_collection(spark: SparkSession, folder: str) -> DataFrame:
    return COL.read_collection(spark, table_path(folder, "feature_snapshot"))


def export_feature_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dump the collection to CSV and read the dump back with every column as text."""
    out_dir = out_dir or new_run_dir(spark, "snapshot-export")
    COL.export_snapshot_csv(read_collection(spark, folder), f"{out_dir}/snapshot_csv")
    return spark.read.options(**COL.CSV_OPTIONS).option("header", True).csv(f"{out_dir}/snapshot_csv")


def read_features_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read a snapshot CSV (written here by the export) into typed rows."""
    out_dir = out_dir or new_run_dir(spark, "snapshot-read")
    COL.export_snapshot_csv(read_collection(spark, folder), f"{out_dir}/snapshot_csv")
    return COL.read_features_csv(spark, f"{out_dir}/snapshot_csv")


# ------------------------------------------------------------------ reference SQL (DuckDB)

SELECTED_AUDIO_FILES_SQL = """SELECT path, length FROM audio_files
WHERE starts_with(path, '/corpus/') AND ends_with(path, '.wav')"""

CATALOG_ENTRIES_SQL = """SELECT name, bool_or(is_dir) AS is_dir FROM (
  SELECT split_part(substr(path, 16), '/', 1) AS name, contains(substr(path, 16), '/') AS is_dir
  FROM audio_files WHERE starts_with(path, '/corpus/tracks/')
) WHERE name <> '' GROUP BY name"""

STORED_DOCUMENTS_SQL = "SELECT _id, track_id, audio_features FROM feature_snapshot"

TYPED_SNAPSHOT_SQL = """SELECT _id,
       CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
       NULLIF(audio_features, '') AS audio_features
FROM feature_snapshot"""
