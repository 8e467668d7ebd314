"""Training the track clustering model and measuring it.

The training table is written once and read back, which cuts the lineage: the
scaler fit, every k-means iteration, the assignment and the quality measures
all read the same small Parquet table instead of re-parsing the raw store.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import clustering as C
from tunelake.operators import features as FT
from tunelake.operators import vectors as V
from tunelake.operators.ranking import positions_within_groups
from tunelake.plans import features as PF
from tunelake.session import new_run_dir
from tunelake.sources.tables import read_table

DIMS = FT.FEATURE_DIMS


@dataclass
class TrackModel:
    """A clustering of the valid tracks, as stored below ``out_dir``."""

    scaler: V.MinMaxScaler
    centres: dict[int, list[float]]
    points: DataFrame               # track_id, track_key, cluster, scaled
    fit: C.KMeansResult | None      # None for a model read back from its folder
    out_dir: str

    @property
    def assignments(self) -> DataFrame:
        return self.points.select("track_id", "cluster")

    @property
    def scaled(self) -> DataFrame:
        return self.points.select("track_id", "track_key", "scaled")


def fit_tracks(spark: SparkSession, tracks: DataFrame, out_dir: str | None = None, k: int = 10,
               seed: int = 1, max_iter: int = 20, tol: float = 1e-4, dims: int = DIMS) -> TrackModel:
    """Scale ``tracks`` (``track_id, track_key, features``), fit k-means, assign, and store all of it.

    The folder holds ``model/bounds``, ``model/centres`` and ``assignments``; the
    latter carries the scaled vectors, so that quality measures need no join.
    """
    out_dir = out_dir or new_run_dir(spark, "track-model")
    tracks.write.mode("overwrite").parquet(f"{out_dir}/training")
    tracks = spark.read.parquet(f"{out_dir}/training")
    scaler = V.fit_minmax(tracks, "features", dims)
    scaled = scaler.transform(tracks, "features", "scaled").select("track_id", "track_key", "scaled")
    fit = C.kmeans_fit(scaled, "scaled", k=k, seed=seed, max_iter=max_iter, tol=tol, rows=scaler.n)
    points = C.assign_clusters(scaled, dict(enumerate(fit.centres)), "scaled")
    points.select("track_id", "track_key", "cluster", "scaled").write.mode("overwrite").parquet(f"{out_dir}/assignments")
    scaler.table(spark).write.mode("overwrite").parquet(f"{out_dir}/model/bounds")
    C.centres_table(spark, fit.centres).write.mode("overwrite").parquet(f"{out_dir}/model/centres")
    model = load_track_model(spark, out_dir)
    model.fit = fit
    return model


def load_track_model(spark: SparkSession, model_dir: str) -> TrackModel:
    """Read a stored model; nothing is fitted."""
    return TrackModel(
        V.minmax_from_table(spark.read.parquet(f"{model_dir}/model/bounds")),
        C.centres_from_table(spark.read.parquet(f"{model_dir}/model/centres")),
        spark.read.parquet(f"{model_dir}/assignments"), None, model_dir)


def fit_track_model(spark: SparkSession, folder: str, out_dir: str | None = None, **settings) -> TrackModel:
    """Validate and deduplicate the feature snapshot, then fit and store a model of it."""
    return fit_tracks(spark, PF.training_vectors(spark, folder), out_dir, **settings)


def track_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> TrackModel:
    """The model stored in ``model_dir``, or a new one where no folder is given."""
    return load_track_model(spark, model_dir) if model_dir else fit_track_model(spark, folder)


def train_track_clusters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the model, write it and the assignment table, and report quality.

    The report counts rejected rows apart from superseded documents, and holds
    silhouette, WSSSE of the final centres and MLlib's training cost.
    """
    m = fit_track_model(spark, folder, out_dir)
    status = FT.validate_feature_vectors(read_table(spark, folder, "feature_snapshot"))
    status.filter(F.col("status") != "valid").write.mode("overwrite").parquet(f"{m.out_dir}/rejected_rows")
    left_out = spark.read.parquet(f"{m.out_dir}/rejected_rows").agg(
        F.count_if(F.col("status") != "superseded").alias("rejected"),
        F.count_if(F.col("status") == "superseded").alias("superseded")).first()
    write_report(spark, m, rejected_rows=left_out["rejected"], superseded_rows=left_out["superseded"])
    return m.assignments


def write_report(spark: SparkSession, m: TrackModel, **more) -> None:
    """Write the quality of a model that was just fitted, and the numbers ``more``, beside it."""
    sil = C.silhouette(m.points, len(m.scaler.mins)).collect()[0]["silhouette"]
    cost = C.wssse(m.points, m.centres).collect()[0]["wssse"]
    report = {**more, "silhouette": sil, "wssse": cost, "training_cost": m.fit.training_cost, "iterations": m.fit.iterations}
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{m.out_dir}/report")


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    m = fit_track_model(spark, folder)
    return spark.read.parquet(f"{m.out_dir}/model/centres")


def assign_clusters(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Assign every valid track to the nearest centre of a stored model."""
    if model_dir is None:
        return fit_track_model(spark, folder).assignments
    m = load_track_model(spark, model_dir)
    scaled = m.scaler.transform(PF.training_vectors(spark, folder), "features", "scaled")
    return C.assign_clusters(scaled, m.centres, "scaled").select("track_id", "cluster")


def silhouette(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    return C.silhouette(track_model(spark, folder, model_dir).points, DIMS)


def approximate_silhouette(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    return C.approximate_silhouette(track_model(spark, folder, model_dir).points, DIMS)


def silhouette_per_cluster(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    return C.silhouette_per_cluster(track_model(spark, folder, model_dir).points, DIMS)


def wssse(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    m = track_model(spark, folder, model_dir)
    return C.wssse(m.points, m.centres)


def track_centre_distance(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Each track's squared distance to its centre and its rank (farthest first) in its cluster."""
    m = track_model(spark, folder, model_dir)
    dist = C.centre_distances(m.points, m.centres).select("track_id", "cluster", "sq_distance")
    ranked = positions_within_groups(dist, ["cluster"], [F.col("sq_distance").desc(), F.col("track_id").asc()],
                                     out="rank", start=1)
    return ranked.select("track_id", "cluster", "sq_distance", F.col("rank").cast("int").alias("rank"))


def cluster_summary(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    return C.cluster_summary(track_model(spark, folder, model_dir).points, DIMS)


def kmeans_k_sweep(spark: SparkSession, folder: str, k_values=range(2, 21), parallelism: int = 4) -> DataFrame:
    """Fit k-means for each k and report silhouette and WSSSE of that fit.

    The fits are independent Spark jobs and are submitted from a few threads so
    that small fits share the cluster instead of running one after another.
    """
    out_dir = new_run_dir(spark, "k-sweep")
    tracks = PF.training_vectors(spark, folder)
    tracks.write.mode("overwrite").parquet(f"{out_dir}/training")
    tracks = spark.read.parquet(f"{out_dir}/training")
    scaler = V.fit_minmax(tracks, "features", DIMS)
    scaled = scaler.transform(tracks, "features", "scaled").select("track_id", "scaled").cache()

    def one(k: int):
        fit = C.kmeans_fit(scaled, "scaled", k=k, seed=1, rows=scaler.n)
        centres = dict(enumerate(fit.centres))
        points = C.assign_clusters(scaled, centres, "scaled")
        sil = C.silhouette(points, DIMS).collect()[0]["silhouette"]
        cost = C.wssse(points, centres).collect()[0]["wssse"]
        return (int(k), sil, cost)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(one, list(k_values)))
    scaled.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double, wssse double")


# Reference SQL for the quality measures, over an ``assignments`` view
# (track_id, cluster), a ``centres`` view (cluster, centre) and a ``scaled``
# view (track_id, scaled) of the same clustering.

CLUSTER_SUMMARY_SQL = """WITH pts AS (SELECT a.cluster, a.track_id, s.scaled FROM assignments a JOIN scaled s USING (track_id)),
dims AS (SELECT cluster, d, avg(scaled[d + 1]) AS m FROM pts, range(10) t(d) GROUP BY cluster, d),
means AS (SELECT cluster, list(m ORDER BY d) AS mean FROM dims GROUP BY cluster)
SELECT p.cluster, count(*) AS size, any_value(mn.mean) AS mean, min(p.track_id) AS min_track_id,
       max(p.track_id) AS max_track_id
FROM pts p JOIN means mn USING (cluster) GROUP BY p.cluster"""

WSSSE_SQL = """SELECT sum(list_sum(list_transform(list_zip(s.scaled, c.centre), lambda p: (p[1] - p[2]) ** 2))) AS wssse
FROM assignments a JOIN scaled s USING (track_id) JOIN centres c USING (cluster)"""

SILHOUETTE_SQL = """WITH pts AS (SELECT a.track_id, a.cluster, s.scaled FROM assignments a JOIN scaled s USING (track_id)),
pair AS (
  SELECT p.track_id, p.cluster, q.cluster AS other,
         avg(list_sum(list_transform(list_zip(p.scaled, q.scaled), lambda z: (z[1] - z[2]) ** 2))) AS mean_d,
         count(*) AS n
  FROM pts p JOIN pts q ON p.track_id <> q.track_id GROUP BY 1, 2, 3
), per AS (
  SELECT track_id,
         max(CASE WHEN other = cluster THEN mean_d END) AS a,
         min(CASE WHEN other <> cluster THEN mean_d END) AS b
  FROM pair GROUP BY track_id
)
SELECT avg(CASE WHEN a IS NULL THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END)
       AS silhouette FROM per"""
