"""K-means on scaled track vectors, cluster assignment and clustering quality.

Centres and per-cluster statistics are model-sized (one row per cluster), so they
are collected once (as many rows as the fit was asked for) and applied as literal
arithmetic in a narrow projection. Quality measures use the closed form of mean
squared distances to a cluster, so no pairwise join between tracks is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.vectors import dot_sql, num, sql_array

ROWS_PER_PARTITION = 100_000


@dataclass
class KMeansResult:
    centres: list[list[float]]
    training_cost: float
    iterations: int
    model: object


def kmeans_fit(
    df: DataFrame,
    col: str = "scaled",
    k: int = 10,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    init_steps: int = 2,
    partitions: int | None = None,
    id_col: str = "track_id",
    rows: int | None = None,
) -> KMeansResult:
    """Euclidean k-means (k-means|| initialisation) with MLlib.

    The input is hash-partitioned on the id into a number of partitions that
    depends only on the row count (about ``ROWS_PER_PARTITION`` each) and sorted
    within them, so the same rows give the same model whatever the input layout
    or the session's shuffle settings were. Pass ``rows`` when the count is
    already known.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if rows is None and partitions is None:
        rows = df.count()
    parts = partitions or max(1, math.ceil(rows / ROWS_PER_PARTITION))
    data = (
        df.select(id_col, array_to_vector(col).alias("_v"))
        .repartition(parts, id_col)
        .sortWithinPartitions(id_col)
        .persist()
    )
    try:
        km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initSteps=init_steps,
                    featuresCol="_v", predictionCol="_c")
        model = km.fit(data)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
        summary = model.summary
        return KMeansResult(centres, float(summary.trainingCost), int(summary.numIter), model)
    finally:
        data.unpersist()


def centres_table(spark, centres: list[list[float]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )


def centres_from_table(centre_df: DataFrame) -> dict[int, list[float]]:
    rows = centre_df.select("cluster", "centre").collect()
    return {int(r["cluster"]): [float(x) for x in r["centre"]] for r in rows}


def squared_distance_sql(col: str, centre: list[float]) -> str:
    terms = [f"POWER(`{col}`[{d}] - {num(c)}, 2)" for d, c in enumerate(centre)]
    return "(" + (" + ".join(terms) if terms else "0.0D") + ")"


def nearest_centre(col: str, centres: dict[int, list[float]]) -> Column:
    """Cluster number of the nearest centre; ties go to the lowest number."""
    candidates = [
        f"named_struct('d', {squared_distance_sql(col, c)}, 'c', {int(i)})" for i, c in sorted(centres.items())
    ]
    return F.expr(f"array_min(array({', '.join(candidates)})).c")


def assign_clusters(df: DataFrame, centres: dict[int, list[float]], col: str = "scaled", out: str = "cluster") -> DataFrame:
    return df.withColumn(out, nearest_centre(col, centres).cast("int"))


def _own_centre(col: str, centres: dict[int, list[float]]):
    """(centre of the row's cluster or null, squared distance to it)."""
    mapping = "map(" + ", ".join(
        f"{int(i)}, array({', '.join(num(v) for v in c)})" for i, c in sorted(centres.items())) + ")"
    centre = F.expr(f"element_at({mapping}, cluster)") if centres else F.lit(None).cast("array<double>")
    dist = F.aggregate(F.zip_with(F.col(col), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    return centre, dist


def wssse(points: DataFrame, centres: dict[int, list[float]], col: str = "scaled") -> DataFrame:
    """Sum of squared distances to the assigned centre; null if a cluster has no centre."""
    centre, dist = _own_centre(col, centres)
    return points.agg(
        F.when(F.count_if(centre.isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.sum(F.when(centre.isNotNull(), dist)), F.lit(0.0)))
        .alias("wssse")
    )


def centre_distances(points: DataFrame, centres: dict[int, list[float]], col: str = "scaled") -> DataFrame:
    """Each point's squared distance to its own cluster's centre (null without one)."""
    _, dist = _own_centre(col, centres)
    return points.withColumn("sq_distance", dist)


# ---------------------------------------------------------------- silhouette

@dataclass
class ClusterMoments:
    """Per cluster: size, coordinate sums and the sum of squared norms."""

    sizes: dict[int, int]
    sums: dict[int, list[float]]
    sq_norms: dict[int, float]


def cluster_moments(points: DataFrame, dims: int, col: str = "scaled") -> ClusterMoments:
    norm = F.aggregate(F.transform(col, lambda x: x * x), F.lit(0.0), lambda s, v: s + v)
    agg = points.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        sql_array([f"sum(`{col}`[{d}])" for d in range(dims)]).alias("s"),
        F.sum(norm).alias("q"),
    )
    rows = agg.collect()
    return ClusterMoments(
        {int(r["cluster"]): int(r["n"]) for r in rows},
        {int(r["cluster"]): [float(x) for x in r["s"]] for r in rows},
        {int(r["cluster"]): float(r["q"]) for r in rows},
    )


def _dot(col: str, vec: list[float]) -> str:
    return dot_sql(col, vec)


def silhouette_scores(points: DataFrame, moments: ClusterMoments, col: str = "scaled") -> DataFrame:
    """Per-point silhouette ``s`` with squared Euclidean distance.

    The mean squared distance from x to the members of cluster c is
    ``|x|^2 + Q_c / N_c - 2 x.S_c / N_c``; for x's own cluster it is scaled by
    ``N / (N - 1)`` to leave x itself out. A one-member cluster scores 0.
    The distances to all clusters are computed once per point as an array.
    """
    clusters = sorted(moments.sizes)
    norm = F.aggregate(F.transform(col, lambda x: x * x), F.lit(0.0), lambda s, v: s + v)
    dists = sql_array([
        f"{num(moments.sq_norms[c] / moments.sizes[c])} - {num(2.0 / moments.sizes[c])} * {_dot(col, moments.sums[c])}"
        for c in clusters
    ])
    index = F.expr("map(" + ", ".join(f"{c}, {i}" for i, c in enumerate(clusters)) + ")")
    sizes = F.expr("array(" + ", ".join(str(moments.sizes[c]) for c in clusters) + ")")
    staged = points.select("*", norm.alias("_xx"), dists.alias("_d"), F.element_at(index, F.col("cluster")).alias("_i"))
    own_n = F.get(sizes, F.col("_i"))
    own = F.col("_xx") + F.get(F.col("_d"), F.col("_i"))
    a = own * own_n / (own_n - 1)
    others = F.filter(F.col("_d"), lambda v, j: j != F.col("_i"))
    b = F.col("_xx") + F.array_min(others)
    s = (
        F.when(own_n <= 1, F.lit(0.0))
        .when(a < b, F.lit(1.0) - a / b)
        .when(a > b, b / a - F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return staged.withColumn("silhouette", s).drop("_xx", "_d", "_i")


def silhouette(points: DataFrame, dims: int, col: str = "scaled") -> DataFrame:
    """Mean silhouette as one row; null when fewer than two clusters are used."""
    moments = cluster_moments(points, dims, col)
    if len(moments.sizes) < 2:
        return points.sparkSession.createDataFrame([(None,)], "silhouette double")
    return silhouette_scores(points, moments, col).agg(F.avg("silhouette").alias("silhouette"))


def silhouette_per_cluster(points: DataFrame, dims: int, col: str = "scaled") -> DataFrame:
    moments = cluster_moments(points, dims, col)
    if len(moments.sizes) < 2:
        return points.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), F.lit(None).cast("double").alias("silhouette"))
    return silhouette_scores(points, moments, col).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("silhouette").alias("silhouette"))


def hoeffding_sample_size(error: float, failure_probability: float, value_range: float = 2.0) -> int:
    """Sample size for which a mean of values in a range of width ``value_range``
    is within ``error`` of the population mean with the given failure probability."""
    return int(math.ceil(value_range ** 2 * math.log(2.0 / failure_probability) / (2.0 * error ** 2)))


def approximate_silhouette(points: DataFrame, dims: int, col: str = "scaled", error: float = 0.02,
                           failure_probability: float = 0.01, seed: int = 7) -> DataFrame:
    """Mean silhouette estimated from a uniform sample of points.

    Cluster statistics are exact (one aggregation); only the per-point scores are
    evaluated on a sample whose size follows Hoeffding's bound, so the estimate is
    within ``error`` of the exact mean with probability at least
    ``1 - failure_probability``. Small inputs are scored in full.
    """
    moments = cluster_moments(points, dims, col)
    if len(moments.sizes) < 2:
        return points.sparkSession.createDataFrame([(None,)], "silhouette double")
    n = sum(moments.sizes.values())
    need = hoeffding_sample_size(error, failure_probability)
    # Ask for a margin above the bound so the Bernoulli sample size falls short with negligible probability.
    fraction = min(1.0, (need + 6.0 * math.sqrt(need) + 100.0) / max(n, 1))
    sample = points if fraction >= 1.0 else points.sample(withReplacement=False, fraction=fraction, seed=seed)
    return silhouette_scores(sample, moments, col).agg(F.avg("silhouette").alias("silhouette"))


def cluster_summary(points: DataFrame, dims: int, col: str = "scaled", id_col: str = "track_id") -> DataFrame:
    return points.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        sql_array([f"avg(`{col}`[{d}])" for d in range(dims)]).alias("mean"),
        F.min(id_col).alias("min_track_id"),
        F.max(id_col).alias("max_track_id"),
    )
