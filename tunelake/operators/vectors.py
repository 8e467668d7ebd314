"""Scaling and principal components of fixed-width feature vectors.

Fitting is a single aggregation pass (map-side partial sums, one small result),
like MLlib's estimators: the fitted model is a handful of numbers per dimension,
collected to the driver and applied as literal arithmetic, so applying it is a
narrow, code-generated projection with no join and no shuffle. With a group key
(``by``) the statistics are computed per group and joined back on that key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def num(x: float) -> str:
    """A double literal in SQL text that reads back as exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)" if not np.isfinite(x) else f"{float(x)!r}D"


def _item(col: str, d: int) -> Column:
    return F.expr(f"`{col}`[{d}]")


def sql_array(items: list[str]) -> Column:
    """One array expression from SQL text elements (a single call, whatever the width)."""
    return F.expr("array(" + ", ".join(items) + ")")


def dot_sql(col: str, weights: list[float]) -> str:
    terms = [f"`{col}`[{d}] * {num(w)}" for d, w in enumerate(weights) if w != 0.0]
    return "(" + (" + ".join(terms) if terms else "0.0D") + ")"


# ---------------------------------------------------------------- standardisation

@dataclass
class StandardScaler:
    """Per-dimension mean and population standard deviation."""

    mean: list[float]
    std: list[float]
    count: int

    def expression(self, col: str) -> Column:
        """z = (x - mean) / std; a constant dimension (std 0) gives 0."""
        out = []
        for d, (m, s) in enumerate(zip(self.mean, self.std)):
            if s == 0 or not np.isfinite(s):
                out.append("0.0D")
            else:
                out.append(f"(`{col}`[{d}] - {num(m)}) / {num(s)}")
        return sql_array(out)

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        return df.withColumn(out or col, self.expression(col))


def deviation_sql(x: str) -> str:
    """Population deviation, exactly 0 for constant values (merged partial sums leave a rest)."""
    return f"CASE WHEN min({x}) = max({x}) THEN 0.0D ELSE stddev_pop({x}) END"


def _moment_aggs(col: str, dims: int) -> list[Column]:
    aggs = [F.expr("count(1) AS n")]
    for d in range(dims):
        aggs.append(F.expr(f"avg(`{col}`[{d}]) AS mean_{d}"))
        aggs.append(F.expr(f"{deviation_sql(f'`{col}`[{d}]')} AS std_{d}"))
    return aggs


def fit_standard_scaler(df: DataFrame, col: str, dims: int) -> StandardScaler:
    row = df.agg(*_moment_aggs(col, dims)).collect()[0]
    n = int(row["n"])
    if n == 0:
        return StandardScaler([0.0] * dims, [0.0] * dims, 0)
    return StandardScaler(
        [float(row[f"mean_{d}"]) for d in range(dims)],
        [float(row[f"std_{d}"]) for d in range(dims)],
        n,
    )


def standardize_stats(df: DataFrame, col: str, dims: int) -> DataFrame:
    """One row per dimension: ``dim, mean, stddev, count`` (population deviation)."""
    agg = df.agg(*_moment_aggs(col, dims))
    rows = ", ".join(f"named_struct('dim', {d}, 'mean', mean_{d}, 'stddev', std_{d})" for d in range(dims))
    return agg.selectExpr(f"inline(array({rows}))", "n AS count")


def standardize(df: DataFrame, col: str, dims: int, by: str | None = None, out: str | None = None) -> DataFrame:
    """Z-score each dimension with the population deviation, overall or per group ``by``."""
    out = out or col
    if by is None:
        return fit_standard_scaler(df, col, dims).transform(df, col, out)
    stats = df.groupBy(by).agg(
        sql_array([f"avg(`{col}`[{d}])" for d in range(dims)]).alias("_mean"),
        sql_array([deviation_sql(f"`{col}`[{d}]") for d in range(dims)]).alias("_std"),
    )
    z = sql_array([
        f"CASE WHEN _std[{d}] = 0 THEN 0.0D ELSE (`{col}`[{d}] - _mean[{d}]) / _std[{d}] END"
        for d in range(dims)
    ])
    return df.join(stats, by).withColumn(out, z).drop("_mean", "_std")


# ---------------------------------------------------------------- principal components

@dataclass
class PCAModel:
    """Centred principal components (not whitened), largest eigenvalue first."""

    mean: list[float]
    components: list[list[float]]   # k rows of ``dims`` loadings
    variances: list[float]          # all eigenvalues, divisor n - 1, decreasing
    n: int

    def expression(self, col: str) -> Column:
        if self.n <= 1:
            return F.array(F.lit(0.0))
        out = []
        for comp in self.components:
            offset = float(np.dot(self.mean, comp))
            out.append(f"{dot_sql(col, comp)} - {num(offset)}")
        return sql_array(out)

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        return df.withColumn(out or col, self.expression(col))


def _cross_aggs(col: str, dims: int) -> list[Column]:
    aggs = [F.expr("count(1) AS n")]
    aggs += [F.expr(f"sum(`{col}`[{i}]) AS s_{i}") for i in range(dims)]
    aggs += [
        F.expr(f"sum(`{col}`[{i}] * `{col}`[{j}]) AS p_{i}_{j}")
        for i in range(dims) for j in range(i, dims)
    ]
    return aggs


def pca_from_moments(n: int, sums: np.ndarray, products: np.ndarray, k: int):
    """Eigen-decompose the covariance given count, column sums and the cross-product matrix.

    Returns ``(mean, components[k, dims], eigenvalues[dims])``. Each component is
    signed so that its largest-magnitude loading is positive.
    """
    dims = len(sums)
    mean = sums / n if n else np.zeros(dims)
    if n > 1:
        cov = (products - n * np.outer(mean, mean)) / (n - 1)
    else:
        cov = np.zeros((dims, dims))
    cov = (cov + cov.T) / 2.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.maximum(vals[order], 0.0)
    vecs = vecs[:, order].T
    for r in range(vecs.shape[0]):
        i = int(np.argmax(np.abs(vecs[r])))
        if vecs[r, i] < 0:
            vecs[r] = -vecs[r]
    k = max(0, min(k, n, dims))
    return mean, vecs[:k], vals


def _moments_from_row(row, dims: int):
    n = int(row["n"])
    sums = np.array([float(row[f"s_{i}"] or 0.0) for i in range(dims)])
    prods = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            prods[i, j] = prods[j, i] = float(row[f"p_{i}_{j}"] or 0.0)
    return n, sums, prods


def fit_pca(df: DataFrame, col: str, dims: int, k: int = 10) -> PCAModel:
    row = df.agg(*_cross_aggs(col, dims)).collect()[0]
    n, sums, prods = _moments_from_row(row, dims)
    mean, comps, vals = pca_from_moments(n, sums, prods, k)
    return PCAModel(mean.tolist(), comps.tolist(), vals.tolist(), n)


def fit_standardized_pca(df: DataFrame, col: str, dims: int, k: int = 10) -> tuple[StandardScaler, PCAModel]:
    """Principal components of the z-scored vectors, fitted in one pass over the raw ones.

    With population z-scores, the covariance (divisor n - 1) of the standardised
    vectors is ``n / (n - 1)`` times the correlation matrix of the raw vectors,
    and constant dimensions become zeros. Spark's ``covar_pop`` merges
    co-moments per partition, which stays accurate on large tables; it is
    divided by the deviations on the driver. Returns the scaler and
    a model whose ``expression`` applies to standardised vectors; use
    ``raw_projection`` to project raw vectors directly.
    """
    aggs = _moment_aggs(col, dims) + [
        F.expr(f"covar_pop(`{col}`[{i}], `{col}`[{j}]) AS c_{i}_{j}") for i in range(dims) for j in range(i + 1, dims)
    ]
    row = df.agg(*aggs).collect()[0]
    n = int(row["n"])
    mean = [float(row[f"mean_{d}"] or 0.0) for d in range(dims)]
    std = [float(row[f"std_{d}"] or 0.0) for d in range(dims)]
    scaler = StandardScaler(mean, std, n)
    live = [std[d] > 0 for d in range(dims)]
    corr = np.zeros((dims, dims))
    for i in range(dims):
        corr[i, i] = 1.0 if live[i] else 0.0
        for j in range(i + 1, dims):
            c = row[f"c_{i}_{j}"]
            if c is not None and live[i] and live[j]:
                corr[i, j] = corr[j, i] = float(c) / (std[i] * std[j])
    if n > 1:
        cov = corr * (n / (n - 1.0))
    else:
        cov = np.zeros((dims, dims))
    # Eigen-decompose through the moments form: zero mean, cross products (n - 1) * cov.
    zmean, comps, vals = pca_from_moments(n, np.zeros(dims), cov * max(n - 1, 0), k)
    return scaler, PCAModel(zmean.tolist(), comps.tolist(), vals.tolist(), n)


def raw_projection(scaler: StandardScaler, model: PCAModel, col: str) -> Column:
    """Project raw vectors: standardise, centre and project in one linear expression."""
    if model.n <= 1:
        return F.array(F.lit(0.0))
    out = []
    for comp in model.components:
        weights = [comp[d] / scaler.std[d] if scaler.std[d] > 0 else 0.0 for d in range(len(comp))]
        offset = sum(scaler.mean[d] * weights[d] for d in range(len(comp)))
        out.append(f"{dot_sql(col, weights)} - {num(offset)}")
    return sql_array(out)


REDUCTION = "mean array<double>, std array<double>, components array<array<double>>, n long"


def stored_reduction(spark, scaler: StandardScaler, model: PCAModel) -> DataFrame:
    """The numbers that ``raw_projection`` needs, as a table of one row."""
    return spark.createDataFrame([(scaler.mean, scaler.std, model.components, model.n)], REDUCTION)


def load_reduction(stored: DataFrame) -> tuple[StandardScaler, PCAModel] | None:
    """What ``stored_reduction`` stored; nothing for an empty table."""
    row = stored.first()
    if row is None:
        return None
    return StandardScaler(row["mean"], row["std"], row["n"]), PCAModel([0.0] * len(row["mean"]), row["components"], [], row["n"])


def reduce_pca_grouped(df: DataFrame, col: str, dims: int, by: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Principal components fitted per group: one small moments row per group is
    decomposed in an Arrow task, and the loadings are joined back on ``by``."""
    out = out or col
    moments = df.groupBy(by).agg(*_cross_aggs(col, dims))
    key_type = df.schema[by].dataType

    def decompose(pdf):
        import pandas as pd

        rows = []
        for _, r in pdf.iterrows():
            n, sums, prods = _moments_from_row(r, dims)
            mean, comps, _ = pca_from_moments(n, sums, prods, k)
            rows.append({by: r[by], "_n": n, "_mean": mean.tolist(), "_comps": comps.tolist()})
        return pd.DataFrame(rows, columns=[by, "_n", "_mean", "_comps"])

    schema = T.StructType([
        T.StructField(by, key_type),
        T.StructField("_n", T.LongType()),
        T.StructField("_mean", T.ArrayType(T.DoubleType())),
        T.StructField("_comps", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])
    from tunelake.session import ship_package

    ship_package(df.sparkSession)
    models = moments.groupBy(by).applyInPandas(decompose, schema)
    centred = F.zip_with(F.col(col), F.col("_mean"), lambda x, m: x - m)
    proj = F.transform(
        F.col("_comps"),
        lambda comp: F.aggregate(F.zip_with(centred, comp, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v),
    )
    value = F.when(F.col("_n") <= 1, F.array(F.lit(0.0))).otherwise(proj)
    return df.join(models, by).withColumn(out, value).drop("_n", "_mean", "_comps")


def pca_components_table(model: PCAModel, spark) -> DataFrame:
    rows = [(c, d, float(v)) for c, comp in enumerate(model.components) for d, v in enumerate(comp)]
    return spark.createDataFrame(rows, "component int, dim int, loading double")


def pca_variance_table(model: PCAModel, spark) -> DataFrame:
    total = float(sum(model.variances))
    k = len(model.components)
    rows = [
        (c, float(model.variances[c]), float(model.variances[c] / total) if total > 0 else None)
        for c in range(k)
    ]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


# ---------------------------------------------------------------- min-max scaling

@dataclass
class MinMaxScaler:
    """Per-dimension bounds; x' = (x - min) / (max - min), 0.5 for a constant dimension."""

    mins: list[float]
    maxs: list[float]
    n: int = 0

    def expression(self, col: str) -> Column:
        out = []
        for d, (lo, hi) in enumerate(zip(self.mins, self.maxs)):
            if hi == lo:
                out.append("0.5D")
            else:
                out.append(f"(`{col}`[{d}] - {num(lo)}) / {num(hi - lo)}")
        return sql_array(out)

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        return df.withColumn(out or col, self.expression(col))

    def table(self, spark) -> DataFrame:
        rows = [(d, float(lo), float(hi)) for d, (lo, hi) in enumerate(zip(self.mins, self.maxs))]
        return spark.createDataFrame(rows, "dim int, min double, max double")


def _bound_aggs(col: str, dims: int) -> list[Column]:
    aggs = []
    for d in range(dims):
        aggs.append(F.expr(f"min(`{col}`[{d}]) AS min_{d}"))
        aggs.append(F.expr(f"max(`{col}`[{d}]) AS max_{d}"))
    return aggs


def minmax_stats(df: DataFrame, col: str, dims: int) -> DataFrame:
    """One row per dimension: ``dim, min, max``."""
    agg = df.agg(*_bound_aggs(col, dims))
    rows = ", ".join(f"named_struct('dim', {d}, 'min', min_{d}, 'max', max_{d})" for d in range(dims))
    return agg.selectExpr(f"inline(array({rows}))")


def fit_minmax(df: DataFrame, col: str, dims: int) -> MinMaxScaler:
    row = df.agg(F.expr("count(1) AS n"), *_bound_aggs(col, dims)).collect()[0]
    mins = [float(row[f"min_{d}"]) if row[f"min_{d}"] is not None else 0.0 for d in range(dims)]
    maxs = [float(row[f"max_{d}"]) if row[f"max_{d}"] is not None else 0.0 for d in range(dims)]
    return MinMaxScaler(mins, maxs, int(row["n"]))


def minmax_from_table(stats: DataFrame) -> MinMaxScaler:
    """Load stored bounds (``dim, min, max``)."""
    rows = sorted(stats.collect(), key=lambda r: r["dim"])
    return MinMaxScaler([float(r["min"]) for r in rows], [float(r["max"]) for r in rows])
