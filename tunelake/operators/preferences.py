"""Listeners' tastes learned from everyone's play counts."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.ranking import positions_within_groups
from tunelake.operators.taste_search import best_unheard

#: Play counts that one block of the factorisation holds.
BLOCK_ROWS = 2_000_000


def numbered(ids: DataFrame, out: str) -> DataFrame:
    """Distinct ids with numbers from 0, as the factorisation takes only small whole numbers."""
    placed = positions_within_groups(ids.distinct().withColumn("_all", F.lit(0)), ["_all"], ids.columns, out=out)
    return placed.select(*ids.columns, F.col(out).cast("int").alias(out))


def fit_preferences(plays: DataFrame, out_dir: str, rank: int = 8, regularisation: float = 0.1, confidence: float = 1.0,
                    iterations: int = 10, seed: int = 1) -> tuple[ALSModel | None, DataFrame]:
    """Factorise play counts (``email, track_id, plays``) and store the model below ``out_dir``.

    A play count is no rating: it says how sure it is that the listener likes
    the track. Returns the model (none without plays) and the counts with the
    numbers ``user`` and ``item`` that it knows listeners and tracks by.
    """
    spark = plays.sparkSession
    plays.write.mode("overwrite").parquet(f"{out_dir}/counts")  # counting goes through all plays, so it happens once
    plays = spark.read.parquet(f"{out_dir}/counts")
    numbered(plays.select("email"), "user").write.mode("overwrite").parquet(f"{out_dir}/users")
    numbered(plays.select("track_id"), "item").write.mode("overwrite").parquet(f"{out_dir}/items")
    users, items = (spark.read.parquet(f"{out_dir}/{name}") for name in ("users", "items"))
    plays.join(users, "email").join(items, "track_id").write.mode("overwrite").parquet(f"{out_dir}/training")
    training = spark.read.parquet(f"{out_dir}/training")
    rows = training.count()
    if not rows:
        return None, training
    blocks = 10 + rows // BLOCK_ROWS
    als = ALS(rank=rank, regParam=regularisation, alpha=confidence, maxIter=iterations, implicitPrefs=True, seed=seed,
              userCol="user", itemCol="item", ratingCol="plays", numUserBlocks=blocks, numItemBlocks=blocks)
    model = als.fit(training.select("user", "item", F.col("plays").cast("float").alias("plays")))
    model.write().overwrite().save(f"{out_dir}/model")
    return model, training


def recommend_unheard(model: ALSModel | None, training: DataFrame, n: int = 10) -> DataFrame:
    """``email, rank, track_id, score``: each listener's n best tracks among those without a training play."""
    if model is None:
        return training.sparkSession.createDataFrame([], "email string, rank int, track_id long, score double")
    heard = training.groupBy("user").agg(F.collect_list("item").alias("heard"))
    listeners = model.userFactors.withColumnRenamed("id", "user").join(heard, "user")
    best = best_unheard(listeners, model.itemFactors.withColumnRenamed("id", "item"), n)
    tracks, emails = training.select("item", "track_id").distinct(), training.select("user", "email").distinct()
    return best.join(tracks, "item").join(emails, "user").select(
        "email", "rank", "track_id", F.col("rating").cast("double").alias("score"))
