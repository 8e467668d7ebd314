"""Tracks that listeners keep together in their libraries, and what goes with a library."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.recommend import MAX_BROADCAST_ROWS
from tunelake.session import broadcast_if_small

SETS = "tracks array<bigint>, libraries long"


def frequent_baskets(owned: DataFrame, least: int = 5, share: float = 0.1) -> DataFrame:
    """``email, tracks``: what each library holds of the tracks that are frequent on their own, ascending.

    ``owned`` is ``email, track_id``, without repeats. A track is frequent if at
    least ``least`` libraries and a ``share`` of all libraries hold it, so there
    are at most 1 / ``share`` times as many as an average library is long.
    """
    singles = owned.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_libraries(owned, least, share))
    kept = owned.join(broadcast_if_small(singles.select("track_id"), MAX_BROADCAST_ROWS), "track_id", "left_semi")
    return kept.groupBy("email").agg(F.sort_array(F.collect_list("track_id")).alias("tracks"))


def least_libraries(owned: DataFrame, least: int, share: float) -> int:
    """How many libraries have to hold a frequent set."""
    return max(least, math.ceil(round(owned.select("email").distinct().count() * share, 6)))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``tracks, libraries``: every set of tracks, ascending, that at least ``least`` baskets hold, and how many do."""
    n = baskets.count()
    if n < least:
        return baskets.sparkSession.createDataFrame([], SETS)
    # Half a library below the count, so that rounding the share can't move it.
    found = FPGrowth(itemsCol="tracks", minSupport=(least - 0.5) / n).fit(baskets).freqItemsets
    return found.select(F.sort_array("items").alias("tracks"), F.col("freq").alias("libraries"))


def companion_rules(sets: DataFrame) -> DataFrame:
    """``given, track_id, confidence``: the share of libraries holding ``track_id`` among those holding all of ``given``.

    A rule is left out if a rule with one track less in ``given`` is at least as
    confident: it holds for every library that the longer one holds for.
    """
    split = sets.where("size(tracks) > 1").select("tracks", "libraries", F.explode("tracks").alias("track_id")).select(
        F.array_remove("tracks", F.col("track_id")).alias("given"), "track_id", "libraries")
    rules = split.join(sets.select(F.col("tracks").alias("given"), F.col("libraries").alias("holding")), "given").select(
        "given", "track_id", (F.col("libraries") / F.col("holding")).alias("confidence"))
    shorter = rules.where("size(given) > 1").select("given", "track_id", F.explode("given").alias("left_out")).select(
        "given", "track_id", F.array_remove("given", F.col("left_out")).alias("part"))
    best = shorter.join(rules.withColumnRenamed("given", "part"), ["part", "track_id"]).groupBy("given", "track_id").agg(
        F.max("confidence").alias("shorter"))
    return rules.join(best, ["given", "track_id"], "left").where("shorter IS NULL OR confidence > shorter").drop("shorter")


def recommend_companions(baskets: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """``email, rank, track_id, confidence``: the n tracks that most surely go with what each library holds.

    ``baskets`` hold all frequent tracks of a library; rules name no others.
    """
    by_track = broadcast_if_small(rules.withColumn("held", F.element_at("given", 1)), MAX_BROADCAST_ROWS)
    held = baskets.select("email", "tracks", F.explode("tracks").alias("held")).join(by_track, "held")
    fitting = held.where((F.size(F.array_except("given", "tracks")) == 0) & ~F.expr("array_contains(tracks, track_id)"))
    scored = fitting.groupBy("email", "track_id").agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy("email").orderBy(F.desc("confidence"), "track_id")
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n).select(
        "email", "rank", "track_id", "confidence")
