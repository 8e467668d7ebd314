"""What listening history says about tracks and about recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import parsing as P
from tunelake.operators.ranking import positions_within_groups, with_previous
from tunelake.operators.recommend import MAX_BROADCAST_ROWS, cluster_top_n
from tunelake.session import broadcast_if_small


def with_track_id(plays: DataFrame) -> DataFrame:
    """Plays whose file name is a track number, with that ``track_id``."""
    return plays.withColumn("track_id", P.integer_key(P.strip_extension("song"))).where("track_id IS NOT NULL")


def utc_day(time: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def served_lists(plays: DataFrame, emails: DataFrame, assignments: DataFrame, n: int = 10) -> DataFrame:
    """Per listener and UTC day, the recommendation lists served from their plays.

    Each play (one row per record) serves the n lowest track ids of the played
    track's cluster, or an empty list without one. Returns ``email, day, plays,
    empty_plays, changes`` (plays whose list differs from that of the play
    before, whatever its day) and ``lists`` (the day's distinct lists in order
    of first serving). Emails that are not in ``emails`` give nothing.

    Plays are compared along ranges of each listener's history, and reduced to
    one row for each listener, day and list before anything is joined on email.
    """
    clusters = broadcast_if_small(assignments.select("track_id", "cluster"), MAX_BROADCAST_ROWS)
    track = P.integer_key(P.strip_extension("song"))
    served = plays.select("email", "offset", "partition", utc_day("timestamp").alias("day"), track.alias("track_id")).join(
        clusters, "track_id", "left").withColumn("list", F.coalesce("cluster", F.lit(-1))).drop("track_id", "cluster")
    compared = with_previous(served, ["email"], ["offset", "partition"], "list", "before")
    per_list = compared.groupBy("email", "day", "list").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("list") != F.col("before")).alias("changes"),
        F.min(F.struct("offset", "partition")).alias("first"))
    ids = cluster_top_n(assignments, n).groupBy(F.col("cluster").alias("list")).agg(F.sort_array(F.collect_list("track_id")).alias("ids"))
    named = per_list.join(broadcast_if_small(ids, MAX_BROADCAST_ROWS), "list", "left").withColumn(
        "ids", F.coalesce("ids", F.array().cast("array<bigint>")))
    days = named.groupBy("email", "day").agg(
        F.sum("plays").alias("plays"), F.coalesce(F.sum(F.when(F.col("list") == -1, F.col("plays"))), F.lit(0)).alias("empty_plays"),
        F.sum("changes").alias("changes"), F.sort_array(F.collect_list(F.struct("first", "ids"))).alias("served"))
    return days.join(emails.distinct(), "email", "left_semi").select(
        "email", "day", "plays", "empty_plays", "changes", F.col("served.ids").alias("lists"))


def cohort_activity(plays: DataFrame) -> DataFrame:
    """``cohort, week, started, active``: how many listeners first heard in a week still play in each later one.

    Weeks start on Monday 00:00 UTC. Every cohort has a row for each week up to
    the last one with plays.
    """
    monday = F.date_sub(utc_day("timestamp"), F.weekday(utc_day("timestamp")))
    weeks = plays.groupBy("email", monday.alias("week")).agg(F.lit(1).alias("_"))
    first = weeks.groupBy("email").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    counts = first.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active"))
    # One row for each pair of weeks is left here, however many listeners there are.
    dated = counts.withColumn("last", F.max("week").over(Window.partitionBy(F.lit(0))))
    grid = dated.where("cohort = week").select("cohort", F.col("active").alias("started"),
                                               F.explode(F.expr("sequence(cohort, last, interval 7 days)")).alias("week"))
    return grid.join(counts, ["cohort", "week"], "left").select("cohort", "week", "started", F.coalesce("active", F.lit(0)).alias("active"))


def next_tracks(plays: DataFrame, n: int = 10) -> DataFrame:
    """``track_id, rank, next_id, times``: what is most often played directly after each track.

    ``plays`` holds one row per record. A listener's plays are numbered across
    partitions and meet the play before them in a join on listener and number,
    so a listener with a large share of all plays is spread over many tasks.
    A track that follows itself does not count.
    """
    numbered = positions_within_groups(with_track_id(plays).select("email", "offset", "partition", "track_id"),
                                       ["email"], ["offset", "partition"])
    after = numbered.select("email", (F.col("position") - 1).alias("position"), F.col("track_id").alias("next_id"))
    steps = numbered.select("email", "position", "track_id").join(after, ["email", "position"])
    counted = steps.where("track_id <> next_id").groupBy("track_id", "next_id").agg(F.count(F.lit(1)).alias("times"))
    order = Window.partitionBy("track_id").orderBy(F.col("times").desc(), "next_id")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "track_id", F.col("rank").cast("int").alias("rank"), "next_id", "times")


def hit_rate(plays: DataFrame, emails: DataFrame, assignments: DataFrame, cut_off: str, n: int = 10) -> DataFrame:
    """Per listener with plays before ``cut_off`` (UTC): ``history_tracks, later_tracks, recommended, hits``.

    Recommended are the lists of the clusters of all history tracks, without
    those tracks; hits are those of them that the listener played later. Plays
    are reduced to one row per listener and track before any join.
    """
    instant = F.to_timestamp(F.lit(f"{cut_off}+00:00"))
    heard = (with_track_id(plays).groupBy("email", "track_id").agg(F.min("timestamp").alias("first"))
             .join(emails.distinct(), "email", "left_semi").join(assignments, "track_id")
             .select("email", "track_id", "cluster", (F.col("first") < instant).alias("before")))
    lists = broadcast_if_small(cluster_top_n(assignments, n).drop("rank"), MAX_BROADCAST_ROWS)
    offered = heard.where("before").select("email", "cluster").distinct().join(lists, "cluster").select(
        "email", "track_id", F.lit(True).alias("offered"))
    known = heard.select("email", "track_id", "before").join(offered, ["email", "track_id"], "full")
    counts = known.groupBy("email").agg(
        F.count_if("before").alias("history_tracks"),
        F.count_if(~F.col("before")).alias("later_tracks"),
        F.count_if(F.col("offered") & ~F.coalesce("before", F.lit(False))).alias("recommended"),
        F.count_if(F.col("offered") & ~F.col("before")).alias("hits"))
    return counts.where("history_tracks > 0")
