"""Cluster-based track recommendations for seed tracks and for listener libraries.

A track's recommendation list is the ``n`` lowest track ids of its cluster, seed
included, so every seed of a cluster shares one list. The lists are computed
once per clustering as a table of at most ``clusters x n`` rows, which is then
broadcast to the (possibly huge) seed and library tables: joins on the cluster
number alone would otherwise send each cluster to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import parsing as P
from tunelake.session import broadcast_if_small

# Largest list table that is broadcast; beyond it the joins shuffle (and AQE splits skew).
MAX_BROADCAST_ROWS = 2_000_000


def cluster_top_n(assignments: DataFrame, n: int = 10) -> DataFrame:
    """``cluster, rank, track_id``: the n lowest ids of each cluster, rank 1..n.

    The rank filter sits directly on the window, which lets Spark cut each
    partition to n rows per cluster before the shuffle.
    """
    w = Window.partitionBy("cluster").orderBy("track_id")
    return (
        assignments.select("cluster", "track_id")
        .filter(F.col("cluster").isNotNull() & F.col("track_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("cluster", F.col("rank").cast("int").alias("rank"), "track_id")
    )


def recommend_for_tracks(seeds: DataFrame, assignments: DataFrame, n: int = 10,
                         top: DataFrame | None = None) -> DataFrame:
    """``seed_id, rank, track_id`` for each distinct seed id present in the assignment."""
    top = top if top is not None else cluster_top_n(assignments, n)
    seed_ids = seeds.select(F.col(seeds.columns[0]).alias("track_id")).filter(F.col("track_id").isNotNull()).distinct()
    seed_clusters = seed_ids.join(assignments.select("track_id", "cluster"), "track_id")
    lists = broadcast_if_small(top, MAX_BROADCAST_ROWS).withColumnRenamed("track_id", "rec_id")
    return seed_clusters.join(lists, "cluster").select(
        F.col("track_id").alias("seed_id"), "rank", F.col("rec_id").alias("track_id")
    )


def recommend_for_assigned(assigned: DataFrame, n: int = 10, top: DataFrame | None = None) -> DataFrame:
    """``seed_id, rank, track_id`` for tracks whose cluster is known: the lists go to the tracks, without a shuffle."""
    lists = broadcast_if_small(top if top is not None else cluster_top_n(assigned, n), MAX_BROADCAST_ROWS)
    return assigned.select(F.col("track_id").alias("seed_id"), "cluster").join(lists, "cluster").select(
        "seed_id", "rank", "track_id")


def lookup_track(seeds: DataFrame, scaled: DataFrame, col: str = "scaled") -> DataFrame:
    """Scaled vectors of the distinct valid seed ids; unknown and null ids give nothing."""
    ids = seeds.select(F.col(seeds.columns[0]).alias("track_id")).filter(F.col("track_id").isNotNull()).distinct()
    return scaled.select("track_id", col).join(ids, "track_id", "left_semi")


def library_songs(listeners: DataFrame) -> DataFrame:
    """``_id, email, pos, song``: one row per library entry, in stored order."""
    return listeners.select("_id", "email", F.posexplode("music").alias("pos", "song"))


def library_track_ids(listeners: DataFrame) -> DataFrame:
    """``_id, email, pos, track_id`` for songs whose second token is an integer."""
    songs = library_songs(listeners)
    return songs.select("_id", "email", "pos", P.song_track_id("song").alias("track_id")).filter(
        F.col("track_id").isNotNull()
    ).select("_id", "email", F.col("pos").cast("int").alias("pos"), "track_id")


def library_candidates(listeners: DataFrame, assignments: DataFrame, n: int = 10,
                       top: DataFrame | None = None) -> DataFrame:
    """``_id, pos, rank, track_id``: every library entry's list, repeats kept."""
    top = top if top is not None else cluster_top_n(assignments, n)
    entries = library_track_ids(listeners).join(assignments.select("track_id", "cluster"), "track_id")
    lists = broadcast_if_small(top, MAX_BROADCAST_ROWS).withColumnRenamed("track_id", "rec_id")
    return entries.join(lists, "cluster").select("_id", "pos", "rank", F.col("rec_id").alias("track_id"))


def first_document_per_email(listeners: DataFrame) -> DataFrame:
    """The document that counts for each email: the smallest ``_id``."""
    best = listeners.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.min(F.struct(*[F.col(c) for c in ["_id"] + [c for c in listeners.columns if c not in ("_id", "email")]])).alias("d")
    )
    return best.select("email", "d.*").select(*listeners.columns)


def recommendation_file_names(ids: DataFrame, tracks: DataFrame) -> DataFrame:
    """``track_id, file_name``: stored key text (zero padding kept) plus '.mp3'."""
    wanted = ids.select(F.col(ids.columns[0]).alias("track_id")).filter(F.col("track_id").isNotNull()).distinct()
    return tracks.select("track_id", F.concat("track_key", F.lit(".mp3")).alias("file_name")).join(
        wanted, "track_id", "left_semi"
    )


def recommend_for_users(listeners: DataFrame, assignments: DataFrame, tracks: DataFrame, n: int = 10,
                        top: DataFrame | None = None) -> DataFrame:
    """``email, track_id, file_name``: union of the lists of a library's tracks minus its tracks.

    Seeds are reduced to distinct (email, cluster) pairs before the lists are
    expanded, so a long library costs at most one list per cluster it touches.
    """
    top = top if top is not None else cluster_top_n(assignments, n)
    docs = first_document_per_email(listeners)
    owned = library_track_ids(docs).select("email", "track_id")
    clusters = owned.join(assignments.select("track_id", "cluster"), "track_id").select("email", "cluster").distinct()
    named = top.join(tracks.select("track_id", "track_key"), "track_id").select(
        "cluster", "track_id", F.concat("track_key", F.lit(".mp3")).alias("file_name")
    )
    lists = broadcast_if_small(named, MAX_BROADCAST_ROWS)
    candidates = clusters.join(lists, "cluster").select("email", "track_id", "file_name").distinct()
    return candidates.join(owned.distinct(), ["email", "track_id"], "left_anti")


def recommend_beside_owned(owned: DataFrame, assignments: DataFrame, n: int = 10) -> DataFrame:
    """``email, track_id``: the lists of the clusters of all tracks in ``owned`` (``email, track_id``), minus those tracks."""
    owned = owned.where("track_id IS NOT NULL").distinct()
    clusters = owned.join(assignments.select("track_id", "cluster"), "track_id").select("email", "cluster").distinct()
    lists = broadcast_if_small(cluster_top_n(assignments, n).select("cluster", "track_id"), MAX_BROADCAST_ROWS)
    return clusters.join(lists, "cluster").select("email", "track_id").join(owned, ["email", "track_id"], "left_anti")


def library_parse_rejects(listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """``_id, pos, song, reason``: songs with no id ('no_id') or an unknown id ('unknown_track')."""
    songs = library_songs(listeners).select("_id", F.col("pos").cast("int").alias("pos"), "song",
                                            P.song_track_id("song").alias("track_id"))
    known = tracks.select("track_id", F.lit(True).alias("_known"))
    joined = songs.join(known, "track_id", "left")
    reason = F.when(F.col("track_id").isNull(), F.lit("no_id")).when(F.col("_known").isNull(), F.lit("unknown_track"))
    return joined.select("_id", "pos", "song", reason.alias("reason")).filter(F.col("reason").isNotNull())
