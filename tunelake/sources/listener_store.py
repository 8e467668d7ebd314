"""The lasting store of listener documents, which runs and streams update and the next run reads.

Beside the documents, the store keeps when each listener first and last played
each song. Both merge in any order and any number of times, so libraries and
last songs depend neither on how plays are split into batches nor on batches
that are delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tunelake.operators.recommend import first_document_per_email, library_songs
from tunelake.operators.users import library_appends
from tunelake.schemas import LISTENERS
from tunelake.sources.versions import MergedTables

DOCUMENTS = StructType([*LISTENERS.fields, StructField("stored", LongType())])
HEARD = StructType([StructField("email", StringType()), StructField("song", StringType()),
                    StructField("first", LongType()), StructField("last", LongType())])


def newest_documents(documents: DataFrame) -> DataFrame:
    """One document for each ``_id``: the one stored last."""
    columns = [name for name in documents.columns if name != "_id"]
    newest = documents.groupBy("_id").agg(F.max_by(F.struct(*columns), "stored").alias("d"))
    return newest.select("_id", "d.*").select(documents.columns)


def first_and_last(heard: DataFrame) -> DataFrame:
    return heard.groupBy("email", "song").agg(F.min("first").alias("first"), F.max("last").alias("last"))


class ListenerStore:
    """Listener documents below ``folder``; a new store starts with ``listeners``."""

    def __init__(self, spark: SparkSession, folder: str, listeners: DataFrame | None = None):
        self.tables = MergedTables(spark, folder, {"documents": (DOCUMENTS, newest_documents), "heard": (HEARD, first_and_last)})
        if listeners is not None and self.tables.version < 0:
            self.put(listeners)

    @property
    def version(self) -> int:
        """The number of changes to the store."""
        return self.tables.version

    def put(self, listeners: DataFrame) -> int:
        """Add documents, each in place of a stored one with its ``_id``."""
        rows = listeners.select(LISTENERS.fieldNames()).withColumn("stored", F.lit(self.version + 1).cast("long"))
        return self.tables.merge(documents=rows)

    def add_plays(self, plays: DataFrame) -> int:
        """Merge decoded plays (``email, song, offset``); those of unknown emails are left out.

        Plays are reduced to a row for each email and song before the emails
        are looked up, so a very active listener is no hot key of a join.
        """
        heard = first_and_last(plays.select("email", "song", F.col("offset").alias("first"), F.col("offset").alias("last")))
        return self.tables.merge(heard=heard.join(self.owners().select("email"), "email", "left_semi"))

    def documents(self) -> DataFrame:
        """The documents as they were put, without what plays have changed."""
        return self.tables.read("documents").drop("stored")

    def owners(self) -> DataFrame:
        """The document that counts for each email."""
        return first_document_per_email(self.documents().select("_id", "email", "music"))

    def libraries(self) -> DataFrame:
        """``_id, email, pos, song`` of every document: its songs, then played ones it lacked, by first play."""
        plays = self.tables.read("heard").select("email", "song", F.col("first").alias("offset"), F.lit("play").alias("op"))
        stored = library_songs(self.documents()).withColumn("pos", F.col("pos").cast("int"))
        return stored.unionByName(library_appends(self.owners(), plays, "offset"))

    def last_songs(self) -> DataFrame:
        """``_id, email, recommendations``: the last played song of every listener with plays."""
        last = self.tables.read("heard").groupBy("email").agg(F.max_by("song", "last").alias("song"))
        return self.owners().join(last, "email").select("_id", "email", F.array("song").alias("recommendations"))
