"""Listener tables: sign-ups, profiles, libraries and genre lists, applied in bulk.

Change tables carry ``seq``, the request order across all change tables. The
rules are sequential (a play appends a song only if the library lacks it), but
each has a set-based form that Spark evaluates with aggregations that combine
map-side, so one very active listener does not land in a single task:

* a sign-up is accepted when it is the first well-formed request of its email
  and the email is not already a listener;
* a play appends its song when it is the first change of that (listener, song)
  and the song was not in the library before the batch; an add always appends;
* a genre change replaces the list; the change with the greatest ``seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import parsing as P
from tunelake.operators.ranking import positions_within_groups
from tunelake.operators.recommend import first_document_per_email, library_songs


def validate_registrations(signups: DataFrame) -> DataFrame:
    """``seq, email, reason``: first failing rule, or null when the request is well formed."""
    return signups.select("seq", "email", P.registration_reason("email", "password").alias("reason"))


def registration_status(signups: DataFrame, known_emails: DataFrame) -> DataFrame:
    """``seq, email, status`` for a batch of sign-ups against already known emails.

    One aggregation over the union of known emails and well-formed requests gives,
    per email, whether it is known and the first well-formed ``seq``; it is joined
    back to the requests once.
    """
    checked = signups.select("seq", "name", "email", "birthday",
                             P.registration_reason("email", "password").alias("reason"))
    per_email = (
        known_emails.select("email", F.lit(True).alias("known"), F.lit(None).cast("long").alias("seq"))
        .unionByName(checked.filter(F.col("reason").isNull()).select("email", F.lit(False).alias("known"), "seq"))
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max("known").alias("known"), F.min("seq").alias("first_seq"))
    )
    joined = checked.join(per_email, "email", "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("known"), F.lit("duplicate"))
        .when(F.col("seq") == F.col("first_seq"), F.lit("accepted"))
        .otherwise(F.lit("duplicate"))
    )
    return joined.select("seq", "name", "email", "birthday", status.alias("status"))


def new_listener_id(seq) -> F.Column:
    """A 24-hex document id for a listener created from sign-up ``seq`` (deterministic, so replays agree)."""
    return F.lower(F.concat(F.lit("f"), F.lpad(F.hex(P.col_of(seq)), 23, "0")))


def accepted_listeners(statuses: DataFrame) -> DataFrame:
    """Listener documents for accepted sign-ups: empty library and genres, no password."""
    return statuses.filter(F.col("status") == "accepted").select(
        new_listener_id("seq").alias("_id"),
        "name",
        "email",
        "birthday",
        F.array().cast("array<string>").alias("music"),
        F.array().cast("array<string>").alias("genres"),
        F.lit(None).cast("array<string>").alias("recommendations"),
    )


def user_profiles(listeners: DataFrame, emails: DataFrame) -> DataFrame:
    """``email, name, birthday`` for requested emails equal to a listener email."""
    wanted = emails.select(F.col(emails.columns[0]).alias("email")).filter(F.col("email").isNotNull()).distinct()
    docs = first_document_per_email(listeners.select("_id", "email", "name", "birthday"))
    return docs.join(wanted, "email", "left_semi").select("email", "name", "birthday")


def user_library(listeners: DataFrame) -> DataFrame:
    return library_songs(listeners).select("_id", "email", F.col("pos").cast("int").alias("pos"), "song")


def set_genres(listeners: DataFrame, changes: DataFrame) -> DataFrame:
    """``_id, email, genres`` after replacing lists with each email's latest change."""
    latest = changes.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.max_by("genres", "seq").alias("_new"))
    owner = listeners.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("_id").alias("_owner"))
    updates = latest.join(owner, "email")
    joined = listeners.join(updates, "email", "left")
    genres = F.when(F.col("_id") == F.col("_owner"), F.col("_new")).otherwise(F.col("genres"))
    return joined.select("_id", "email", genres.alias("genres"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Rows repeating a ``seq`` are copies of one request: keep one."""
    return changes.dropDuplicates(["seq"])


def library_appends(owners: DataFrame, changes: DataFrame, order_col: str = "seq") -> DataFrame:
    """Songs appended to each owner's library, with their new positions.

    ``owners``: ``_id, email, music`` (one document per email). ``changes``:
    ``email, op, song, <order_col>`` with ``op`` 'play' or 'add'. Returns
    ``_id, email, pos, song`` for the appended entries only.
    """
    # A play counts if it is the first change of its song: one row for each email and song is left before any join.
    first = changes.groupBy("email", "song").agg(F.min_by("op", order_col).alias("op"), F.min(order_col).alias(order_col))
    had = library_songs(owners).select("email", "song").distinct()
    plays = first.where("op = 'play'").join(had, ["email", "song"], "left_anti")
    kept = plays.select("email", "song", order_col).unionByName(changes.where("op = 'add'").select("email", "song", order_col))
    known = kept.join(owners.select("email", "_id", F.size("music").alias("_base")), "email")
    placed = positions_within_groups(known, ["_id"], [order_col], out="_k")
    return placed.select("_id", "email", (F.col("_base") + F.col("_k")).cast("int").alias("pos"), "song")


def apply_library_changes(listeners: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply play/add requests in ``seq`` order.

    Returns ``(library, ignored)``: ``library`` is ``_id, pos, song`` for every
    document's final library; ``ignored`` holds changes with a null or unknown email.
    """
    changes = distinct_changes(changes)
    owners = first_document_per_email(listeners.select("_id", "email", "music"))
    appended = library_appends(owners, changes.filter(F.col("email").isNotNull()), "seq")
    before = library_songs(listeners).select("_id", F.col("pos").cast("int").alias("pos"), "song")
    library = before.unionByName(appended.select("_id", "pos", "song"))
    ignored = changes.join(owners.select("email"), "email", "left_anti")
    return library, ignored


def orphan_changes(genre_changes: DataFrame, library_changes: DataFrame, known_emails: DataFrame) -> DataFrame:
    """``source, seq, email, reason`` for changes with no email or an unknown one."""
    known = known_emails.select("email").filter(F.col("email").isNotNull()).distinct()
    both = (
        distinct_changes(genre_changes).select(F.lit("genre").alias("source"), "seq", "email")
        .unionByName(distinct_changes(library_changes).select(F.lit("library").alias("source"), "seq", "email"))
    )
    no_email = both.filter(F.col("email").isNull()).withColumn("reason", F.lit("no_email"))
    unknown = both.filter(F.col("email").isNotNull()).join(known, "email", "left_anti").withColumn(
        "reason", F.lit("unknown_email"))
    return no_email.unionByName(unknown).select("source", "seq", "email", "reason")
