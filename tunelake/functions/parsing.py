"""Parsing rules for ids, vector text, library songs, emails and message bytes.

Every rule is a plain Column expression, so it runs inside whole-stage code
generation and can be pushed through joins and filters by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits only: track keys such as '000017' are ids, '17_v2' is not.
DIGITS_ONLY = r"^[0-9]+\z"
# A file name (it may hold line ends) and its last extension.
WITH_EXTENSION = r"(?s)^(.+)\.[^.]*\z"
# A decimal or exponent number, as written by Python and Java formatters.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinities, with an optional sign, in any case.
NAN_TEXT = r"(?i)^[+-]?nan$"
POS_INF_TEXT = r"(?i)^\+?inf(inity)?$"
NEG_INF_TEXT = r"(?i)^-inf(inity)?$"
# Sign-up email rule: anchored at the start only, so anything may follow.
EMAIL_RULE = r"^[^@]+@[^@]+\.[^@]+"
MIN_PASSWORD_LENGTH = 8
# Second whitespace-separated token of a library song, e.g. 'Song 17' -> '17'.
SECOND_TOKEN = r"(?U)^\s*\S+\s+(\S+)"
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
OUTER_SPACE = r"(?U)^\s+|\s+$"
# The same pattern written inside a SQL string literal (backslashes escaped).
OUTER_SPACE_SQL = OUTER_SPACE.replace("\\", "\\\\")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_key(text) -> Column:
    """Integer value of a text key made of ASCII digits only, else null ('000017' -> 17)."""
    t = col_of(text)
    return F.when(t.rlike(DIGITS_ONLY), t.try_cast("long"))


def file_name(path) -> Column:
    """Last path segment."""
    return F.substring_index(col_of(path), "/", -1)


def strip_extension(name) -> Column:
    """File name without its last extension ('take3000044.b.wav' -> 'take3000044.b')."""
    n = col_of(name)
    return F.when(n.rlike(WITH_EXTENSION), F.regexp_extract(n, WITH_EXTENSION, 1)).otherwise(n)


def track_key_of_path(path) -> Column:
    return strip_extension(file_name(path))


def vector_elements(text) -> Column:
    """Split stored vector text into trimmed element strings.

    Brackets are stripped from both ends, the rest is split on commas and each
    element is trimmed of white space. Null text gives null.
    """
    inner = F.btrim(col_of(text), F.lit("[]"))
    return F.transform(F.split(inner, ","), lambda e: F.regexp_replace(e, OUTER_SPACE, ""))


def vector_inner_text(text) -> Column:
    """Stored vector text without the brackets at both ends."""
    return F.btrim(col_of(text), F.lit("[]"))


def element_is_number(e: Column) -> Column:
    return e.rlike(DECIMAL_NUMBER) | e.rlike(NAN_TEXT) | e.rlike(POS_INF_TEXT) | e.rlike(NEG_INF_TEXT)


def element_value(e: Column, dtype: str = "double") -> Column:
    """Numeric value of one element; null when it is not a number."""
    return (
        F.when(e.rlike(DECIMAL_NUMBER), e.try_cast(dtype))
        .when(e.rlike(NAN_TEXT), F.lit(float("nan")).cast(dtype))
        .when(e.rlike(POS_INF_TEXT), F.lit(float("inf")).cast(dtype))
        .when(e.rlike(NEG_INF_TEXT), F.lit(float("-inf")).cast(dtype))
    )


def vector_values(elements: Column, dtype: str = "double") -> Column:
    return F.transform(elements, lambda e: element_value(e, dtype))


def all_elements(elements: Column, predicate) -> Column:
    return F.forall(elements, predicate)


def vector_text(values) -> Column:
    """Format an array of numbers as '[a, b, ...]' (shortest round-trip decimal forms)."""
    v = col_of(values)
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: x.cast("string")), ", "), F.lit("]"))


def song_track_id(song) -> Column:
    """Track id named by a library song: its second token as a signed base-10 integer.

    'Song 17', '  song   17 ' and 'Canción 17' give 17; '000017.mp3', 'Song 1.5'
    and 'Song' give null. Values outside 64 bits give null.
    """
    token = F.regexp_extract(col_of(song), SECOND_TOKEN, 1)
    return F.when(token.rlike(SIGNED_DIGITS), token.try_cast("long"))


def email_is_well_formed(email) -> Column:
    e = col_of(email)
    return F.coalesce(e.rlike(EMAIL_RULE), F.lit(False))


def password_is_long_enough(password) -> Column:
    p = col_of(password)
    return F.coalesce(F.length(p) >= MIN_PASSWORD_LENGTH, F.lit(False))


def registration_reason(email, password) -> Column:
    """First failing sign-up rule ('invalid_email', then 'short_password'), else null."""
    return (
        F.when(~email_is_well_formed(email), F.lit("invalid_email"))
        .when(~password_is_long_enough(password), F.lit("short_password"))
    )


def utf8_text(raw) -> Column:
    """Bytes reinterpreted as text; check with ``F.is_valid_utf8`` before trusting it."""
    return col_of(raw).cast("string")


def utf8_or_null(raw) -> Column:
    """Decoded text of UTF-8 bytes, null for null or invalid bytes."""
    t = utf8_text(raw)
    return F.when(F.is_valid_utf8(t), t)
