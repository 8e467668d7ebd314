"""Stored vector text: parsing, statuses and the one-vector-per-track rule."""

import math

from tunelake.operators import features as FT
from tunelake.schemas import FEATURE_SNAPSHOT

TEN = ", ".join(str(float(i)) for i in range(10))


def snapshot(spark, rows):
    return spark.createDataFrame(rows, FEATURE_SNAPSHOT)


def test_parse_accepts_numbers_and_rejects_bad_text(spark):
    df = snapshot(spark, [("a", "1", "[1e-05, -2.5]"), ("b", "2", "[]"), ("c", "3", "[1, x]"), ("d", "4", None),
                          ("e", "5", "[nan, -Infinity, +inf]"), ("f", "6", "1, 2"), ("g", "7", "[1,,2]"),
                          ("h", "8", "[1f]"), ("i", "9", "[0x1p3]")])
    parsed, rejects = FT.parse_feature_string(df)
    got = {r["_id"]: r["features"] for r in parsed.collect()}
    assert set(got) == {"a", "e", "f"}
    assert got["a"][0] == float.fromhex("0x1.4f8b58p-17") and got["a"][1] == -2.5
    assert math.isnan(got["e"][0]) and got["e"][1] == -math.inf and got["e"][2] == math.inf
    assert {r["_id"] for r in rejects.collect()} == {"b", "c", "d", "g", "h", "i"}


def test_statuses_in_rule_order(spark):
    df = snapshot(spark, [
        ("01", "17_v2", f"[{TEN}]"), ("02", "000018", None), ("03", "000019", "[1, x]"),
        ("04", "000020", "[nan, 1]"), ("05", "000021", "[1, 2, 3]"), ("06", "000017", f"[{TEN}]"),
        ("07", "17", f" [{TEN}]"), ("08", "17", f"[ {TEN} ]"), ("09", "000022", "[]"),
    ])
    got = {r["_id"]: r["status"] for r in FT.validate_feature_vectors(df).collect()}
    assert got == {"01": "bad_key", "02": "null_vector", "03": "unparsable", "04": "not_finite",
                   "05": "wrong_length", "06": "superseded", "07": "unparsable", "08": "valid",
                   "09": "unparsable"}
    tracks = {r["track_id"]: r["track_key"] for r in FT.valid_tracks(df).collect()}
    assert tracks == {17: "17"}
