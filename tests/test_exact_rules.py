"""Rules at their edges: very long vectors, constant dimensions, exact CSV text, one record per offset. Rows are made up."""

import struct

from pyspark.sql import functions as F

from tests.conftest import data_root
from tunelake.operators.audio import feature_records
from tunelake.operators.features import parse_feature_string, to_dense_vector, validate_feature_vectors
from tunelake.operators.users import orphan_changes
from tunelake.operators.vectors import fit_standardized_pca, standardize
from tunelake.plans.clusters import silhouette
from tunelake.plans.features import minmax_scale
from tunelake.plans.listeners import publish_plays_job


def test_statuses_at_the_edges(spark):
    rows = [("a", "1", "[" + ", ".join(["1"] * 20_000) + "]"), ("b", "17\n", "[1, 2, 3]"), ("c", "3", "[1e400, 2, 3]"),
            ("d", "4", "[1, 2, 3]"), ("f", "6", "[1, -1e39, 3]"), ("e", "5", "[1, x, 3]")]
    got = validate_feature_vectors(spark.createDataFrame(rows, "_id string, track_id string, audio_features string"), dims=3)
    assert {r["_id"]: r["status"] for r in got.collect()} == {
        "a": "wrong_length", "b": "bad_key", "c": "not_finite", "d": "valid", "e": "unparsable", "f": "not_finite"}


def test_numbers_beyond_32_bits_leave_the_model_alone(spark, scratch):
    rows = [(str(i), str(i), str([float(i % 7 + d) for d in range(10)])) for i in range(40)]
    for name, extra in (("a", []), ("b", [("x", "99", str([1e39] * 10))])):
        spark.createDataFrame(rows + extra, "_id string, track_id string, audio_features string").write.parquet(
            f"{scratch}/{name}/feature_snapshot.parquet")
    scaled = [sorted(map(tuple, minmax_scale(spark, f"{scratch}/{name}").collect())) for name in "ab"]
    assert len(scaled[0]) == 40 and scaled[0] == scaled[1]
    assert silhouette(spark, f"{scratch}/b").first()[0] > 0.9


def test_dense_vectors_hold_the_parsed_numbers(spark):
    df = spark.createDataFrame([("a", "1", "[0.5, -1e-05, nan]"), ("b", "2", "3")], "_id string, track_id string, audio_features string")
    parsed, _ = parse_feature_string(df)
    got = {r["_id"]: r["features"].toArray().tolist() for r in to_dense_vector(parsed).collect()}
    assert got["b"] == [3.0] and len(got["a"]) == 3
    assert got["a"][0] == 0.5 and got["a"][1] == struct.unpack("f", struct.pack("f", -1e-05))[0] and got["a"][2] != got["a"][2]


def test_a_file_name_with_a_line_end_loses_its_extension(spark):
    df = spark.createDataFrame([("/a/x\ny.b.wav",), ("/a/.wav",), ("/a/17.wav",), ("/a.b/c",)], "path string")
    assert [r["track_key"] for r in feature_records(df).collect()] == ["x\ny.b", ".wav", "17", "c"]


def test_a_repeated_genre_request_is_one_orphan(spark):
    genre = spark.createDataFrame([(1, "ghost"), (1, "ghost")], "seq long, email string")
    got = orphan_changes(genre, genre.where("false"), genre.where("false"))
    assert [tuple(r) for r in got.collect()] == [("genre", 1, "ghost", "unknown_email")]


def test_constant_dimension_is_zero_and_adds_no_variance(spark):
    df = spark.range(0, 77, 1, 7).select(F.array(F.lit(0.1), F.col("id").cast("double"), (F.col("id") % 5).cast("double")).alias("features"))
    assert {r[0] for r in standardize(df, "features", 3).select(F.col("features")[0]).collect()} == {0.0}
    _, model = fit_standardized_pca(df, "features", 3)
    assert abs(sum(model.__dict__[[k for k in model.__dict__ if "var" in k][0]]) - 2 * 77 / 76) < 1e-9


def test_published_records_have_their_own_offsets(spark, scratch):
    plays = publish_plays_job(spark, f"{data_root()}/sf0.01", out_dir=scratch)
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.select("topic", "partition", "offset").distinct().count() == plays.count() > 8
