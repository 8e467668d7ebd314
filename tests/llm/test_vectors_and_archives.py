"""Vector operators against brute force, archives as a round trip. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.llm import embedding_dedup, neighbors, warc


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    v = rng.standard_normal((900, 24)).astype(np.float32)
    v[300:340] = v[300] + rng.standard_normal((40, 24)).astype(np.float32) * 0.2
    v[400:420] = v[400]
    return v


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (1004, [1.0, None] * 12), (1005, [1.0]), (None, [1.0] * 24)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("unit", F.lit(1)).cache()


def test_neighbours_have_high_recall_and_exact_scores(table, vectors):
    got = neighbors.nearest_neighbors(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found, right = {}, 0
    for row in got:
        found.setdefault(row["query_id"], []).append(row)
    assert len(found) == 45
    v = vectors.astype(float)
    for query, rows in found.items():
        distance = np.sqrt(((v - v[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        order = sorted(range(len(v)), key=lambda i: (distance[i], i))[:10]
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in rows)
        assert rows == sorted(rows, key=lambda r: (r["score"], r["vec_id"]))
        right += len(set(order) & {r["vec_id"] for r in rows})
    assert right >= 0.9 * 450


def test_few_vectors_are_all_returned(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-90.0, 5.0]), (2, [3.0, 70.0])], "vec_id long, embedding array<float>")
    got = neighbors.nearest_neighbors(df, df.where("vec_id = 0")).collect()
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"])] == [2, 1]
    assert neighbors.nearest_neighbors(df.where("false"), df).count() == 0


@pytest.mark.parametrize("piece", [8192, 15])
def test_links_equal_brute_force(table, vectors, monkeypatch, piece):
    monkeypatch.setattr(embedding_dedup, "PIECE", piece)
    v = vectors.astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(v))
    for _ in range(50):
        root = np.minimum(root, np.where(near, root[None, :], len(v)).min(axis=1))
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_embeddings(table).collect()}
    assert len(got) == len(v) + 7
    assert [got[i]["n_links"] for i in range(len(v))] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(v))] == root.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1000, 1006))


def test_archives_give_back_what_was_written(spark, scratch):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "u\r\nx", ""), (4, "http://b.example/", "<p>é</p>"),
            (5, "http://c.example/", "x" * 200_000), (5, "http://c.example/", "x" * 200_000), (None, "http://d.example/", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("file", F.lit("clash"))
    index = warc.write_archives(pages, scratch)
    got = warc.read_records(index, scratch).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    assert (by_id[4]["record_type"], by_id[4]["payload"].decode()) == ("response", "<p>é</p>")
    assert (by_id[1]["record_type"], by_id[1]["refers_to"], by_id[1]["payload_bytes"]) == ("revisit", 4, 9)
    assert by_id[None]["refers_to"] == 4 and by_id[2]["refers_to"] == 3
    assert by_id[5]["record_type"] == "response" and by_id[5]["payload_bytes"] == 200_000
    some = warc.read_records(index.where("url = 'http://b.example/'"), scratch).collect()
    assert [r["page_id"] for r in some] == [4]
    assert warc.read_records(index.where("false"), scratch).count() == 0


def test_no_pair_near_the_threshold_is_missed(spark):
    rng = np.random.default_rng(4)
    first, other = rng.standard_normal((2, 8_000, 48))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.901 * first + np.sqrt(1 - 0.901**2) * other
    rows = [(i, v) for i, v in enumerate(np.concatenate([first, second]).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicate_embeddings(table).where("n_links = 0").count() == 0
