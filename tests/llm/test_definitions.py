"""Operators against plain definitions, on long texts and on empty tables. All texts are made up."""

import math
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_root
from tunelake.llm import embedding_dedup, neighbors, packing, quality, queries, surrogates, token_counts, toxicity, warc
from tunelake.llm.vocabulary import WordMemory, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    counts, pair = np.array([3, 0, 1, 5]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=counts.sum())
    got, pairs = quality.marginals(evidence, pair, counts)
    at = 0
    for doc, n in enumerate(counts):
        own, total, good, joint = evidence[at : at + n], 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            chance = math.exp(sum(e for e, label in zip(own, labels) if label) + sum(pair[a, b] for a, b in zip(labels, labels[1:])))
            total += chance
            good += chance * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                joint[a, b] += chance
        assert np.allclose(got[at : at + n], good / total)
        assert np.allclose(pairs[doc], joint / total)
        at += n


def test_log_count_ratios_separate_what_only_one_class_has(monkeypatch):
    monkeypatch.setattr(toxicity, "BUCKET_BITS", 4)
    found = [np.array([0, 1 + i % 3], "<u4") for i in range(60)] + [np.array([0, 5 + i % 3], "<u4") for i in range(20)]
    model = toxicity.fit_log_count_ratios(found, np.array([0.0] * 60 + [1.0] * 20), 60, 1e-2)
    assert abs(model.weights[0]) < 1e-6 and not model.weights[9:].any()
    assert (model.weights[1:4] < 0).all() and (model.weights[5:8] > 0).all()


@pytest.mark.parametrize("run, label, found, false", [(queries.document_toxicity, "toxic", 0.7, 0.02), (queries.document_quality, "quality", 0.95, 0.2)])
def test_held_out_documents_of_both_classes_are_told_apart(spark, run, label, found, false):
    folder = f"{data_root()}/sf0.1"
    rows = run(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert rows.where(F.col("predicted") == F.col(label)).count() > 0.95 * rows.count()
    rates = {r[label]: r["p"] for r in rows.groupBy(label).agg(F.avg("predicted").alias("p")).collect()}
    assert rates[1] >= found and rates[0] <= false


def test_long_texts_cost_no_more_than_they_hold(spark):
    library = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    rng = random.Random(2)
    texts = [" " * 2_000_000, "x" * 2_000_000, "漢字" * 500_000, "".join(rng.choices("abcdefghij", k=200_000)), "ab " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    counted = token_counts.token_counts(docs, tokenizer_path(VOCABULARY)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in counted] == want
    packed = packing.pack_documents(docs, tokenizer_path(VOCABULARY))
    assert [r["n"] for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).orderBy("doc_id").collect()] == [n + 1 for n in want]


def test_long_words_merge_like_short_ones():
    table, rng = token_counts.MergeTable(tokenizer_path(VOCABULARY)), random.Random(3)
    words = ["".join(rng.choices("aabeinrst é漢", k=rng.randint(1, 80))).replace(" ", "a").encode() for _ in range(300)]
    assert [token_counts.merge_long(table, word) for word in words] == token_counts.merge_counts(table, words).tolist()


def test_word_memory_is_bounded_by_bytes():
    memory = WordMemory(lambda words: [len(word) for word in words], size=10_000)
    for i in range(200):
        memory.learn([[f"w{i}", f"v{i}", "x" * 5000]])
        assert memory.first[f"w{i}"] == len(f"w{i}") and memory.spaced["x" * 5000] == 5001
        assert sum(map(len, memory.spaced)) < 10_000


def test_written_sequences_decode_to_their_documents(spark):
    library = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab c漢\n", k=rng.randint(0, 300))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer_path(VOCABULARY), capacity=64, with_ids=True).cache()
    held = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, held.values())) <= 64
    documents = {}
    for row in packed.orderBy("start").collect():
        ids = held[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(ids.astype("<u4").tobytes())
        documents.setdefault(row["doc_id"], []).extend(ids.tolist())
    for i, text in enumerate(texts):
        assert documents[i] == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_crowded_buckets_are_cut_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "PIECE", 60)
    monkeypatch.setattr(neighbors, "QUERIES", 7)
    v = np.random.default_rng(5).random((400, 3)) + 1
    rows = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    index = neighbors.StableHash(width=100.0, probes=1)  # one bucket holds all rows
    got = neighbors.nearest_neighbors(rows, rows.where("vec_id < 50"), k=3, index=index).orderBy("query_id", "rank").collect()
    distance = ((v[:50, None] - v) ** 2).sum(axis=2)
    distance[np.arange(50), np.arange(50)] = np.inf
    assert [r["vec_id"] for r in got] == np.argsort(distance, axis=1)[:, :3].ravel().tolist()


def test_cells_do_not_depend_on_company():
    v = np.random.default_rng(6).standard_normal((500, 33))
    whole = embedding_dedup.cell_codes(v, 7, 9)
    assert (whole[:, :4] == embedding_dedup.cell_codes(v, 7, 4)).all()
    assert (whole[3:4] == embedding_dedup.cell_codes(v[3:4], 7, 9)).all()


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(docs, quality.fit_line_field(docs, labels)).count() == 0
    assert surrogates.replace_entities(docs, b"key").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_embeddings(vectors).count() == 0
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.read_records(index, scratch).count() == 0


def test_pipeline_stages_take_empty_and_odd_tables(spark, scratch):
    pipeline = pytest.importorskip("corpus_pipeline")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "word " * 50_000, None, "s", 1),
            *((i, f"A plain sentence about the number {i}.\nAnd one more line.", "en", "s", 1) for i in range(3, 60))]
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{scratch}/documents.parquet")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).count() == 0
        assert stage(spark, docs, scratch).count() > 0
