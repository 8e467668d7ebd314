"""Vector codes, importance resampling and token files against plain versions. All rows are made up."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunelake.llm import columns, resampling, token_files, vector_codes
from tunelake.llm.id_encoder import LONG_RUN, id_encoder
from tunelake.llm.vocabulary import tokenizer_path

WORDS = ["Ab", "ab", "é", "x1", "the", "cat", "sat", "漢字", "a-b", "don't", "zz", "\x1c", "9"]


def plain_codes(vectors, parts, entries, rounds, scale):
    """The definition, one vector at a time; ``vectors`` in ascending order of id."""
    whole = [[math.floor(x * scale) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)]
    for _ in range(rounds):
        codes = [nearest(v) for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    codes = [nearest(v) for v in cut]
    errors = [sum(distance(v[p], books[p][code[p]]) for p in range(parts)) for v, code in zip(cut, codes)]
    return ["".join(f"{e:02x}" for e in code) for code in codes], errors, books


@pytest.mark.parametrize("rows,entries", [(300, 7), (5, 256)])
def test_vector_codes_equal_the_definition(spark, rows, entries):
    rng = random.Random(4)
    vectors = [[rng.choice([-1.0, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(8)] for _ in range(rows)]
    vectors[1:3] = [[0.0] * 8, vectors[0]]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] + [0.0] * 7), (903, [float("inf")] * 8), (904, [1.0])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>").selectExpr(
        "vec_id", "embedding", "if(vec_id % 3 = 0, null, vec_id % 3) AS label", "'x' AS code").repartition(3)
    codes, books = vector_codes.compress_vectors(df, keep=("label",), entries=entries, rounds=3)
    got = sorted(codes.collect(), key=lambda row: row["vec_id"])
    want_codes, want_errors, want_books = plain_codes(vectors, 4, entries, 3, 1024)
    assert [row["vec_id"] for row in got] == list(range(rows))
    assert [row["code"] for row in got] == want_codes
    assert [row["error"] for row in got] == want_errors
    assert books.tolist() == want_books
    assert all(row["label"] == (row["vec_id"] % 3 or None) for row in got)
    flat = [str(x) for book in want_books for entry in book for x in entry]
    assert vector_codes.codebook_digest(books) == hashlib.sha256(",".join(flat).encode()).hexdigest()
    restored = {row["vec_id"]: row["restored"] for row in vector_codes.restore_vectors(codes, books).collect()}
    for row in got:
        near = sum((1024 * a - 1024 * b) ** 2 for a, b in zip(restored[row["vec_id"]], vectors[row["vec_id"]]))
        assert abs(math.sqrt(near) - math.sqrt(row["error"])) <= math.sqrt(8)


def test_vector_codes_of_an_empty_table_and_of_large_numbers(spark):
    df = spark.createDataFrame([(1, [1e30] * 4), (2, [-1e30] * 4), (2, [0.5] * 4)], "vec_id long, embedding array<double>")
    codes, _ = vector_codes.compress_vectors(df)
    assert [row["error"] for row in codes.collect()] == [0, 0, 0]
    codes, books = vector_codes.compress_vectors(df.where("false"))
    assert codes.count() == 0 and books.size == 0


def plain_ranks(docs, target, percent, least_words, longest, buckets, seed):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def features(text):
        own = words(text)
        return [zlib.crc32(" ".join(own[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(own) - n + 1)]

    count = lambda all_texts: np.bincount([b for text in all_texts for b in features(text)], minlength=buckets).tolist()
    s, t = count([text for _, text in docs]), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    ready = sorted((row for row, (_, text) in zip(rows, docs) if len(words(text)) >= least_words), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(ready[: len(ready) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_ranks_equal_the_definition(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "SAMPLES", 50)
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 12)))) for i in range(700)] + [(700, None), (701, ""), (702, "the " * 30_000)]
    target = ["The cat sat", "cat", None]
    frame = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, score int").repartition(5)
    aims = spark.createDataFrame([(text, "x") for text in target], "text string, doc_id string")
    settings = dict(percent=30, least_words=4, longest=longest, buckets=100, seed=1)
    got = resampling.importance_ranks(frame, aims, **settings)
    assert sorted(map(tuple, got.collect())) == plain_ranks(docs, target, **settings)
    drawn = {row["doc_id"] for row in got.where("rank is not null").collect()}
    assert {row["doc_id"] for row in resampling.resample(frame, aims, **settings).collect()} == drawn


def test_ranks_of_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a b")] * 40 + [(None, "a b")] * 3 + [(2, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.importance_ranks(docs, docs.where("doc_id = 2"), percent=100, least_words=1).collect()
    assert sorted(row["rank"] for row in got) == list(range(1, 45))
    assert len({row["score"] for row in got if row["doc_id"] is None}) == 1
    assert resampling.importance_ranks(docs.where("false"), docs).count() == 0
    assert resampling.importance_ranks(docs, docs.where("false")).count() == 44


def test_token_files_give_back_every_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(columns, "LEAST_TASK_BYTES", 2000)
    rng = random.Random(6)
    rows = [(i * 3 - 100, " ".join(rng.choices(WORDS, k=rng.randint(0, 60)))) for i in range(500)]
    rows += [(5000, None), (5001, ""), (5002, "<|endoftext|> cat"), (5003, " " * 60_000 + "x"), (5004, "word" * 20_000), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, file string").repartition(4)
    path = tokenizer_path("byte_bpe_50k.json")
    index = token_files.write_token_files(docs, scratch, path, end_id=2)
    assert index.select("file").distinct().count() > 1
    got = token_files.read_token_files(token_files.with_start(index), scratch).orderBy("start").collect()
    library, at = Tokenizer.from_file(path), 0
    want = {i: text for i, text in rows}
    assert [row["doc_id"] for row in got] == sorted(i for i, _ in rows)
    for row in got:
        ids = library.encode(want[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        at += len(ids)
    few = token_files.read_token_files(index.where("doc_id in (-100, 5002)"), scratch).collect()
    assert sorted(row["doc_id"] for row in few) == [-100, 5002]


def test_token_files_of_missing_ids_and_of_an_empty_table(spark, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, "a"), (1, "b")], "doc_id long, text string")
    index = token_files.with_start(token_files.write_token_files(docs, f"{scratch}/a", path, end_id=2))
    got = token_files.read_token_files(index, f"{scratch}/a").orderBy("start").collect()
    assert [(row["doc_id"], row["start"]) for row in got] == [(1, 0), (None, 2)]
    none = token_files.write_token_files(docs.where("false"), f"{scratch}/b", path, end_id=2)
    assert token_files.read_token_files(token_files.with_start(none), f"{scratch}/b").count() == 0


def test_long_runs_of_blanks_are_encoded_as_the_library_does():
    path = tokenizer_path("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), id_encoder(path)
    for text in [" " * LONG_RUN + "x", "a" + "\n" * LONG_RUN, "a" + " " * LONG_RUN + "<|endoftext|>b", "\t " * LONG_RUN + "\nb" + " " * LONG_RUN]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(" " * 2_000_000)) == 2_000_000
