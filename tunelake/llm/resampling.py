"""Importance resampling: draw the documents that resemble a target collection.

Word features of documents and target are counted in hashed buckets; a document
weighs as much as its features are likelier in the target. Features are read
from the texts once and kept as arrays of bucket numbers, so counting is one
pass over these arrays and weighing another.

Weights get a fixed random term each, so that taking the highest scores draws
without replacement in proportion to the weights. The exact ranks come from
parallel sorting by regular sampling: tasks sort runs of rows, every so many
rows of each run are samples, sorted samples give the splitters, the segments
between splitters are exchanged and merged, and counts of earlier segments turn
places in a segment into ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.columns import in_steps, map_text, texts
from tunelake.session import new_run_dir, shuffle_partitions

#: Rows that a task sorts at a time.
RUN_ROWS = 1 << 20
#: Regular samples from all runs together (and up to one more for each run).
SAMPLES = 1 << 16
#: Lower-cases A-Z and turns all other ASCII characters than digits and letters into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_NO_ID = (1 << 63) - 1


def _kind(buckets: int) -> np.dtype:
    """The smallest type that holds bucket numbers."""
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


def feature_buckets(text: str, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of up to ``longest`` words."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    runs = words if longest == 1 else [b" ".join(run) for n in range(1, longest + 1) for run in zip(*(words[i:] for i in range(n)))]
    return len(words), (np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets).astype(_kind(buckets))


def text_features(docs: DataFrame, longest: int, buckets: int, id_column: str | None = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words`` and ``features`` (bucket numbers as bytes) of every whole text."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            words, found = zip(*(feature_buckets(text, longest, buckets) for text in texts(batch, "text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array([f.tobytes() for f in found])],
                                             names=["doc_id", "n_words", "features"])

    ids = F.col(id_column).cast("long") if id_column else F.lit(None).cast("long")
    return map_text(docs.select(ids.alias("doc_id"), "text"), kernel, "doc_id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket; one array for each task, added up by bucket."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in in_steps(batches, "features"):
            counts += np.bincount(np.frombuffer(b"".join(batch.column("features").to_pylist()), _kind(buckets)), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in map_text(features.select("features"), kernel, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log ratio of its smoothed shares in target and source, rounded down."""
    buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def random_term(doc_id: int | None, seed: int) -> int:
    """A thousandth-scaled Gumbel variate that depends on seed and id only."""
    u = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((u + 0.5) / (1 << 32))))


def _sorted_runs(features: DataFrame, gains: np.ndarray, seed: int, least_words: int) -> DataFrame:
    """Scored documents; ``place`` numbers those that can be drawn within each sorted ``run``, others have none."""
    names = ["doc_id", "n_features", "weight", "score", "run", "place"]
    kind = _kind(len(gains))

    def score(batch: pa.RecordBatch) -> np.ndarray:
        held = batch.column("features").to_pylist()
        sizes = np.array([len(f) // kind.itemsize for f in held], np.int64)
        sums = np.zeros(len(held), np.int64)
        if sizes.any():
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            sums[sizes > 0] = np.add.reduceat(gains[np.frombuffer(b"".join(held), kind)], starts)
        weight = sums // np.maximum(sizes, 1)
        ids = batch.column("doc_id").to_pylist()
        total = weight + np.array([random_term(i, seed) for i in ids], np.int64)
        keys = [_NO_ID if i is None else i for i in ids]
        drawable = batch.column("n_words").to_numpy(zero_copy_only=False) >= least_words
        return np.array([keys, sizes, weight, total, drawable], np.int64)

    def run_of(parts: list[np.ndarray], number: int) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort((rows[0], -rows[3], 1 - rows[4]))]
        drawable, place = rows[4] == 1, np.arange(rows.shape[1])
        columns = [pa.array(rows[0], mask=rows[0] == _NO_ID), *map(pa.array, rows[1:4]), pa.array(np.full(len(place), number)),
                   pa.array(place, mask=~drawable)]
        whole = pa.RecordBatch.from_arrays(columns, names=names)
        yield from (whole.slice(start, 1 << 16) for start in range(0, whole.num_rows, 1 << 16))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in in_steps(batches, "features"):
            parts.append(score(batch))
            held += batch.num_rows
            if held >= RUN_ROWS:
                yield from run_of(parts, number)
                number, parts, held = number + 1, [], 0
        if held:
            yield from run_of(parts, number)

    return map_text(features, kernel, ", ".join(f"{name} long" for name in names))


def _with_segment(rows: DataFrame, splitters: list[tuple[int, int, int, int]]) -> DataFrame:
    """Add ``segment``: the number of splitters before each row, in the order of the draw."""
    scores = np.array([key[0] for key in splitters], np.int64)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = -batch.column("score").to_numpy()
            low, high = np.searchsorted(scores, key, "left"), np.searchsorted(scores, key, "right")
            for i in np.flatnonzero(low != high):  # equal in score to a splitter: the whole key decides
                doc_id, run, place = (batch.column(name)[i].as_py() for name in ("doc_id", "run", "place"))
                low[i] = bisect_left(splitters, (int(key[i]), _NO_ID if doc_id is None else doc_id, run, place), low[i], high[i])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], names=[*batch.schema.names, "segment"])

    return map_text(rows, kernel, ", ".join(f"{name} long" for name in [*rows.columns, "segment"]))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weigh every document of ``docs`` (``doc_id``, ``text``) by likeness to the texts of ``target`` and draw a share.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1, 2, 3... by decreasing score, ties by smaller id;
    null if not drawn). ``percent`` of the documents with at least
    ``least_words`` words are drawn, rounded down. Null texts read as empty;
    texts without words weigh 0. Rows without an id share one random term and
    come last among ties; repeated rows are ranked one by one. Ids are whole
    numbers; other columns are neither read nor returned. An empty target
    prefers documents with rare features.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "resampling")
    text_features(docs, longest, buckets).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(text_features(target, longest, buckets, None), buckets))
    _sorted_runs(features, gains, seed, least_words).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    drawable = runs.where("place is not null")
    total = drawable.count()
    samples = drawable.where(F.col("place") % max(1, total // SAMPLES) == 0).select("score", "doc_id", "run", "place").collect()
    keys = sorted((-score, _NO_ID if doc_id is None else doc_id, run, place) for score, doc_id, run, place in samples)
    segments = shuffle_partitions(spark)
    splitters = sorted({keys[len(keys) * i // segments] for i in range(1, segments)} if keys else set())
    placed = _with_segment(drawable, splitters)
    sizes = dict(placed.groupBy("segment").agg(F.count("*")).collect())
    starts = np.cumsum([0] + [sizes.get(i, 0) for i in range(len(splitters))]).tolist()

    drawn = total * percent // 100
    # Segments behind the last drawn place need no exchange: none of their rows has a rank.
    ranked = [(i, start) for i, start in enumerate(starts) if start < drawn]
    earlier = F.broadcast(spark.createDataFrame(ranked, "segment long, earlier long"))
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "run", "place")
    place = F.row_number().over(order) + F.col("earlier")
    columns = ["doc_id", "n_features", "weight", "score"]
    front = placed.where(F.col("segment") < len(ranked)).join(earlier, "segment").select(
        *columns, F.when(place <= drawn, place).alias("rank"))
    behind = placed.where(F.col("segment") >= len(ranked)).select(columns).unionByName(runs.where("place is null").select(columns))
    return front.unionByName(behind.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is drawn (see ``importance_ranks``)."""
    drawn = importance_ranks(docs, target, **settings).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
