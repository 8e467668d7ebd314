"""Token ids in compressed files that give any one document quickly.

Each document's ids are compressed by themselves with a zstandard dictionary
that all documents share, so a short document costs little space and can be
read without its neighbours. A folder of token files holds

* ``dictionary``: the shared dictionary;
* ``*.ids``: the digest of that dictionary (32 bytes), the bytes of an id (2 or
  4), then compressed documents, one behind the other, in ascending order of
  document id over all files;
* ``index``: a table with the place of every document.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor, ZstdDecompressor, ZstdError, train_dictionary

from tunelake.llm.columns import in_steps, map_text, tasks_for, texts
from tunelake.llm.id_encoder import id_encoder
from tunelake.llm.vocabulary import read_byte_level
from tunelake.session import new_run_dir, write_bytes

#: Bytes of the shared dictionary, and of the pieces of ids that it is trained on.
DICTIONARY_BYTES, PIECE_BYTES = 64 << 10, 4 << 10
#: Documents and pieces of them (at most) that the dictionary is trained on.
SAMPLE_DOCUMENTS, SAMPLE_PIECES = 4000, 4000
#: Bytes of one read, and the gap between wanted documents that a read runs over.
READ_BYTES, GAP_BYTES = 16 << 20, 64 << 10
HEADER_BYTES = 33
INDEX = ("doc_id long, file string, file_number long, offset long, length long, n_tokens long, before long")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def id_kind(vocabulary: str, end_id: int) -> np.dtype:
    """The smallest type that holds all ids of a vocabulary file."""
    data = read_byte_level(vocabulary)
    largest = max(end_id, *data["model"]["vocab"].values(), *(token["id"] for token in data["added_tokens"]))
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def sample_pieces(docs: DataFrame, vocabulary: str, end_id: int, kind: np.dtype) -> list[bytes]:
    """Pieces of the ids of a bounded, repeatable sample of documents, spread over their whole length."""
    total = docs.count()
    share = min(1 << 30, int(SAMPLE_DOCUMENTS / max(total, 1) * (1 << 30)))
    place = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(vocabulary)
        for batch in in_steps(batches, "text"):
            for text in texts(batch, "text"):
                ids = np.append(encoder.encode(text), end_id).astype(kind).tobytes()
                # A long document gives one piece, chosen by its content.
                start = zlib.crc32(ids) % (1 + (len(ids) - 1) // PIECE_BYTES) * PIECE_BYTES
                yield pa.RecordBatch.from_arrays([pa.array([ids[start : start + PIECE_BYTES]])], names=["piece"])

    chosen = map_text(docs.where(place < share).select("text"), kernel, "piece binary")
    return [row["piece"] for row in chosen.orderBy(F.xxhash64("piece")).limit(SAMPLE_PIECES).collect()]


def shared_dictionary(pieces: list[bytes]) -> bytes:
    """A zstandard dictionary for ids like those of ``pieces``; of few pieces, their own content."""
    try:
        return train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


@lru_cache(maxsize=2)
def _codec(dictionary: bytes) -> tuple[ZstdCompressor, ZstdDecompressor]:
    trained = dictionary[:4] == b"\x37\xa4\x30\xec"
    shared = ZstdCompressionDict(dictionary) if trained else ZstdCompressionDict(dictionary, dict_type=DICT_TYPE_RAWCONTENT)
    return ZstdCompressor(level=6, dict_data=shared), ZstdDecompressor(dict_data=shared)


def compressed_documents(docs: DataFrame, vocabulary: str, end_id: int, kind: np.dtype, dictionary: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``data`` (the compressed ids) of every row; ``row`` tells equal ids apart."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (compressor, _) = id_encoder(vocabulary), _codec(dictionary)
        row = TaskContext.get().partitionId() << 32
        for batch in in_steps(batches, "text"):
            ids = [np.append(encoder.encode(text), end_id).astype(kind) for text in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.arange(row, row + len(ids))), pa.array([len(own) for own in ids], pa.int64()),
                 pa.array([compressor.compress(own.tobytes()) for own in ids])], names=["doc_id", "row", "n_tokens", "data"])
            row += len(ids)

    return map_text(docs, kernel, "doc_id long, row long, n_tokens long, data binary")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write the ids of every document (``doc_id``, ``text``), each followed by ``end_id``, below ``folder``.

    Documents stand in ascending order of id, rows without an id last, repeated
    ids one behind the other. Null and empty texts are ``end_id`` alone. Other
    columns are not read. Returns the index: the place of each document, with
    ``before``, the ids of its file that stand before it. The index names only
    files of tasks that succeeded: a task that is run again writes new ones.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = id_kind(vocabulary, end_id)
    dictionary = shared_dictionary(sample_pieces(docs, vocabulary, end_id, kind))
    write_bytes(spark, f"{folder}/dictionary", dictionary)
    work = new_run_dir(spark, "compressed-ids")
    compressed_documents(docs, vocabulary, end_id, kind, dictionary).write.option("compression", "none").parquet(work)
    compressed = spark.read.parquet(work)
    files = tasks_for(spark, compressed.agg(F.sum(F.length("data"))).first()[0])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        number, name, before, out = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids", 0, None
        try:
            for batch in batches:
                if out is None and batch.num_rows:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(hashlib.sha256(dictionary).digest() + bytes([kind.itemsize]))
                    at = HEADER_BYTES
                tokens = batch.column("n_tokens").to_numpy()
                data = batch.column("data").to_pylist()
                lengths = np.array([len(own) for own in data], np.int64)
                places, earlier = np.cumsum(lengths) - lengths, np.cumsum(tokens) - tokens
                if data:
                    out.write(b"".join(data))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id"), pa.array([name] * len(data)), pa.array([number] * len(data), pa.int64()),
                         pa.array(at + places), pa.array(lengths), pa.array(tokens), pa.array(before + earlier)],
                        names=["doc_id", "file", "file_number", "offset", "length", "n_tokens", "before"])
                    at, before = at + int(lengths.sum()), before + int(tokens.sum())
        finally:
            if out is not None:
                out.close()

    order = [F.asc_nulls_last("doc_id"), F.col("row")]
    dealt = compressed.repartitionByRange(files, *order).sortWithinPartitions(*order)
    map_text(dealt.select("doc_id", "n_tokens", "data"), write, INDEX).write.parquet(f"{folder}/index")
    return token_index(spark, folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document below ``folder``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def with_start(index: DataFrame) -> DataFrame:
    """Add ``start`` to index rows: the ids of all documents before, over all files."""
    sizes = sorted(index.groupBy("file_number").agg(F.sum("n_tokens")).collect())  # a row for each file
    ends = np.cumsum([0] + [size for _, size in sizes]).tolist()
    starts = index.sparkSession.createDataFrame([(n, at) for (n, _), at in zip(sizes, ends)], "file_number long, earlier long")
    return index.join(F.broadcast(starts), "file_number").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier")


def read_token_files(selected: DataFrame, folder: str) -> DataFrame:
    """Add ``ids`` (little-endian 32-bit integers) to the selected rows of the index.

    Reads the byte ranges of these documents only, neighbouring ones at once.
    Raises if a file was written with another dictionary than the folder's.
    """
    tasks = tasks_for(selected.sparkSession, selected.agg(F.sum("length")).first()[0])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        with store.open_input_file(f"{root}/dictionary") as file:
            dictionary = file.read()
        _, decompressor = _codec(dictionary)
        opened, name = None, None
        try:
            for batch in batches:
                files, offsets, lengths = (batch.column(key).to_pylist() for key in ("file", "offset", "length"))
                for first, last in _reads(files, offsets, lengths):
                    if files[first] != name:
                        if opened is not None:
                            opened.close()
                        name = files[first]
                        opened = store.open_input_file(f"{root}/{name}")
                        *digest, width = opened.read_at(HEADER_BYTES, 0)
                        if bytes(digest) != hashlib.sha256(dictionary).digest():
                            raise ValueError(f"{name} was written with another dictionary")
                    start = offsets[first]
                    data = memoryview(opened.read_at(offsets[last - 1] + lengths[last - 1] - start, start))
                    ids = [decompressor.decompress(data[offsets[i] - start : offsets[i] - start + lengths[i]]) for i in range(first, last)]
                    ids = [np.frombuffer(own, f"<u{width}").astype("<u4").tobytes() for own in ids]
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, pa.array(ids)],
                                                     names=[*batch.schema.names, "ids"])
        finally:
            if opened is not None:
                opened.close()

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in selected.schema)
    dealt = selected.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return map_text(dealt, read, f"{fields}, ids binary")


def _reads(files: list[str], offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Cut sorted places into reads, given as ranges of rows."""
    first = 0
    for i in range(1, len(files) + 1):
        if (i == len(files) or files[i] != files[first] or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES
                or offsets[i] + lengths[i] - offsets[first] > READ_BYTES):
            yield first, i
            first = i
