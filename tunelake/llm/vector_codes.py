"""Vectors compressed to one byte per part, in whole numbers.

A vector's components become integers and are cut into equal parts; a code
names, for each part, the nearest entry of that part's codebook. Vectors are
kept in blocks with a dictionary of the distinct integers of each dimension.
For a block, the squared differences of all distinct integers to all entries
are tabulated once, and the distances of a part are rows of these tables,
gathered by dictionary code and added up. The blocks are written once and read
by every round. All sums are exact, so codes do not depend on how the rows are
dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.columns import append, map_text
from tunelake.llm.vectors import finite, matrix
from tunelake.session import new_run_dir

#: Vectors in a block; dictionary codes of two bytes reach that far.
BLOCK_ROWS = 4096
#: Vectors whose distances to all entries are held at a time.
STEP_ROWS = 512


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``, held within the range where distances fit 64 bits."""
    limit = isqrt((1 << 60) // max(vectors.shape[1], 1))
    return np.clip(np.floor(vectors * scale), -limit, limit).astype(np.int64)


def nearest_entries(values: list[np.ndarray], codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for one part of each vector, and the squared distance to it.

    ``values`` are the dictionaries of the part's dimensions and ``codes`` the
    vectors' places in them (dimension by vector). Of equally near entries the
    first is taken.
    """
    tables = [(own[:, None] - book[:, d]) ** 2 for d, own in enumerate(values)]
    if sum(int(table.max()) for table in tables) < 1 << 31:
        tables = [table.astype(np.int32) for table in tables]
    nearest, errors = [], []
    for start in range(0, codes.shape[1], STEP_ROWS):
        step = codes[:, start : start + STEP_ROWS]
        distances = tables[0][step[0]]
        for table, code in zip(tables[1:], step[1:]):
            distances += table[code]
        found = distances.argmin(axis=1)
        nearest.append(found)
        errors.append(distances[np.arange(len(found)), found])
    return np.concatenate(nearest), np.concatenate(errors).astype(np.int64)


def vector_blocks(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Rows (``vector`` and others) in blocks: the other columns as lists, dictionaries and codes."""
    kept = [name for name in rows.columns if name != "vector"]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                numbers = to_integers(matrix(part.column("vector"), dimensions), scale)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column(name)]))
                         for name in kept]
                codes = np.array([code for _, code in found], "<u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*lists, pa.array([[own.tolist() for own, _ in found]], pa.list_(pa.list_(pa.int64()))),
                     pa.array([codes], pa.binary())], names=[*kept, "dictionaries", "codes"])

    types = ", ".join(f"`{name}` array<{rows.schema[name].dataType.simpleString()}>" for name in kept)
    return map_text(rows, kernel, f"{types}, dictionaries array<array<bigint>>, codes binary")


def _coded_parts(batch: pa.RecordBatch, row: int, books: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of a block: its dictionaries and codes, the nearest entries and the errors."""
    width = books.shape[2]
    dictionaries = [np.array(own, np.int64) for own in batch.column("dictionaries")[row].as_py()]
    codes = np.frombuffer(batch.column("codes")[row].as_py(), "<u2").reshape(len(dictionaries), -1)
    for part, book in enumerate(books):
        own = slice(part * width, (part + 1) * width)
        yield dictionaries[own], codes[own], *nearest_entries(dictionaries[own], codes[own], book)


def refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, (values, codes, nearest, _) in enumerate(_coded_parts(batch, row, books)):
                    totals[part, :, width] += np.bincount(nearest, minlength=entries)
                    for d in range(width):
                        # A block's sums are far below 2^53, so doubles hold them exactly.
                        totals[part, :, d] += np.bincount(nearest, values[d][codes[d]], entries).astype(np.int64)
        flat = totals.ravel()
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], names=["cell", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    sums = map_text(blocks.select("dictionaries", "codes"), kernel, "cell long, total long")
    for cell, total in sums.groupBy("cell").agg(F.sum("total")).collect():  # at most one row per number of the codebooks
        totals[cell] = total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def compress_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Compress every vector to a code; returns the codes and the codebooks.

    Codes have the id, the columns ``keep``, ``code`` (two hex digits per part)
    and ``error`` (squared distance between the integer vector and what its code
    stands for). Codebooks are integers by part, entry and position; they start
    as the parts of the vectors with the smallest ids and are refined
    ``rounds`` times. With fewer vectors than ``entries`` they have as many
    entries as there are vectors.

    Vectors that are null or hold null or non-finite components are left out,
    and so are those of another length than most. Components are held within
    about 100,000 (for 64 dimensions), which keeps distances exact. Repeated
    rows and null ids are coded like others. An empty table gives no codes and
    empty codebooks.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column), *keep, F.col(vector_column).alias("vector")).where(finite(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = sizes["size"] if sizes else 0
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte per part needs 1 to 256 entries")
    if dimensions % parts:
        raise ValueError(f"{dimensions} dimensions can't be cut into {parts} equal parts")
    id_type = df.schema[id_column].dataType.simpleString()
    others = "".join(f"`{name}` {df.schema[name].dataType.simpleString()}, " for name in keep)
    schema = f"`{id_column}` {id_type}, {others}code string, error long"
    if not dimensions:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    rows = rows.where(F.size("vector") == dimensions)

    path = new_run_dir(spark, "vector-blocks")
    cut = vector_blocks(rows, dimensions, scale)
    cut.write.parquet(path)
    blocks = spark.read.schema(cut.schema).parquet(path)

    first = rows.orderBy(F.asc_nulls_last(id_column), "vector").limit(entries).select("vector").collect()
    start = to_integers(np.array([row["vector"] for row in first], np.float64), scale)
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refined(blocks, books)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [(nearest, errors) for _, _, nearest, errors in _coded_parts(batch, row, books)]
                codes = np.array([nearest for nearest, _ in found], np.uint8).T.tobytes().hex()
                step = 2 * parts
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name)[row].values for name in (id_column, *keep)),
                     pa.array([codes[at : at + step] for at in range(0, len(codes), step)]),
                     pa.array(sum(errors for _, errors in found))], names=[id_column, *keep, "code", "error"])

    return map_text(blocks, kernel, schema), books


def restore_vectors(codes: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """Add ``restored`` to codes: the vector that each ``code`` stands for."""
    columns = codes.columns

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8).reshape(-1, len(books))
            found = (books[np.arange(len(books)), index].reshape(batch.num_rows, -1) + 0.5) / scale
            yield append(batch, columns, restored=pa.array(list(found), pa.list_(pa.float64())))

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in codes.schema)
    return map_text(codes, kernel, f"{fields}, restored array<double>")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all integers of the codebooks, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
