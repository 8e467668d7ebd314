"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has a bit for each of the 64 bits of XXH64, set where more than
half of the text's word shingles have it set. Texts whose fingerprints differ
in at most ``radius`` bits are linked. Two such fingerprints agree on at least
one choice of blocks of bits, so only fingerprints that share a block value are
compared, by bit planes: one integer per fingerprint bit holds that bit of all
rows, and one pass of bitwise operations moves all distances on by one bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunelake.llm.columns import append, in_steps, map_text, texts, whole_groups
from tunelake.llm.components import LinkFold, connected_components
from tunelake.session import broadcast_if_small, new_run_dir

#: Distinct fingerprints of one block value that are compared in one piece; more are cut into pairs of pieces.
PIECE = 16_384
#: Rows of whole block values that a task compares at a time.
ROWS = 200_000
#: Shingles whose bits are counted at a time.
SHINGLES = 1 << 16


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of ASCII-lower-cased, white-space separated word shingles; 0 without words."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), grams), "<u8", n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES):
        part = hashes[start : start + SHINGLES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a bigint) of every row."""

    def kernel(batches):
        for batch in in_steps(batches, "text"):
            found = np.array([fingerprint(text, words) for text in texts(batch, "text")], np.uint64)
            yield append(batch, ["doc_id"], fp=pa.array(found.view(np.int64)))

    return map_text(docs.select("doc_id", "text"), kernel, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def close_rows(group: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of the same group at most ``radius`` bits apart; ``group`` is sorted.

    Row ``i`` meets row ``i + shift`` for every shift that fits into a group.
    The bit planes are Python integers, so a shift aligns all pairs at once. A
    carry-save counter (one integer per binary digit) holds all distances, and
    a shift is given up as soon as every pair has passed the radius.
    """
    rows = np.arange(len(group))
    digits = radius.bit_length()
    shift = 1
    while True:
        sizes = np.unique(group, return_inverse=True, return_counts=True)
        large = sizes[2][sizes[1]] > shift
        rows, group, prints = rows[large], group[large], prints[large]
        if not len(rows):
            return
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = [int.from_bytes(np.packbits(column, bitorder="little").tobytes(), "little") for column in bits.T]
        until = max(shift + 1, min(2 * shift, len(rows)))
        for shift in range(shift, until):
            same = group[shift:] == group[:-shift]
            pending = int.from_bytes(np.packbits(same, bitorder="little").tobytes(), "little")
            count = [0] * digits
            for plane in planes:
                carry = (plane ^ (plane >> shift)) & pending
                for k in range(digits):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                over = carry
                if radius + 1 < 1 << digits:
                    reached = pending
                    for k in range(digits):
                        reached &= count[k] if (radius + 1) >> k & 1 else ~count[k]
                    over |= reached
                pending &= ~over
                if not pending:
                    break
            if pending:
                packed = np.frombuffer(pending.to_bytes(len(rows) // 8 + 1, "little"), np.uint8)
                hit = np.flatnonzero(np.unpackbits(packed, bitorder="little"))
                yield rows[hit], rows[hit + shift]
        shift = until


def local_links(group: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links inside sorted groups: every linked row with its component's first row."""
    links = LinkFold(len(group))
    for a, b in close_rows(group, prints, radius):
        links.add(a, b)
    root = links.fold()
    linked = np.flatnonzero(root != np.arange(len(group)))
    return linked, root[linked]


def fingerprint_links(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits.

    The 64 bits are cut into ``blocks`` blocks. Fingerprints within the radius
    agree on ``blocks - radius`` blocks at least, so each is compared under
    every choice of that many blocks. A value that more than ``PIECE``
    fingerprints share is cut into pieces, and each pair of pieces is a unit of
    its own. A unit returns at most one link per row, not its pairs.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError("blocks must be larger than radius")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    choice = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks)]))
    keyed = (prints.select("fp", choice.alias("m"))
             .select("fp", F.xxhash64("m.choice", F.col("fp").bitwiseAND(F.col("m.mask"))).alias("key")))
    crowded = (keyed.groupBy("key").count().where(F.col("count") > PIECE)
               .select("key", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")))
    shared = keyed.join(broadcast_if_small(crowded, 100_000), "key", "left")
    own = F.expr("cast(pmod(xxhash64(fp, 1), pieces) as int)")
    units = shared.withColumn("piece", own).withColumn("other", F.explode(F.expr(
        "if(pieces is null, array(0), filter(sequence(0, pieces - 1), x -> x <> piece))")))
    units = units.select("fp", F.expr("if(pieces is null, key, xxhash64(key, least(piece, other), greatest(piece, other)))").alias("unit"))

    def compare(batches):
        for table in whole_groups(batches, "unit", ROWS):
            fp = table["fp"].to_numpy()
            linked, root = local_links(table["unit"].to_numpy(), fp.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[root])], names=["a", "b"])

    return map_text(units.repartition("unit").sortWithinPartitions("unit"), compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group texts whose fingerprints are linked within ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links, with one row
    per input row. Equal fingerprints are one node, so a large group of copies
    is compared once. Null and blank texts have fingerprint 0 and are linked
    like any other. Rows without ``doc_id`` are grouped but never name a group
    (a group of such rows only has a null ``component_id``). Other columns of
    ``docs`` are neither read nor returned.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    prints = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long").parquet(path)
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(nodes.select("fp"), radius))
    nodes = (nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
             .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    names = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(nodes.select("fp", "root").join(names, "root"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
