"""Web archives: writing pages as WARC records with an index, and reading records by byte range.

Every record is a gzip member of its own. The index (one row per record: file,
offset, length, URL, digest) is made while the archives are written, so a reader
selects rows of the index first and then fetches only their bytes; ranges that
lie close together are fetched at once.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.columns import in_steps, map_text, tasks_for
from tunelake.session import new_run_dir

#: An archive file is closed when it has grown to this size.
FILE_BYTES = 1 << 30
#: Selected records at most this far apart are fetched by one read.
GAP_BYTES = 1 << 16
#: One read fetches at most this much (or one record, if that is longer).
READ_BYTES = 8 << 20
#: A task reads the records of this many bytes of one archive.
SHARE_BYTES = 4 << 20

INDEX = ("page_id long, url string, payload_digest string, record_type string, file string, offset long, length long")


def payload_digest(hex_digest: str) -> str:
    """A SHA-1 digest as archives write it: base32."""
    return b32encode(bytes.fromhex(hex_digest)).decode("ascii")


def _header(text: str | None) -> str:
    """A value that fits on one header line."""
    return re.sub(r"[\r\n]+", " ", text or "")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, original: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to an earlier record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode("ascii")
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Date: {date}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {_header(url)}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if original is not None:
        lines[4:4] = [f"WARC-Refers-To: <urn:page:{original}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The archive headers, HTTP headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = lambda part: dict(line.split(": ", 1) for line in part.decode("utf-8").split("\r\n")[1:] if ": " in line)
    headers = named(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, named(http), payload


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def duplicates(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page with a larger id has too: ``page_id``, ``sha1``, ``original``."""
    known = pages.select("page_id", "sha1").where(F.col("size") >= least_bytes)
    largest = known.groupBy("sha1").agg(F.max("page_id").alias("original"))
    return known.distinct().join(largest, "sha1").where("page_id < original or (page_id is null and original is not null)")


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` keeps the payload (each of them, if its row is
    repeated) and the others refer to it. Null html is an empty payload. The
    index is itself a table below ``folder``. It names only files of tasks that
    succeeded: a task that is run again writes new files. Other columns of
    ``pages`` are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload")).withColumn("size", F.length("payload"))
    again = duplicates(pages, least_bytes)
    marked = pages.alias("p").join(
        again.alias("d"), F.col("p.page_id").eqNullSafe(F.col("d.page_id")) & (F.col("p.sha1") == F.col("d.sha1")), "left"
    ).select("p.*", "d.original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in in_steps(batches, "payload"):
                rows = []
                for row in batch.to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    digest = payload_digest(row["sha1"])
                    data = gzip.compress(record(row["page_id"], row["url"], row["payload"], digest, row["size"],
                                                row["original"], date), 6, mtime=0)
                    out.write(data)
                    kind = "response" if row["original"] is None else "revisit"
                    rows.append((row["page_id"], row["url"], digest, kind, name, at, len(data)))
                    at += len(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    map_text(marked.select("page_id", "url", "payload", "sha1", "size", "original"), write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of the selected index rows from the archives below ``folder``.

    Returns what the records say: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` (of the full payload)
    and ``payload`` (null for revisits).
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for ranges in _reads(batches):
            name, first, last = ranges[0][0], ranges[0][1], ranges[-1][1] + ranges[-1][2]
            with store.open_input_file(f"{root}/{name}") as file:
                data = file.read_at(last - first, first)
            rows = []
            for _, offset, length in ranges:
                headers, http, payload = parse_record(gzip.decompress(data[offset - first : offset - first + length]))
                number = lambda key: int(found[0]) if (found := re.findall(r"-?\d+", headers.get(key, ""))) else None
                revisit = headers["WARC-Type"] == "revisit"
                rows.append((number("WARC-Record-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], number("WARC-Refers-To"),
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]), None if revisit else payload))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()))],
                names=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])

    places = selected.select("file", "offset", "length", F.floor(F.col("offset") / SHARE_BYTES).alias("share"))
    tasks = tasks_for(selected.sparkSession, selected.agg(F.sum("length")).first()[0])
    places = places.repartition(tasks, "file", "share").sortWithinPartitions("file", "offset").select("file", "offset", "length")
    return map_text(places, fetch, "page_id long, url string, record_type string, refers_to long, payload_digest string,"
                                   " payload_bytes long, payload binary")


def _reads(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted ranges (file, offset, length) into reads."""
    held: list[tuple[str, int, int]] = []
    for batch in batches:
        for place in zip(*(column.to_pylist() for column in batch.columns)):
            if held:
                file, offset, length = held[-1]
                far = place[0] != file or place[1] - (offset + length) > GAP_BYTES
                if far or place[1] + place[2] - held[0][1] > READ_BYTES:
                    yield held
                    held = []
            held.append(place)
    if held:
        yield held


def archive_folder(spark) -> str:
    """A new folder for archives below the cluster's shared folder."""
    return new_run_dir(spark, "archives")
