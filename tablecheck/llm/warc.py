"""WARC archives: write a table of pages as gzip members, and read archives back in byte ranges.

Tasks write one archive each. Reading needs no index: a task scans its byte
range for the gzip magic number, takes a place for a record only when it
decodes to a WARC header, and owns the records that start in its range, so one
large archive is read by many tasks. Files are reached through ``pyarrow.fs``,
which opens local, HDFS, S3 and GCS addresses from executors.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.sources.storage import new_output_dir

#: Bytes of an archive that one task reads at least, and bytes read at once.
RANGE, CHUNK = 32 << 20, 1 << 20
#: Tasks that read archives, at most; with more ranges each reads several.
TASKS = 20_000
MAGIC = b"\x1f\x8b\x08"
RECORD_SCHEMA = "record_id string, record_type string, uri string, refers_to string, digest string, payload_bytes long, payload binary"


class Record(NamedTuple):
    start: int
    headers: dict[str, str]
    body: bytes


def _field(value) -> str:
    """A header value on one line."""
    return " ".join(str(value).split())


def encode_record(record_id: str, uri: str | None, payload: bytes, digest: str, size: int, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
    ]
    if uri is not None:
        head.append(f"WARC-Target-URI: {_field(uri)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(body)}")
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _member(source, buffer: bytearray, at: int, position: int) -> tuple[Record, int] | None:
    """The record whose gzip member starts at buffer[at]; reads on as needed. None if there is none."""
    unpack, text, fed = zlib.decompressobj(31), bytearray(), at
    while not unpack.eof:
        if fed == len(buffer):
            more = source.read(CHUNK)
            if not more:
                return None
            buffer += more
        try:
            text += unpack.decompress(bytes(buffer[fed : fed + CHUNK]))
        except zlib.error:
            return None
        fed = min(len(buffer), fed + CHUNK)
        if len(text) >= 5 and text[:5] != b"WARC/":
            return None
    head, gap, body = bytes(text).partition(b"\r\n\r\n")
    headers = _headers(head)
    if not gap or head[:5] != b"WARC/" or not headers.get("content-length", "").isdigit():
        return None
    return Record(position + at, headers, body[: int(headers["content-length"])]), fed - len(unpack.unused_data)


def records_in_range(source, start: int, end: int) -> Iterator[Record]:
    """Records whose members start at ``start`` or later and before ``end``, of any length."""
    source.seek(start)
    buffer, position, at = bytearray(), start, 0
    while position + at < end:
        if len(buffer) - at < len(MAGIC):
            more = source.read(CHUNK)
            if not more and len(buffer) - at < len(MAGIC):
                return
            buffer += more
        found = buffer.find(MAGIC, at)
        if found < 0:
            at = len(buffer) - len(MAGIC) + 1
            more = source.read(CHUNK)
            if not more:
                return
            buffer = buffer[at:] + more
            position, at = position + at, 0
            continue
        if position + found >= end:
            return
        got = _member(source, buffer, found, position)
        if got is None:
            at = found + 1
            continue
        yield got[0]
        buffer = buffer[got[1] :]
        position, at = position + got[1], 0


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records(record_id, uri, payload, digest, payload_bytes, refers_to)``; returns file names and record counts.

    Each task writes to a name of its own attempt and renames the whole file at
    the end, so a task that is run again replaces its archive with the same one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, n = f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "uri", "payload", "digest", "payload_bytes", "refers_to")), strict=True):
                    out.write(encode_record(*row))
                    n += 1
        store.move(attempt, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([n], pa.int64())})

    columns = ["record_id", "uri", "payload", "digest", "payload_bytes", "refers_to"]
    return records.select(*columns).mapInArrow(write, "file string, records long")


def read_archives(spark: SparkSession, folder: str, span: int = RANGE) -> DataFrame:
    """All records of the ``*.warc.gz`` files in ``folder``; payload is null for revisits."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(span).cast("long"))).alias("start"))
    store_uri = folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(store_uri)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, held = [], 0
                with store.open_input_file(f"{root}/{path.rpartition('/')[2]}") as source:
                    for r in records_in_range(source, start, start + span):
                        http, _, payload = r.body.partition(b"\r\n\r\n")
                        h, revisit = r.headers, r.headers.get("warc-type") == "revisit"
                        size = int(_headers(http).get("content-length", len(payload)))
                        rows.append((h.get("warc-record-id", "").strip("<>"), h.get("warc-type"), h.get("warc-target-uri"), h["warc-refers-to"].strip("<>") if revisit and "warc-refers-to" in h else None, h.get("warc-payload-digest", "").rpartition(":")[2], size, None if revisit else payload))
                        held += len(payload)
                        if held > 8 * CHUNK:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    # The list of ranges is short, so without a number Spark would put all of them into one task.
    return ranges.repartition(max(1, min(ranges.count(), TASKS))).mapInArrow(read, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def archive_pages(pages: DataFrame, revisit_bytes: int = 1000) -> str:
    """Write ``pages(page_id, url, html, ...)`` as archives in a new shared folder; returns the folder.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest page_id keeps the payload and the others refer to it. Null html is
    an empty payload, a null url is left out, and rows with a null page_id are
    written as responses without a number. Repeated rows are archived each for
    itself; other columns are ignored.
    """
    folder = new_output_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload")).select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    kept = (
        rows.where((F.col("payload_bytes") >= revisit_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept")
    )
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = rows.join(kept, "digest", "left").select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), "uri", "payload", "digest", "payload_bytes",
        F.when(F.col("page_id") < F.col("kept"), name("kept")).alias("refers_to"),
    )
    written = write_archives(records, folder).agg(F.sum("records").alias("n")).head().n
    if written is None:
        raise RuntimeError(f"no archive was written to {folder}")
    return folder
