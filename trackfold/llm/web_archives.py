"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own.  The reader cuts files into byte
ranges.  A task looks for gzip's magic bytes in its range, accepts a candidate
if it decodes to a WARC header, and reads the records that start inside, even
where they end outside.  So one large archive is read by many tasks, and each
record by exactly one.

Files are opened through Arrow's file systems, so archives can lie in any
shared folder that these reach from the executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.session import shared_folder

MAGIC = b"\x1f\x8b\x08"
RANGE = 16 << 20
READ = 1 << 20
NO_DATE = "1970-01-01T00:00:00Z"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page: object) -> str:
    return f"<urn:page:{'' if pd.isna(page) else int(page)}>"


def record(page: object, url: str | None, payload: bytes, refers_to: object, date: str = NO_DATE) -> bytes:
    """One WARC record as a gzip member.  A revisit keeps the full payload's length and digest but not its bytes."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(page)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> int:
    """Write ``page_id, url, html`` as one archive per partition; returns the number of records.

    Of pages with equal payloads of at least ``least`` bytes, the smallest id
    is stored and the others refer to it.  Null html is an empty payload.  A
    page without an id is stored whole.  A file gets its name only when it is
    complete, so lost or repeated tasks leave no partial archive.
    """
    html = F.coalesce("html", F.lit(""))
    sums = pages.where("page_id is not null").select("page_id", F.sha1(html.cast("binary")).alias("_sum"), F.octet_length(html).alias("_size"))
    firsts = sums.where(F.col("_size") >= least).groupBy("_sum").agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
    repeats = sums.join(firsts.where("_first < _last"), "_sum").where("page_id > _first")
    table = f"{folder}/repeats"
    repeats.select(F.col("page_id").alias("_page"), "_first").distinct().write.parquet(table)
    # Read back, the table has a known size, so a small one is sent to the pages instead of shuffling them.
    repeats = pages.sparkSession.read.parquet(table)
    tagged = pages.select("page_id", "url", html.alias("html")).join(repeats, F.col("page_id") == F.col("_page"), "left")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        files, base = open_folder(folder)
        name = f"{base}/pages-{task.partitionId():06d}.warc.gz"
        partial, count = f"{base}/.{task.taskAttemptId()}-{uuid.uuid4().hex}", 0
        with files.open_output_stream(partial, compression=None) as out:
            for frame in frames:
                for page, url, text, first in frame[["page_id", "url", "html", "_first"]].itertuples(index=False):
                    out.write(record(page, url, text.encode(), first))
                    count += 1
        files.move(partial, name)
        yield pd.DataFrame({"records": [count]})

    ids = tagged.select(F.col("page_id").cast("decimal(20,0)").alias("page_id"), "url", "html", F.col("_first").cast("decimal(20,0)").alias("_first"))
    return ids.mapInPandas(write, "records long").agg(F.sum("records")).first()[0] or 0


class _Buffered:
    """Random access to a file through one buffered stretch."""

    def __init__(self, file):
        self.file, self.size, self.at, self.data = file, file.size(), 0, b""

    def read(self, at: int, size: int) -> bytes:
        if at < self.at or at + size > self.at + len(self.data):
            self.file.seek(at)
            self.at, self.data = at, self.file.read(max(size, READ))
        return self.data[at - self.at : at - self.at + size]


def _member(file: _Buffered, at: int) -> tuple[bytes, int] | None:
    """The decoded record of the gzip member at ``at`` and its compressed length, or None if there is none."""
    decoder, parts, used, step = zlib.decompressobj(31), [], 0, 4096
    try:
        while not decoder.eof:
            piece = file.read(at + used, step)
            if not piece:
                return None
            parts.append(decoder.decompress(piece))
            used += len(piece)
            step = min(2 * step, READ)
            if len(start := b"".join(parts[:2])[:5]) == 5 and start != b"WARC/":
                return None
    except zlib.error:
        return None
    return b"".join(parts), used - len(decoder.unused_data)


def records_between(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip member starts in ``start`` to ``end`` of an open file."""
    source, at = _Buffered(file), start
    while at < end:
        near = source.read(at, 3)
        if near != MAGIC:
            stretch = source.read(at, READ)
            found = stretch.find(MAGIC)
            if found < 0:
                if len(stretch) < READ:
                    return
                at += len(stretch) - 2
                continue
            at += found
            continue
        member = _member(source, at)
        if member is None:
            at += 1
            continue
        yield member[0]
        at += member[1]


def parse(raw: bytes) -> tuple:
    """``page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload`` of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    page = lambda field: int(i) if (i := fields.get(field, "").removeprefix("<urn:page:").rstrip(">")) else None
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(body) != size or digest(body) != payload_digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return (
        page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], payload_digest, size,
        page("WARC-Refers-To"), body if response else None,
    )


FIELDS = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE) -> DataFrame:
    """All records of the archives in ``folder``, one row each; ``payload`` is null for revisits."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", starts.alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, length, start in frame.itertuples(index=False):
                system, name = open_folder(path)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    for raw in records_between(file, start, min(start + range_bytes, length)):
                        rows.append(parse(raw))
                        held += len(raw)
                        if held > RANGE:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    # An explicit number of tasks: by their tiny rows, adaptive execution would put all ranges into one.
    tasks = min(ranges.count(), 16 * spark.sparkContext.defaultParallelism)
    spread = ranges.repartition(max(tasks, 1))
    return spread.mapInPandas(
        read,
        "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary",
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=FIELDS).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every record without its payload."""
    archives = f"{shared_folder(spark)}/trackfold/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
