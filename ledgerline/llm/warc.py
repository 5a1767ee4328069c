"""Write web pages as WARC archives and read archives back, damaged ones too.

Each record is a gzip member of its own. Of pages with equal payloads, the one
with the smallest id is stored as a response and the others as revisits that
refer to it. Each partition gives one file.

The reader takes compressed and plain archives. A record counts when its
member's checksum, its length, its closing lines and its payload digest are
right. After a failed check the reader goes to the next gzip mark or version
line from which a whole record can be read, and reports the bytes between as a
gap. It does the same inside a member of several records: a gap there has the
member's ``offset`` and ``length``, and ``inner_offset`` and ``inner_length``
say which of the inflated bytes are lost. A file is read as a whole, so a task
needs memory for its largest file.

Null payloads are empty ones. Pages without a URL get none in their record.
Pages that repeat the smallest id of their payload are all responses. An empty
table gives an archive without records. Files without records are gaps; empty
files give no rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are never stored as revisits.
LEAST_REVISIT_BYTES = 0
MEMBER_MARK = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
#: A header ends at an empty line. A version line before it starts another record.
HEAD_END = re.compile(rb"\r\n(?:\r\n|WARC/1\.[01]\r\n)")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
ENTRIES = (
    "file string, offset long, length long, status string, record_id string, record_type string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, inner_offset long, inner_length long"
)
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in (part.split() for part in ENTRIES.split(", "))])
#: Entries are sent on once they hold this many bytes.
BATCH_BYTES = 8 << 20


def digest32(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four of base 32."""
    sha = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(sha, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_record_types(pages: DataFrame, id_column: str = "page_id", payload_column: str = "html") -> DataFrame:
    """Give each page its digest, and the page it refers to when an equal payload is stored there."""
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    ours = pages.select(F.col(id_column).alias("id"), F.col("url").cast("string").alias("uri"), payload.alias("payload")).withColumn("digest", digest32(F.col("payload")))
    first = (
        ours.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("of"))
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = ~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    return ours.join(first, F.col("digest") == F.col("of"), "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("of", "first")


def record(page_id: object, uri: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record as plain bytes."""
    revisit = refers_to is not None
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + f"Content-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        *([f"WARC-Target-URI: {' '.join(uri.split())}"] if uri else []),
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + END + block + END


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (see ``with_record_types``) as gzip-compressed archives into a new folder.

    Spark's text writer ends every row with a separator. A gzip member ends
    with the high byte of its length, which is 0 below 16 MB, so the separator
    is that byte. A longer record gets an empty member behind it, which ends
    with 0 as well.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                members = []
                for r in batch.slice(start, 200).to_pylist():
                    plain = record(r["id"], r["uri"], r["payload"], r["digest"], r["refers_to"], date)
                    member = gzip.compress(plain, 6, mtime=0)
                    members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = pages.mapInArrow(compress, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\x00").text(path)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, if it is whole and its checksum is right."""
    inflater, parts = zlib.decompressobj(31), []
    try:
        while not inflater.eof and at < len(data):
            parts.append(inflater.decompress(data[at : at + 65536]))
            at = min(at + 65536, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), at - len(inflater.unused_data)) if inflater.eof else None


def _parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record at ``at`` and its end, if its length, closing lines and payload digest are right."""
    close = HEAD_END.search(data, at) if data.startswith(b"WARC/1.", at) else None
    if close is None or close[0] != END:
        return None
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", data[at : close.start()].decode("utf-8", "replace"), re.MULTILINE))
    fields = {k.lower(): v for k, v in fields.items()}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    start = close.end()
    end = start + int(length)
    if data[end : end + 4] != END:
        return None
    block = data[start:end]
    http, parted, payload = block.partition(END) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return None
    told = re.search(rb"^content-length:\s*(\d+)", http, re.MULTILINE | re.IGNORECASE)
    found = {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(told[1]) if kind == "revisit" and told else len(payload),
        "payload": payload,
    }
    return found, end + 4


def _members_records(content: bytes) -> list[dict]:
    """The records of an inflated member, and the gaps between them; nothing if no record can be read."""
    found, at, upto = [], 0, 0
    gap = lambda: [{"status": "gap", "inner_offset": upto, "inner_length": at - upto}] if at > upto else []
    while at < len(content):
        if one := _parse(content, at):
            found += [*gap(), {"status": "record", **one[0]}]
            at = upto = one[1]
        else:
            after = VERSION_LINE.search(content, at + 1)
            at = after.start() if after else len(content)
    return found + gap() if upto else []


def salvage(data: bytes) -> Iterator[dict]:
    """All records that can be read, and the gaps between them, in order."""
    view, at, lost = memoryview(data), 0, None
    while at < len(data):
        found, end = [], None
        if data.startswith(MEMBER_MARK, at):
            if member := _inflate(view, at):
                found = _members_records(member[0])
                end = member[1] if found or not member[0] else None
        elif one := _parse(data, at):
            found, end = [{"status": "record", **one[0]}], one[1]
        if end is None:
            lost = at if lost is None else lost
            after = RECORD_START.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "status": "gap"}
            lost = None
        yield from ({"offset": at, "length": end - at, **r} for r in found)
        at = end
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "status": "gap"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, and the gaps that were passed over (``status`` is record or gap)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for entry in salvage(content.as_py()):
                    rows.append({"file": file.as_py(), **entry})
                    size += len(entry.get("payload", b""))
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, ENTRIES)
