"""WARC archives: a writer that stores equal payloads once, and a reader that survives damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.storage import written

#: Bytes after which a new archive file begins; a reader holds one file in memory.
FILE_BYTES = 32 << 20
SALTS = 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_EMPTY_MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\x03\x03" + bytes(9)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own.  A revisit keeps the HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Target-URI: " + re.sub(r"[\x00-\x20]", "", url or f"urn:page:{page_id}"), f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


@dataclass
class Part:
    """A stretch of an archive: a record, or a gap with the reason why it could not be read."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    gap: str | None = None


def _plain(data: bytes, at: int) -> tuple[Part, int]:
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head < 0:
        raise ValueError("no version line" if head >= 0 else "header is cut off")
    pairs = (x.partition(":") for x in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {k.strip().lower(): v.strip() for k, _, v in pairs}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    end = head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[head + 4:end]
    if (said := headers.get("warc-block-digest", "").removeprefix("sha1:")) and said != digest(block):
        raise ValueError("digest differs")
    return Part(at, end + 4, headers, block), end + 4


def _read(data: bytes, at: int) -> list[Part]:
    """The record, or all parts of the gzip member, that begins at ``at``; ValueError if no record is whole there.

    Parts of a gzip member have the byte range of the member.  An empty member is a part without headers.
    """
    if not data.startswith(b"\x1f\x8b", at):
        return [_plain(data, at)[0]]
    inflate, out, view, to = zlib.decompressobj(31), [], memoryview(data), at
    try:
        while not inflate.eof and to < len(data):  # in steps, so that a member does not copy the rest of the file
            out.append(inflate.decompress(view[to:to + 65536]))
            to += 65536
    except zlib.error as error:
        raise ValueError("broken gzip member") from error
    if not inflate.eof:
        raise ValueError("gzip member is cut off")
    end, raw = min(to, len(data)) - len(inflate.unused_data), b"".join(out)
    if not raw:
        return [Part(at, end)]
    parts = [Part(at, end, p.headers, p.block, p.gap) for p in salvage(raw)]
    if all(p.gap for p in parts):
        raise ValueError(parts[0].gap if parts else "no record in a gzip member")
    return parts


def salvage(data: bytes) -> Iterator[Part]:
    """All readable records of an archive, plain or gzipped, and the gaps between them.

    After a failed check the reader looks for the next gzip member or version line at which a whole
    record begins, reports the bytes up to there as a gap and goes on from there.
    """
    at = 0
    while at < len(data):
        try:
            parts = _read(data, at)
        except ValueError as error:
            start, reason, parts = at, str(error), []
            for found in _START.finditer(data, at + 1):
                try:
                    parts = _read(data, found.start())
                    break
                except ValueError:
                    continue
            yield Part(start, parts[0].start if parts else len(data), gap=reason)
            if not parts:
                return
        at = parts[-1].end
        yield from (p for p in parts if p.headers or p.gap)


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages (page_id, refers_to) whose payload an earlier page, the one with the smallest id, has too.

    Payloads of fewer than ``min_bytes`` bytes are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= min_bytes)
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").select(
        "sha1", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    # A payload of very many pages meets its first page in several tasks.
    return keyed.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(first, ["sha1", "salt"]).where(
        F.col("page_id") != F.col("refers_to")).select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzipped WARC files under ``path``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads the one with the
    smallest page_id is a response; the others are revisits that refer to it.  Repeated rows are written
    as often as they occur.  ``date`` is the capture time to state.
    """
    again = written(revisits(pages, min_bytes), "revisits").withColumnRenamed("page_id", "_id")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), "html").join(
        again, F.col("page_id") == F.col("_id"), "left").drop("_id")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def closed() -> pa.RecordBatch:
            data = b"".join(parts)
            if data[-1]:
                data += _EMPTY_MEMBER
            return pa.record_batch({"data": pa.array([data[:-1]], pa.binary())})  # the writer adds the last zero

        for batch in batches:
            for page_id, url, html, refers_to in zip(batch[0], batch[1], batch[2], batch[3], strict=True):
                parts.append(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                size += len(parts[-1])
                if size >= FILE_BYTES:
                    yield closed()
                    parts, size = [], 0
        if parts:
            yield closed()

    # The text writer puts a value's bytes into the file as they are, and the separator after them.
    (rows.mapInArrow(files, "data binary").select(F.col("data").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


RECORDS = ("file string, start long, end long, gap string, record_type string, record_id string, refers_to string, "
           "url string, payload_bytes long, payload_digest string, payload binary")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, with their byte range in the file.

    A gap has a reason in ``gap`` and null in the columns of records.  Size and digest are those of the
    full payload, for revisits as the record states them.  Without ``payloads`` that column is null.
    Each file is held in memory by one task.
    """
    http_length = re.compile(rb"(?i)\r\ncontent-length: *([0-9]+)")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]) for x in RECORDS.split(", ")])
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for p in salvage(content.as_py()):
                    row = {"file": file.as_py(), "start": p.start, "end": p.end, "gap": p.gap}
                    if p.gap is None:
                        h = p.headers
                        head, _, payload = p.block.partition(b"\r\n\r\n") if "http" in h.get("content-type", "") else (b"", b"", p.block)
                        said, revisit = http_length.search(head), h.get("warc-type") == "revisit"
                        row |= {"record_type": h.get("warc-type"), "record_id": h.get("warc-record-id"), "refers_to": h.get("warc-refers-to"), "url": h.get("warc-target-uri"),
                                "payload_bytes": int(said[1]) if revisit and said else len(payload),
                                "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
                                "payload": payload if payloads else None}
                        held += len(payload) * payloads
                    rows.append(row)
                    if held > FILE_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parts, RECORDS)
