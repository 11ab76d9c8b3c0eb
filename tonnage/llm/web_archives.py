"""Web pages in WARC records, packaged as ZIP archives and read back by byte range.

A page becomes a record of its own, compressed by itself, in a WARC member that the ZIP archive stores as it is.
A second member indexes the records. A reader finds both through the archive's central directory
(ZIP64 fields included) and then reads single records, without extracting a member.

Of pages with equal payloads of at least ``min_bytes`` bytes the one with the smallest id is a
``response``, the others are ``revisit`` records that refer to it and carry no payload. Null
payloads count as empty. Pages without an id never serve as the one referred to, unless no equal page
has an id: then each is a response. Rows that repeat the smallest id are responses too. An empty
table gives no archives.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.session import new_run_dir

from .files import open_ranges, write_new
from .staging import staged

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
# Compressed bytes of records in one archive, and payload bytes in one result batch.
ARCHIVE_BYTES = 32_000_000
BATCH_BYTES = 16_000_000
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


class StoredZip:
    """The members of a ZIP archive, found from its end; ``read`` returns a range of a stored one."""

    def __init__(self, location: str):
        self._file = open_ranges(location)
        size = self._file.size()
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = self._file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError(f"{location} is not a ZIP archive")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        if count == 0xFFFF or 0xFFFFFFFF in (length, start):
            _, _, at, _ = struct.unpack("<4sIQI", self._file.read_at(20, tail_at + end - 20))
            count, length, start = struct.unpack_from("<QQQ", self._file.read_at(56, at), 32)
        directory, at = self._file.read_at(length, start), 0
        self._members: dict[str, tuple[int, int]] = {}
        for _ in range(count):
            method, packed, full, n_name, n_extra, n_comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
            name = directory[at + 46 : at + 46 + n_name].decode()
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            _, packed, header = _wide(extra, full, packed, header)
            at += 46 + n_name + n_extra + n_comment
            if method == zipfile.ZIP_STORED:
                self._members[name] = (header, packed)

    def names(self) -> list[str]:
        return list(self._members)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        header, size = self._members[name]
        n_name, n_extra = struct.unpack("<HH", self._file.read_at(4, header + 26))
        length = size - offset if length is None else length
        if offset < 0 or length < 0 or offset + length > size:
            raise ValueError(f"{name} has {size} bytes; {offset} to {offset + length} were asked for")
        return self._file.read_at(length, header + 30 + n_name + n_extra + offset)


def _wide(extra: bytes, *fields: int) -> list[int]:
    """The fields, those that are full replaced by the 64-bit values in ``extra``."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<HH", extra, at)
        wide = extra[at + 4 : at + 4 + n] if kind == 1 else wide
        at += 4 + n
    values = (x[0] for x in struct.iter_unpack("<Q", wide[: len(wide) // 8 * 8]))
    return [next(values) if f == 0xFFFFFFFF else f for f in fields]


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page: dict, date: str) -> bytes:
    """One record as a gzip member. Characters that a header can't hold are percent-encoded in the URL."""
    revisit, payload = page["refers_to"] is not None, page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page['page_id'])}", f"WARC-Date: {date}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=chr(37) + ':/?#[]@!$&()*+,;=~' + chr(39))}")
    head.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_urn(page['refers_to'])}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}, body


def read_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` from a record; fails where a payload doesn't have its digest."""
    head, rest = _headers(gzip.decompress(data))
    http, payload = _headers(rest[: int(head["content-length"])])
    kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
    page_id = lambda urn: int(urn[10:-1]) if urn and urn != _urn(None) else None
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {head['warc-record-id']} doesn't have the digest {digest}")
    return {
        "page_id": page_id(head["warc-record-id"]),
        "url": head.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": page_id(head.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": int(http["content-length"]),
        "payload": payload if kind == "response" else None,
    }


def write_archives(
    pages: DataFrame, folder: str | None = None, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write ``pages`` to archives under ``folder`` (a fresh one in the shared work folder by
    default). Returns one row per archive: ``location`` and ``n_records``."""
    folder = folder or new_run_dir(pages.sparkSession, "web-archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, index = io.BytesIO(), []

        def flush() -> pa.RecordBatch:
            package = io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as z:
                z.writestr(WARC_MEMBER, records.getvalue())
                z.writestr(INDEX_MEMBER, "\n".join(map(json.dumps, index)))
            return pa.RecordBatch.from_pydict({"location": [write_new(folder, ".zip", package.getbuffer())], "n_records": pa.array([len(index)], pa.int64())})

        for batch in batches:
            for i in range(batch.num_rows):
                page = {k: batch.column(k)[i].as_py() for k in ("page_id", "url", "payload", "refers_to")}
                data = warc_record(page, date)
                index.append({"page_id": page["page_id"], "url": page["url"], "offset": records.tell(), "length": len(data)})
                records.write(data)
                if records.tell() >= ARCHIVE_BYTES:
                    yield flush()
                    records, index = io.BytesIO(), []
        if index:
            yield flush()

    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    # Pages share a response only if they are long enough and another page is equal.
    digest = F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload"))
    first = rows.groupBy(digest.alias("d")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and d is not null").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.withColumn("digest", digest).join(staged(first, "web-archives"), F.col("digest") == F.col("d"), "left")
    return staged(rows.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(write, "location string, n_records long"), "web-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``location``, one row each (see ``RECORDS``)."""
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    schema = pa.schema([(c.split(" ")[0], t) for c, t in zip(RECORDS.split(", "), types)])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch.column(0).to_pylist():
                package = StoredZip(location)
                rows, held = [], 0
                for line in package.read(INDEX_MEMBER).decode().splitlines():
                    entry = json.loads(line)
                    rows.append(read_record(package.read(WARC_MEMBER, entry["offset"], entry["length"])))
                    held += len(rows[-1]["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    locations = archives.select("location")
    spread = locations.repartitionByRange(max(1, locations.count()), "location")  # a task for each archive
    return spread.mapInArrow(read, RECORDS)
