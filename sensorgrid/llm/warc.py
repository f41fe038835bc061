"""Web archives (WARC): writing pages, indexing records and reading selected ones.

Reading starts from an index with the place, URL and digest of every record.
A selection of records is sorted by place, ranges that lie close together are
joined, and each joined range is one read, so a few records cost a few reads
and all records cost one pass.

Archives lie in any store that ``pyarrow.fs`` opens by URI (shared folders,
object stores, HDFS).  Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
# Records closer together than this are read in one go, up to the largest single read.
NEAR, LARGEST_READ = 1 << 16, 1 << 23


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a full response, or a revisit without its payload where ``refers_to`` names the response."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {page_urn(page_id)}"]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: {page_urn(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``page_id, url, html`` as a record under ``folder`` and return the archives as ``file``.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the page with the smallest id is stored; the others
    become revisit records that refer to it.  A null html is an empty payload.  Every task attempt writes a file of
    its own; only files in the returned rows belong to the archive, so evaluate the result once and store it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    equal = digested.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
    first = equal.agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    referred = digested.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(~is_first, F.col("first_id")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, sink = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            sink = sink or store.open_output_stream(f"{path}/{name}", compression=None)
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                sink.write(record(page_id, url, payload, refers_to, date))
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    return referred.mapInArrow(write, "file string")


def scan_records(source) -> Iterator[tuple[int, int, bytes]]:
    """Offset, stored length and WARC header of every gzip member of an open archive; payloads are skipped over."""
    offset, data = 0, source.read(CHUNK)
    while data:
        member, head, length = zlib.decompressobj(31), b"", 0
        while not member.eof:
            text = member.decompress(data)
            if b"\r\n\r\n" not in head:
                head += text
            length += len(data) - len(member.unused_data)
            data = member.unused_data or source.read(CHUNK)
            if not data and not member.eof:
                raise ValueError(f"archive ends inside the record at byte {offset}")
        yield offset, length, head.partition(b"\r\n\r\n")[0]
        offset += length


def index_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in ``file``: ``file, offset, length, url, digest``."""
    names = ["file", "offset", "length", "url", "digest"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                store, path = open_store(file)
                with store.open_input_stream(path, compression=None) as source:
                    rows = []
                    for offset, length, head in scan_records(source):
                        about = fields(head)
                        digest = about.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        rows.append((file, offset, length, about.get("warc-target-uri"), digest))
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return archives.select("file").mapInArrow(scan, "file string, offset bigint, length bigint, url string, digest string")


def joined_ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted records (file, offset, length) in runs that one read can fetch."""
    file, run = None, []
    for name, offset, length in rows:
        if run and (name != file or offset - sum(run[-1]) > NEAR or offset + length - run[0][0] > LARGEST_READ):
            yield file, run
            run = []
        file = name
        run.append((offset, length))
    if run:
        yield file, run


def parse_record(stored: bytes) -> tuple:
    """``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload`` of one stored record."""
    head, _, rest = gzip.decompress(stored).partition(b"\r\n\r\n")
    about = fields(head)
    http, _, payload = rest[: int(about["content-length"])].partition(b"\r\n\r\n")
    digest, kind = about["warc-payload-digest"].removeprefix("sha1:"), about["warc-type"]
    if kind == "response" and base32_sha1(payload) != digest:
        raise ValueError(f"payload of {about['warc-record-id']} does not match its digest")
    size = int(fields(http)["content-length"])
    refers_to = page_of(about.get("warc-refers-to"))
    page = page_of(about["warc-record-id"])
    return page, about.get("warc-target-uri"), kind, refers_to, digest, size, payload if kind == "response" else None


RECORD = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records that rows of an index select.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.  A revisit record has no
    payload of its own; size and digest are those of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
        opened, source = None, None
        for file, run in joined_ranges(rows):
            if file != opened:
                store, path = open_store(file)
                opened, source = file, store.open_input_file(path)
            start = run[0][0]
            data = source.read_at(sum(run[-1]) - start, start)
            records = [parse_record(data[offset - start : offset - start + length]) for offset, length in run]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), RECORD.values())], names=list(RECORD))

    ordered = selected.select("file", "offset", "length").repartitionByRange("file", "offset")
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(read, schema)
