"""WARC archives: one gzip member for each record, written by tasks and read back in splits.

Pages with equal payloads are stored once; the others become revisit records
that refer to the stored one.  A reading task gets a byte range of a file.  It
looks for the gzip magic number, takes a candidate for a record only if it
decodes and starts with a WARC header, and owns the records that start inside
its range, reading past the range's end to finish the last.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 16
FILE_BYTES = 256 << 20
PAGE_ID = "urn:page:"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, record_id string"


def digest(payload: bytes) -> str:
    """SHA-1 of the payload in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, refers_to): of pages with equal html, the one with the largest page_id is referred to by the others.

    Null html is empty.  Payloads under ``least_bytes`` are never referred to.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_same"))
    kept = pages.filter(F.octet_length("html") >= least_bytes).groupBy("_same").agg(F.max("page_id").alias("_kept"))
    joined = pages.join(kept, "_same", "left")
    return joined.select("page_id", "url", "html", F.when(F.col("_kept") != F.col("page_id"), F.col("_kept")).alias("refers_to"))


def record(page_id: int, url: str | None, html: str, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP headers only."""
    payload = html.encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode("ascii")
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_ID}{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{PAGE_ID}{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the records of (page_id, url, html, refers_to) and return (path, bytes) of the files to read.

    ``folder`` is a URI or path that all machines reach.  File names are new in
    every attempt of a task and count only once returned, so a lost or repeated
    task leaves no record twice.  Store the result before reading by it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        files, out = [], None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        files[-1][1] = out.tell()
                        out.close()
                    files.append([f"{root}/{uuid.uuid4().hex}.warc.gz", 0])
                    out = store.open_output_stream(files[-1][0], compression=None)
                out.write(record(*row))
        if out is not None:
            files[-1][1] = out.tell()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in files]), pa.array([n for _, n in files], pa.int64())], ["path", "bytes"])

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, bytes long")


def _member(read, at: int, buffered: bytes) -> tuple[bytes, int, bytes] | None:
    """The gzip member at ``at``: its content, its end and what was read beyond; None if it is no WARC record."""
    unpacker, parts, start = zlib.decompressobj(31), [], at
    data = buffered
    try:
        while not unpacker.eof:
            if not data:
                data = read(start, READ_BYTES)
                if not data:
                    return None
            parts.append(unpacker.decompress(data))
            start += len(data)
            data = b""
            if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    content = b"".join(parts)
    return (content, start - len(unpacker.unused_data), unpacker.unused_data) if content.startswith(b"WARC/") else None


def split_records(read, size: int, start: int, stop: int) -> Iterator[bytes]:
    """Contents of the records of a file of ``size`` bytes that start in [start, stop).

    ``read(at, n)`` returns up to n bytes.  What is no record, such as the rest
    of one that began before the range or a damaged one, is passed over.  Text
    in UTF-8 never holds the magic number, so no payload is taken for a record.
    """
    at, data = start, b""
    while at < min(stop, size):
        if len(data) < len(MAGIC):
            data += read(at + len(data), READ_BYTES)
        if data.startswith(MAGIC) and (member := _member(read, at, data)):
            content, at, data = member
            yield content
            continue
        found = data.find(MAGIC, 1)
        step = found if found > 0 else max(len(data) - len(MAGIC) + 1, 1)
        at, data = at + step, data[step:]


def parse_record(content: bytes) -> tuple:
    """The fields of RECORD_SCHEMA; ``page_id`` and ``refers_to`` are null unless an archive of this module holds them."""
    head, _, block = content.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    payload = block[: int(fields.get("content-length", len(block)))]
    length = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        sizes = [line[15:].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    digest_field = fields.get("warc-payload-digest")
    kind = fields.get("warc-type")

    def page(name: str) -> int | None:
        own = fields.get(name, "").removeprefix(f"<{PAGE_ID}").removesuffix(">")
        return int(own) if own.isascii() and own.removeprefix("-").isdigit() else None

    return (
        page("warc-record-id"),
        fields.get("warc-target-uri"),
        kind,
        page("warc-refers-to"),
        digest_field and digest_field.removeprefix("sha1:"),
        len(payload) if length is None else length,
        None if kind == "revisit" else payload,
        fields.get("warc-record-id", "").strip("<>") or None,
    )


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives in ``files`` (path, bytes), read in splits of ``split_bytes``.

    The payload of a revisit is null; its digest and size are those of the page.
    Archives from elsewhere can be read too: requests, metadata and the like come
    with their own type and ``record_id`` and what their header gives, and
    ``page_id`` is null.  So it is for pages that were written without an id.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = files.select("path", "bytes", starts.alias("start"))
    # With a number of its own, each split keeps a task; by size they would all be merged into one.
    tasks = splits.repartition(max(splits.count(), 1), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, size, start in zip(*(batch.column(c).to_pylist() for c in ("path", "bytes", "start"))):
                with store.open_input_file(path) as f:
                    at = lambda offset, n: f.read_at(n, offset) if offset < size else b""
                    rows = []
                    for content in split_records(at, size, start, min(start + split_bytes, size)):
                        rows.append(parse_record(content))
                        if len(rows) == 500:
                            yield _records(rows)
                            rows = []
                    yield _records(rows)

    return tasks.mapInArrow(read, RECORD_SCHEMA)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string()]
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
