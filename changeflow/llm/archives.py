"""Web pages in WARC archives with a two-level capture index.

Each task writes an archive of its pages, one compressed member per record.
Payloads that occur more than once are stored once if they are long
enough: the page with the largest id is the response, the others are revisits of it, whose
HTTP header still tells the payload's length.

Captures are sorted by a key that has the host's labels in reverse, so that a
site's pages are neighbours. The sorted lines are compressed in blocks; a sparse
directory has each block's first key and place. A look-up searches the directory, then
the block, and reads the record's byte range from its archive.

Archives and index blocks go to the shared folder, through any file system that
Arrow can open. Files of a lost or repeated task are never referred to. A null
page is an empty payload, and a null URL an empty one.
"""

from __future__ import annotations

import bisect
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.tables import read, saved
from changeflow.session import work_dir

LEAST_SHARED = 1000
BLOCK_LINES = 1000
_CAPTURE = "key string, page_id long, file string, offset long, length long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}".replace("file:////", "file:///"))


def url_key(url: str) -> str:
    """The URL with its host's labels reversed: ``org,example,www)/path?query``."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def pack(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed WARC record: the response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + packer.flush()


def unpack(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own header, its HTTP header, and the payload that it holds."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` rows; one capture per row."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                payload = (html or "").encode()
                member = pack(page_id, url or "", payload, hashlib.sha1(payload).hexdigest(), refers_to, date)
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(member)
                rows.append((url_key(url or ""), page_id, name, offset, len(member)))
                offset += len(member)
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "page_id", "file", "offset", "length"), row)) for row in rows], CAPTURES)
        if out:
            out.close()

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, _CAPTURE)


CAPTURES = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
DIRECTORY = pa.schema([("first", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted captures in compressed blocks; the directory has a row per block."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, offset, out, lines = f"{uuid.uuid4().hex}.cdx.gz", 0, None, []

        def block(lines: list[tuple]) -> dict:
            nonlocal offset, out
            packed = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode())
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            out.write(packed)
            offset += len(packed)
            return {"first": lines[0][0], "file": name, "offset": offset - len(packed), "length": len(packed)}

        for batch in batches:
            lines += zip(*(batch.column(c).to_pylist() for c in CAPTURES.names))
            full = [block(lines[i : i + BLOCK_LINES]) for i in range(0, len(lines) - BLOCK_LINES + 1, BLOCK_LINES)]
            lines = lines[len(full) * BLOCK_LINES :]
            yield pa.RecordBatch.from_pylist(full, DIRECTORY)
        yield pa.RecordBatch.from_pylist([block(lines)] if lines else [], DIRECTORY)
        if out:
            out.close()

    safe = captures.withColumn("key", F.regexp_replace("key", r"[\t\n\r]", "%20"))
    ordered = safe.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInArrow(write, "first string, file string, offset long, length long")


def _range(system: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(length, offset)


def _captures(system: fs.FileSystem, root: str, block: dict) -> list[list[str]]:
    text = zlib.decompress(_range(system, f"{root}/{block['file']}", block["offset"], block["length"])).decode()
    return [line.split("\t") for line in text.split("\n")]


def look_up(directory: DataFrame, folder: str, url: str) -> list[bytes]:
    """The records of a URL, found through the directory, its index blocks and range reads."""
    system, root = open_folder(folder)
    key = F.lit(url_key(url))
    before = directory.filter(F.col("first") < key).agg(F.max("first")).first()[0]
    blocks = directory.filter((F.col("first") <= key) & (F.col("first") >= F.lit(before or ""))).orderBy("first").toLocalIterator()
    found = []
    for block in blocks:
        lines = _captures(system, root, block.asDict())
        keys = [line[0] for line in lines]
        for line in lines[bisect.bisect_left(keys, url_key(url)) : bisect.bisect_right(keys, url_key(url))]:
            found.append(_range(system, f"{root}/{line[2]}", int(line[3]), int(line[4])))
    return found


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, as its own headers and payload tell."""

    def page(name: str) -> int:
        return int(name.removeprefix("<urn:page:").rstrip(">"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for block in batch.to_pylist():
                rows, files = [], {}
                for _, _, name, offset, length in sorted(_captures(system, root, block), key=lambda line: (line[2], int(line[3]))):
                    if name not in files:
                        for file in files.values():
                            file.close()
                        files = {name: system.open_input_file(f"{root}/{name}")}
                    fields, http, payload = unpack(files[name].read_at(int(length), int(offset)))
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append(
                        {
                            "page_id": page(fields["WARC-Record-ID"]),
                            "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                            "record_type": fields["WARC-Type"],
                            "refers_to": page(fields["WARC-Refers-To"]) if revisit else None,
                        }
                    )
                for file in files.values():
                    file.close()
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return directory.repartition(max(1, directory.sparkSession.sparkContext.defaultParallelism * 2), "file", "offset").mapInArrow(load, _RECORD)


RECORDS = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)


def archive(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write pages to archives with an index in ``folder``; returns the index's directory."""
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    long = saved(pages.filter(F.octet_length(payload) >= least_shared).select("page_id", F.sha1(payload).alias("digest")), "payloads")
    shared = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = saved(long.join(shared, "digest").filter("page_id != refers_to").select("page_id", "refers_to").distinct(), "revisits")
    return saved(write_index(saved(write_archives(pages.join(revisits, "page_id", "left"), folder), "captures"), folder), "capture-directory")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read all records back."""
    pages = read(spark, folder, "pages")
    place = work_dir(spark, "archives")
    return read_archives(archive(pages, place), place)
