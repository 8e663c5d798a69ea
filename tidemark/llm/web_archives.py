"""Write web pages as WARC archives and read them back record by record.

An archive is a series of gzip members, one per record, so that a reader can start at any record
and memory stays bounded: members are unpacked in small steps, a block is framed by its
Content-Length, and the payload's digest is checked on the way. Of pages with equal payloads one
is stored; the others are revisit records that refer to it.

Tasks write through pyarrow's file systems, under names of their own. Only archives named in the
written list count, so files that a lost or repeated task leaves behind are never read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.session import new_run_dir

# Smaller payloads are always stored: a revisit record would save nothing.
MIN_SHARED_BYTES = 1000
STEP_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"


class Record(NamedTuple):
    """One record: its headers, those of the HTTP response in it, and its payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes
    digest: str


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": "" if page_id is None else str(page_id),
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": str(refers_to)}
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _unpacked(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``file`` in turn, each as unpacked pieces of bounded size."""
    waiting = file.read(STEP_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal waiting
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = member.decompress(waiting, STEP_BYTES)
            waiting = member.unused_data if member.eof else member.unconsumed_tail
            if piece:
                yield piece
            if not waiting and not member.eof:
                waiting = file.read(STEP_BYTES)
                if not waiting:
                    raise ValueError("archive ends inside a record")

    while waiting:
        yield pieces()
        waiting = waiting or file.read(STEP_BYTES)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def read_records(file: BinaryIO, with_payload: bool = True) -> Iterator[Record]:
    """All records of one archive; an error if a length or payload digest is wrong.

    Without ``with_payload`` payloads are checked but not kept.
    """
    for pieces in _unpacked(file):
        buffer = b""
        while b"\r\n\r\n" not in buffer:
            buffer += next(pieces)
        head, _, buffer = buffer.partition(b"\r\n\r\n")
        headers = _headers(head)
        left = int(headers["Content-Length"])
        while b"\r\n\r\n" not in buffer[:left]:
            buffer += next(pieces)
        head, _, buffer = buffer.partition(b"\r\n\r\n")
        left -= len(head) + 4
        sha1, kept = hashlib.sha1(), []
        while left > 0:
            piece = (buffer or next(pieces))
            part, buffer = piece[:left], piece[left:]
            sha1.update(part)
            left -= len(part)
            if with_payload:
                kept.append(part)
        rest = buffer + b"".join(pieces)
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
        if rest != b"\r\n\r\n" or headers["WARC-Type"] == "response" and sha1.digest() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield Record(headers, _headers(head), b"".join(kept), digest.hex())


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives in ``folder``; returns their list ``(archive, records)``.

    Of pages with one payload of MIN_SHARED_BYTES or more, the greatest page_id is stored.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= MIN_SHARED_BYTES, F.unhex(F.sha1("payload"))))
    stored = (pages.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "stored"))
    pages = pages.join(stored.hint("merge"), "digest", "left").select("page_id", "url", "payload", F.expr("nullif(stored, page_id)").alias("refers_to"))
    pages = pages.withColumn("refers_to", F.when(F.col("page_id").isNotNull(), F.col("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    out.write(_member(*(column[row].as_py() for column in batch.columns)))
                count += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["archive", "records"])

    return written(pages.mapInArrow(write, "archive string, records bigint"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to)`` of every record."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        number = lambda text: int(text) if text else None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for record in read_records(file, with_payload=False):
                        rows.append((number(record.headers["Page-ID"]), record.headers["WARC-Target-URI"], int(record.http["Content-Length"]), record.digest,
                                     record.headers["WARC-Type"], number(record.headers.get("Refers-To-Page-ID"))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # One task per archive or few: reading is the work, the list itself is tiny.
    spread = archives.where("records > 0").select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 2, "archive")
    return spread.mapInArrow(read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and return what reading them gives.

    A null html counts as empty, a null url becomes about:blank. Rows given twice are stored
    twice. A page without page_id is always stored. Other columns are ignored.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
