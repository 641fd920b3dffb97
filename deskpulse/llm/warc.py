"""WARC archives: a writer that stores repeated payloads once, and a sequential reader.

An archive is a run of gzip members, one per record. The reader inflates it
piece by piece, takes each record's block by its content length and checks the
digests, so that it holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import run_folder

READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
# An archive is closed at this size, so that readers can share the work.
ARCHIVE_BYTES = 256 << 20
PAGE_ID = "urn:page:"
RECORDS = ("archive string, record_id string, record_type string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response, or a revisit that has only the response's headers."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to else http + payload
    headers = {"WARC-Type": "revisit" if refers_to else "response",
               "WARC-Record-ID": f"<{record_id}>",
               "WARC-Date": "1970-01-01T00:00:00Z",
               "WARC-Target-URI": " ".join((uri or "").split()) or None,
               "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                               if refers_to else None,
               "WARC-Payload-Digest": f"sha1:{digest(payload)}",
               "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")
            + packer.flush())


class Members:
    """The inflated bytes of the current gzip member, read on demand."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.held = stream, b"", b""
        self.inflate = None

    def open_next(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        self.packed = self.packed or self.stream.read(READ_BYTES)
        self.inflate, self.held = zlib.decompressobj(31), b""
        return bool(self.packed)

    def more(self) -> bytes:
        """The next inflated piece; empty at the end of the member."""
        while not self.inflate.eof:
            self.packed = self.packed or self.stream.read(READ_BYTES)
            if not self.packed:
                raise ValueError("the archive ends inside a record")
            piece = self.inflate.decompress(self.packed, READ_BYTES)
            self.packed = self.inflate.unconsumed_tail or self.inflate.unused_data
            if piece:
                return piece
        return b""

    def until(self, end: bytes) -> bytes:
        while end not in self.held:
            piece = self.more()
            if not piece:
                raise ValueError("a record has no complete header")
            self.held += piece
        head, _, self.held = self.held.partition(end)
        return head

    def take(self, size: int) -> bytes:
        parts, have = [self.held], len(self.held)
        while have < size:
            piece = self.more()
            if not piece:
                raise ValueError("a record is shorter than its content length")
            parts.append(piece)
            have += len(piece)
        data = b"".join(parts)
        self.held = data[size:]
        return data[:size]

    def rest(self) -> bytes:
        parts = [self.held]
        while piece := self.more():
            parts.append(piece)
        return b"".join(parts)


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-cased name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive, in order.

    Raises ValueError for a record that is cut short, has bytes beyond its
    content length or doesn't match its digests.
    """
    members = Members(stream)
    while members.open_next():
        head = fields(members.until(b"\r\n\r\n"))
        block = members.take(int(head["content-length"]))
        if members.rest() != b"\r\n\r\n":
            raise ValueError(f"{head.get('warc-record-id')}: bytes beyond the content length")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        for data, want in ((block, head.get("warc-block-digest", "").removeprefix("sha1:")),
                           (payload, "" if revisit else stated)):
            if want and digest(data) != want:
                raise ValueError(f"{head.get('warc-record-id')}: a digest doesn't match")
        size = int(fields(http).get("content-length", 0)) if revisit else len(payload)
        yield {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"),
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "payload_bytes": size, "payload_digest": stated or digest(payload),
               "payload": None if revisit else payload}


def write_archives(spark: SparkSession, records: DataFrame, folder: str,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``record_id, uri, payload, refers_to`` rows to archives in ``folder``.

    Returns the written archives (``archive``, ``records``). The list is stored
    with them and names only files of tasks that succeeded, so a file left by
    a lost or repeated task is never read. An empty table gives no archive.
    """
    columns = ["record_id", "uri", "payload", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{top}/archives", recursive=True)
        out = name = None
        count = size = 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"archives/{uuid.uuid4().hex}.warc.gz"
                    out, count, size = store.open_output_stream(f"{top}/{name}", compression=None), 0, 0
                row = [batch.column(k)[i].as_py() for k in range(4)]
                data = record(row[0], row[1], row[2] or b"", row[3])
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    listing = f"{folder}/listing"
    (records.select(*columns).mapInArrow(run, "archive string, records long")
     .write.parquet(listing))
    return spark.read.parquet(listing)


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives of ``folder``, one archive per task at a time.

    Without ``payloads`` that column is null; digests are checked either way.
    """
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes",
             "payload_digest", "payload"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def batch_of(archive: str, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([archive] * len(rows), pa.string()),
             *(pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True))],
            names=["archive", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{top}/{archive}", compression=None) as stream:
                for found in read_records(stream):
                    if not payloads:
                        found["payload"] = None
                    rows.append(found)
                    held += len(found["payload"] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield batch_of(archive, rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(archive, rows)

    return archives.select("archive").mapInArrow(run, RECORDS)


def link_revisits(spark: SparkSession, pages: DataFrame, folder: str,
                  min_bytes: int = 0) -> DataFrame:
    """Records for ``pages``: the first page with a payload is the response, others revisit it.

    First is the smallest ``page_id``. Payloads under ``min_bytes`` are always
    responses, and so are rows that repeat the first page's id. A null html is
    an empty payload. The repeated payloads are stored as a small table first:
    both sides of the join then are plain shuffles, which Spark splits when one
    payload makes up much of the input.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("content"))
    (rows.where(F.length("payload") >= min_bytes).groupBy("content")
     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
     .where("copies > 1").select("content", "first_id")
     .write.parquet(f"{folder}/repeated"))
    name = lambda c: F.concat(F.lit(PAGE_ID), F.col(c).cast("string"))
    return (rows.join(spark.read.parquet(f"{folder}/repeated"), "content", "left")
            .select(F.coalesce(name("page_id"), F.lit(f"{PAGE_ID}none")).alias("record_id"), "uri",
                    F.when(F.col("page_id") == F.col("first_id"), None)
                    .otherwise(name("first_id")).alias("refers_to"),
                    "payload"))


def archive_pages(spark: SparkSession, pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in the shared work folder and read them back."""
    folder = run_folder(spark, "warc")
    archives = write_archives(spark, link_revisits(spark, pages, folder, min_bytes), folder)
    page_id = lambda c: F.expr(f"try_cast(substring({c}, {len(PAGE_ID) + 1}) as bigint)")
    return read_archives(archives, folder, payloads=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
