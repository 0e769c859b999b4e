"""Web archives (WARC 1.1, one gzip member per record) written and read in parallel.

Payloads are handled in chunks throughout. Reading yields a table of chunks: record
identifier and chunk number, the bytes, and the length and digest of the payload up to
and including the chunk. An oversized record is many rows and never one allocation, and
its last chunk carries the digest of the whole.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.session import ensure_checkpoint_dir
from ledgerlift.sources.tables import read_table

CHUNK = 1 << 20
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, page_id bigint, url string, record_type string, refers_to bigint, chunk_no bigint, "
          "chunk binary, bytes_so_far bigint, digest_so_far string, last boolean")


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html`` with ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of equal payloads of at least ``min_bytes`` the page with the highest id is kept;
    the others refer to it. Pages that repeat that id are all kept. A NULL ``html`` is
    an empty payload; a page without an id is kept unless its payload has an owner.
    """
    sized = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.octet_length("html").cast("bigint").alias("payload_bytes"), F.sha1("html").alias("payload_digest"))
    owners = (sized.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("payload_digest", "owner"))
    return sized.join(owners, "payload_digest", "left").select(
        *sized.columns, F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner")).alias("refers_to"))


def _head(page_id, url, size, digest, refers_to, date: str) -> bytes:
    """WARC and HTTP headers of one record; the block holds HTTP headers, then the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
             "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else size)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, "", ""]).encode() + http


def write_archives(marked: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write marked pages as archives under ``folder``, a location that all executors share.

    Returns ``(path, records)``, one row per archive that was written to its end. Every
    task attempt writes a file of its own, so a repeated task never mixes with the first.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, html, size, digest, refers_to = (c[row] for c in batch.columns)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(packer.compress(_head(page_id.as_py(), url.as_py(), size.as_py(), digest.as_py(),
                                                    refers_to.as_py(), date)))
                    if not refers_to.is_valid:
                        payload = memoryview(html.as_buffer())
                        for start in range(0, len(payload), CHUNK):
                            out.write(packer.compress(payload[start:start + CHUNK]))
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    records += 1
        yield pa.record_batch([pa.array([path]), pa.array([records])], names=["path", "records"])
    return in_small_batches(marked).select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to").mapInArrow(
        run, "path string, records bigint").checkpoint(eager=True)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next blank line, by lower-case name."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Chunk rows of every record of one archive."""
    while stream.readline():
        head = _headers(stream)
        urn = head["warc-record-id"]
        fixed = (urn, _page(urn), head.get("warc-target-uri"), head["warc-type"], _page(head.get("warc-refers-to")))
        stream.readline()
        size = int(_headers(stream)["content-length"])
        if head["warc-type"] == "revisit":
            digest = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
            yield *fixed, 0, b"", size, digest, True
        else:
            digest, done, number = hashlib.sha1(), 0, 0
            while True:
                chunk = stream.read(min(CHUNK, size - done))
                if not chunk and done < size:
                    raise EOFError(f"record {urn} ends after {done} of {size} bytes")
                digest.update(chunk)
                done += len(chunk)
                yield *fixed, number, chunk, done, digest.hexdigest(), done == size
                number += 1
                if done == size:
                    break
        stream.readline()
        stream.readline()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The chunk table of the archives listed in ``archives`` (column ``path``)."""
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(),
             pa.string(), pa.bool_()]
    names = [column.split()[0] for column in CHUNKS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None, buffer_size=CHUNK) as file, \
                        gzip.GzipFile(fileobj=file) as stream:
                    for row in _records(stream):
                        rows.append(row)
                        held += len(row[6]) + 500
                        if held >= 4 * CHUNK:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)
    return archives.select("path").mapInArrow(run, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table under the session's shared folder and list what the
    archives hold: one row per record, with the payload's length and digest as read."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    archives = write_archives(mark_revisits(read_table(spark, root, "pages", ["page_id", "url", "html"])), folder)
    return read_archives(archives, folder).filter("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")
