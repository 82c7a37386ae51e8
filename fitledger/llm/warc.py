"""WARC 1.1 archives with one gzip member per record: a deduplicating writer and a sequential, validating reader.

Spark distributes the archives across tasks, which stream them through Arrow's file systems (local, HDFS, S3, GCS and
Azure) and hold one batch of records in memory at a time.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitledger.llm.arrays import text_slices
from fitledger.llm.frames import materialize_join_side, saved
from fitledger.session import distribute_package
from fitledger.sources import files

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, date string, page_id long, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary, error string"
)
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 4
READ_BYTES = 2**16
BATCH_BYTES = 4 * 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_RECORD_ID = re.compile(r"<urn:page:(-?[0-9]{1,19}):")
PRINTABLE_ASCII = bytes(range(0x21, 0x7F))


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain a valid WARC record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    record, and the others become revisit records that reference it and have no payload. The writer rolls over to a new
    archive at ``archive_bytes``. The ``index`` table in the folder lists the archives and is committed only after all
    of them are written.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Spaces, control characters and non-ASCII
    characters in a url are percent-encoded. Null ids sort lowest. Duplicate rows each get a record of the same type.
    Pages are never split or truncated. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    distribute_package(spark)
    payload = coalesce("html", lit("")).cast("binary")
    join_key = struct(
        col("page_id").cast("long").alias("page_id"),
        unhex(sha1(payload)).alias("digest"),
    )
    pages = pages.select(join_key.alias("key"), "url", payload.alias("payload"))

    # Aggregate digests only, then join back to payloads by page, so heavily duplicated payloads do not cause skew.
    digests = saved(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "key", "key.digest"
        )
    )
    digest_stats = digests.groupBy("digest").agg(
        F.max("key.page_id").alias("refers_to"), count("*").alias("copies")
    )
    dupes = digests.join(
        materialize_join_side(digest_stats.where(col("copies") > 1), row_bytes=48),
        "digest",
    )
    revisits = (
        dupes.where(~col("key.page_id").eqNullSafe(col("refers_to")))
        .select("key", "refers_to")
        .distinct()
    )
    pages_with_refs = pages.join(
        materialize_join_side(revisits, row_bytes=64), "key", "left"
    )
    records = pages_with_refs.select("key.*", "url", "payload", "refers_to")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition, files.qualify_path(spark, folder), archive_bytes, date
    )
    # A deterministic row order makes task retries idempotent: they overwrite their archives with identical ones.
    sorted_records = records.sortWithinPartitions("page_id", "digest", "url")
    sorted_records.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    ).write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA`` and one row per record.

    ``offset`` is the start of the record's gzip member in its ``archive``. The payload is the body for HTTP messages
    and the whole block otherwise. Revisit records have no payload, but report the size and digest (base32, without the
    algorithm prefix) of the payload they reference. ``page_id`` and ``refers_to`` are null in archives from other
    writers.

    A record with invalid compression, framing or digests produces a row with only its location and an ``error``, and
    reading resumes at the next gzip member. Empty files and folders produce no rows.
    """
    distribute_package(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    return archives.mapInArrow(
        partial(_read_partition, to_arrow_schema(schema)), schema
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _write_partition(
    folder: str, archive_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task, (file_system, output_dir) = TaskContext.get(), _resolve_path(folder)
    pages = (
        page
        for batch in batches
        for chunk in text_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    members = (
        zlib.compress(format_record(date=date, **page), COMPRESSION_LEVEL, GZIP_WINDOW)
        for page in pages
    )
    for archive_index, member in enumerate(members):
        filename = f"part-{task.partitionId():05}-{archive_index:05}.warc.gz"
        temp_path = f"{output_dir}/_{filename}.{task.taskAttemptId()}"
        n_records = 1
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            n_bytes = archive.write(member)
            while n_bytes < archive_bytes and (next_member := next(members, None)):
                n_bytes, n_records = n_bytes + archive.write(next_member), n_records + 1
        file_system.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch(
            {"archive": [filename], "records": [n_records], "bytes": [n_bytes]}
        )


def format_record(
    page_id: int | None,
    digest: bytes,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a page as an uncompressed response record, or as a revisit record if ``refers_to`` is set."""
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http + payload if refers_to is None else http
    payload_digest = _base32(digest)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}:{payload_digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=PRINTABLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{refers_to}:{payload_digest}>",
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, resolved_path = _resolve_path(path)
        rows, n_bytes = [], 0
        with file_system.open_input_file(resolved_path) as archive:
            for offset, member in iter_gzip_members(archive):
                try:
                    rows.append(
                        {"archive": path, "offset": offset} | parse_record(member)
                    )
                except CorruptRecordError as error:
                    rows.append(
                        {"archive": path, "offset": offset, "error": str(error)}
                    )
                n_bytes += len(path) + len(member or b"")
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def iter_gzip_members(
    archive: BinaryIO, chunk_size: int = READ_BYTES
) -> Iterator[tuple[int, bytes | None]]:
    """Decompress gzip members incrementally, yielding (offset, content). Content is None if corrupt or truncated."""
    offset, pending = 0, b""
    while pending := pending or archive.read(chunk_size):
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        chunks = []
        try:
            chunks.append(decompressor.decompress(pending))
            while not decompressor.eof and (pending := archive.read(chunk_size)):
                chunks.append(decompressor.decompress(pending))
        except zlib.error:
            chunks.clear()
        if decompressor.eof:
            yield offset, b"".join(chunks)
            pending = decompressor.unused_data
        else:
            yield offset, None
            pending = _skip_to_member(archive, offset + 1, chunk_size)
        offset = archive.tell() - len(pending)


def _skip_to_member(archive: BinaryIO, offset: int, chunk_size: int) -> bytes:
    """Scan from ``offset`` for the next gzip header and return the buffered bytes starting at that header."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(chunk_size):
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        if GZIP_MAGIC in buffer:
            return buffer[buffer.index(GZIP_MAGIC) :]
    return b""


def parse_record(member: bytes | None) -> dict[str, Any]:
    """Parse a record into column values, validating its block against its Content-Length and digests."""
    if member is None:
        raise CorruptRecordError("damaged or cut gzip member")
    if not member.startswith(b"WARC/1."):
        raise CorruptRecordError("no WARC version line")
    headers, body = _split_headers(member)
    length = _parse_int(headers.get("content-length"))
    if length is None or body[length:] != BLANK_LINE:
        raise CorruptRecordError("the block does not end at its Content-Length")
    block = body[:length]
    record_type = headers.get("warc-type")
    _verify(block, headers.get("warc-block-digest"), "block")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    declared_digest = headers.get("warc-payload-digest")
    if record_type == "revisit":
        payload = None
        n_bytes = _parse_int(http_headers.get("content-length"))
        digest = declared_digest and declared_digest.partition(":")[2].upper()
    else:
        n_bytes = len(payload)
        digest = _verify(payload, declared_digest, "payload")
    return {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": _parse_page_id(headers.get("warc-record-id")),
        "refers_to": _parse_page_id(headers.get("warc-refers-to")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers (keyed by lowercase name, excluding the start line) and its body."""
    raw_headers, _, body = message.partition(BLANK_LINE)
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _verify(content: bytes, declared_digest: str | None, label: str) -> str:
    """Return the content's base32 digest, verifying it against the declared digest (base32 or hex), if any."""
    algorithm, _, expected = (declared_digest or "sha1:").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"unknown algorithm of the {label} digest")
    hasher = hashlib.new(algorithm, content)
    actual = _base32(hasher.digest())
    if (
        declared_digest
        and expected.upper().rstrip("=") != actual
        and expected.lower() != hasher.hexdigest()
    ):
        raise CorruptRecordError(f"wrong {label} digest")
    return actual


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def _parse_page_id(record_id: str | None) -> int | None:
    match = PAGE_RECORD_ID.match(record_id or "")
    return int(match[1]) if match else None
