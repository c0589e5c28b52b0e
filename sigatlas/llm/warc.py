"""Read and write WARC archives as DataFrames of chunks.

A record of any size is stored as consecutive rows with the same `record_id` and increasing
`chunk_number`. Each row holds a bounded slice of the payload in `data`, plus the record's `header`
and `http_head`. Reads and writes stream one chunk at a time, so no task buffers a whole record. The
reader hashes incrementally: `payload_bytes` and `payload_digest` are cumulative up to the end of
each chunk, so the `is_last` row has the values for the full payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from string import ascii_uppercase, digits
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sigatlas.llm.rows import sparse_lookup
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.operators.joins import lookup
from sigatlas.sources.files import Location
from sigatlas.sources.staging import stage
from sigatlas.sources.task_files import SharedFolder, list_files, ensure_empty_folder

CHUNK_BYTES = 32 << 10
PAGE_ID_FIELD = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 4 << 20
_VERSION_LINE_BYTES = 64
_CRLF = "\r\n"
_DIGEST_PATTERN = r"^sha1:[A-Z2-7]{32}\b"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "is_last": pa.bool_(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def header_field(name: str) -> Column:
    """Extract a field's value from `header`, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract("header", _field_pattern(name), 1), F.lit(""))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _base32(sha1_hex: Column) -> Column:
    groups = (
        F.lpad(F.conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so revisits can reference their response and reruns keep ids."""
    digest = F.md5(F.concat(F.to_json(page), "content"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(page: Column) -> Column:
    uri = F.coalesce(page["url"], F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def pages_to_chunks(
    pages: DataFrame,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of `pages` to a chunked WARC record captured at `date` (default: now).

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest (`page_id`, `url`), with nulls
    sorting first, becomes the response record and the rest become revisit records. Duplicate rows
    produce identical records. A null URL is written as `about:blank`, and whitespace in URLs is
    percent-encoded. Other columns are ignored.
    """
    payload = F.col("payload")
    page = F.col("page")
    original = F.col("original")
    captures = pages.select(
        F.struct("page_id", "url").alias("page"), to_utf8_bytes("html").alias("payload")
    )
    captures = captures.withColumn("content", F.sha2(payload, 256))
    duplicates = (
        captures.where(F.length(payload) >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    records = sparse_lookup(
        captures, stage(duplicates.drop("copies")), "content", "left"
    )
    is_revisit = F.coalesce(page != original, F.lit(False))

    content_length = F.length(payload).cast("string")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    records = records.withColumns(
        {
            "http_head": _format_header("HTTP/1.1 200 OK", http_fields).cast("binary"),
            "sha1": F.sha1(payload),
            "record_id": _record_id(page),
            "payload": F.when(is_revisit, b"").otherwise(payload),
        }
    )
    captured_at = (date or datetime.now()).astimezone(timezone.utc)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri(original)),
        PAGE_ID_FIELD: page["page_id"].cast("string"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": (F.length("http_head") + F.length(payload)).cast("string"),
    }
    last_chunk_number = (
        F.greatest(F.length(payload) - 1, F.lit(0)) / chunk_bytes
    ).cast("int")
    chunk_number = F.col("chunk_number")
    return (
        records.withColumn("header", _format_header("WARC/1.1", warc_fields))
        .withColumn(
            "chunk_number", F.explode_outer(F.sequence(F.lit(0), last_chunk_number))
        )
        .select(
            "record_id",
            chunk_number,
            (chunk_number == last_chunk_number).alias("is_last"),
            "header",
            "http_head",
            payload.substr(chunk_number * chunk_bytes + 1, F.lit(chunk_bytes)).alias(
                "data"
            ),
        )
    )


def _write_records(rows: Iterator[tuple], level: int, stream: pa.NativeFile) -> None:
    """Write each record as a separate gzip member, so that readers can seek to it."""
    expected = None
    for record_id, chunk_number, is_last, header, http_head, data in rows:
        if (record_id, chunk_number) != (expected or (record_id, 0)):
            raise ValueError(f"chunk {chunk_number} of {record_id} is out of order")
        if chunk_number == 0:
            compressor = zlib.compressobj(level, wbits=31)
            stream.write(compressor.compress(header.encode() + http_head))
        stream.write(compressor.compress(data))
        if is_last:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        expected = None if is_last else (record_id, chunk_number + 1)
    if expected:
        raise ValueError(f"the last chunk of {expected[0]} is missing")


def write_archives(chunks: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write each partition as a `.warc.gz` file in an empty folder; return each `archive`'s URI.

    A record's chunks must be contiguous and ordered within one partition, as produced by
    `pages_to_chunks` or `read_chunks`. Empty input writes no files.
    """
    uri = ensure_empty_folder(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(cell.as_py() for cell in row)
            for b in batches
            for row in zip(*b.columns)
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            SharedFolder(uri).write(
                name, partial(_write_records, chain([first_row], rows), level)
            )
            yield pa.record_batch({"archive": [f"{uri}/{name}"]})

    projected = chunks.select(
        "record_id", "chunk_number", "is_last", "header", "http_head", "data"
    )
    return stage(projected.mapInArrow(write_partition, "archive string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list `*.warc` and `*.warc.gz` files, including hidden ones, as `archive` URIs."""
    files = list_files(spark, folder).where(F.col("path").rlike(r"\.warc(\.gz)?\z"))
    # `url_encode` uses form encoding, which handles spaces and slashes differently from URI paths.
    path = F.regexp_replace(
        F.regexp_replace(F.url_encode("path"), r"\+", "%20"), "%2F", "/"
    )
    root = Location(spark, folder).uri().rstrip("/")
    return files.select(F.concat(F.lit(f"{root}/"), path).alias("archive"))


def _read_header(stream: io.BufferedReader, limit: int = sys.maxsize) -> bytes:
    """Read up to and including the first blank line, but no more than `limit` bytes."""
    header = bytearray()
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_records(
    stream: io.BufferedReader, archive: str, chunk_bytes: int
) -> Iterator[tuple]:
    def get_field(name: str) -> str:
        match = re.search(_field_pattern(name), header)
        return match[1].strip() if match else ""

    while version := stream.readline(_VERSION_LINE_BYTES):
        if version.isspace():
            continue
        fields = _read_header(stream) if version.startswith(b"WARC/") else b""
        header = (version + fields).decode(errors="replace")
        is_complete = header.startswith("WARC/") and header.endswith(("\n\r\n", "\n\n"))
        if not is_complete or not get_field("Content-Length").isdecimal():
            raise ValueError(f"{archive} has a malformed record header")
        record_id = get_field("WARC-Record-ID")
        remaining = int(get_field("Content-Length"))
        is_http = get_field("Content-Type").lower().startswith("application/http")
        http_head = _read_header(stream, remaining) if is_http else b""
        remaining -= len(http_head)

        hasher, length = hashlib.sha1(), 0
        for index in count():
            data = stream.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise ValueError(f"{archive} ends inside record {record_id}")
            hasher.update(data)
            remaining = remaining - len(data)
            length = length + len(data)
            digest = base64.b32encode(hasher.digest()).decode()
            yield archive, record_id, index, not remaining, header, http_head, data, length, digest
            if not remaining:
                break


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records in each `archive` as chunks; fail on truncated or malformed archives.

    An empty payload yields one empty chunk. For non-HTTP records, the whole block is the payload.
    Header length is not limited.
    """

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), _CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            folder, _, name = archive.rpartition("/")
            with io.BufferedReader(
                SharedFolder(folder).open(unquote(name)), 1 << 16
            ) as stream:
                for row in _read_records(stream, archive, chunk_bytes):
                    rows.append(row)
                    batch_bytes += sum(map(len, row[4:7]))
                    if batch_bytes >= _BYTES_PER_BATCH:
                        yield to_record_batch(rows)
                        rows, batch_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    partitioned = archives.select("archive").repartitionByRange(
        max(archives.count(), 1), "archive"
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with `page_id`, `payload_bytes`, `payload_digest`,
    `record_type`, `refers_to`, `url`, `record_id` and `is_intact`.

    A revisit record takes the length, digest and page id (as `refers_to`) of the record it
    references, or nulls if that record is missing. `is_intact` is true if the computed digest
    matches the declared one, and null if the record declares no base32 SHA-1.
    """
    records = chunks.where("is_last").select(
        header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
        "record_id",
        header_field("WARC-Refers-To").alias("target"),
        F.regexp_substr(
            header_field("WARC-Payload-Digest"), F.lit(_DIGEST_PATTERN)
        ).alias("declared"),
    )
    records = stage(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    summary = F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("target"))
        .agg(summary)
    )
    resolved = lookup(
        records.where(is_revisit), originals, "target", "left"
    ).withColumns(
        {name: F.col("original")[name] for name in ("payload_bytes", "payload_digest")}
    )
    return resolved.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
        "record_id",
        (F.col("declared") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "is_intact"
        ),
    )
