"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be fetched by offset. Tasks use ``pyarrow.fs`` to
stream archives one record at a time to and from a folder shared by all executors.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    lit,
    nullif,
    sha2,
    struct,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airstrata.llm.tasks import ship_library, iter_slices
from airstrata.operators.joins import broadcast_if_small
from airstrata.storage import files
from airstrata.storage.scratch import materialize

ARCHIVE_BYTES = 256 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Returns a manifest of each ``archive`` and its number of ``records``, also saved in the
    ``manifest`` subfolder. Spark commits it, so it never lists orphan files from failed task
    attempts.

    ``captured_at`` is each page's timezone-naive UTC timestamp; null defaults to 1970-01-01.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response record and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce duplicate records, pages
    without an ID are always responses, and other columns are ignored.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = files.qualify_path(spark, folder)
    timestamp_str = left(captured_at.cast("timestamp_ntz").cast("string"), lit(19))
    date = concat(translate(timestamp_str, " ", "T"), lit("Z"))
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif("url", lit("")), lit(MISSING_URL)).alias("url"),
        coalesce(date, lit("1970-01-01T00:00:00Z")).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    revisits = _find_revisits(captures.where(F.length("payload") >= min_revisit_bytes))

    def write_partition(batches):
        rows = (
            r
            for b in batches
            for part in iter_slices(b["payload"])
            for r in b[part].to_pylist()
        )
        members = (
            zlib.compress(_serialize_record(row), 4, _GZIP_WBITS) for row in rows
        )
        for first_member in members:
            archive = f"{folder}/{uuid4().hex}.warc.gz"
            record_count = 1
            file_system, path = _resolve_filesystem(archive)
            with file_system.open_output_stream(path, None, _BATCH_BYTES) as stream:
                stream.write(first_member)
                while stream.tell() < archive_bytes and (member := next(members, None)):
                    stream.write(member)
                    record_count += 1
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    files.make_folder(spark, folder)
    records = captures.join(revisits, ["page_id", "content"], "left").drop("content")
    manifest = records.mapInArrow(write_partition, "archive string, records long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the response and revisit records of every ``archive`` as ``RECORD_SCHEMA`` rows.

    ``payload_digest`` is a Base32-encoded SHA-1. For a response, it and ``payload_bytes`` are
    computed from the payload read. A revisit has no ``payload``, so both describe the page that it
    ``refers_to``. ``offset`` and ``length`` locate the record. Other record types are skipped, and
    a corrupt archive raises an error rather than returning partial results.
    """
    ship_library(manifest.sparkSession)
    schema = (
        RECORD_SCHEMA
        if with_payload
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches):
        for archive in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            for offset, length, content in _iter_gzip_members(archive):
                location = {"archive": archive, "offset": offset, "length": length}
                rows += [record | location for record in _parse_records(content)]
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    archives = manifest.select("archive").dropna()
    partitioned_archives = archives.repartitionByRange(
        max(archives.count(), 1), "archive"
    )
    return partitioned_archives.mapInArrow(read_partition, from_arrow_schema(schema))


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``original``, shuffling digests rather than payloads."""
    digests = materialize(captures.drop("payload"), "digests")
    originals = digests.groupBy("content").agg(
        F.max(struct("page_id", "url", "date")).alias("original"),
        count("*").alias("copies"),
    )
    originals = materialize(originals.where("copies > 1").drop("copies"), "originals")
    revisits = (
        digests.select("page_id", "content").distinct().join(originals, "content")
    )
    revisits = materialize(revisits.where("page_id < original.page_id"), "revisits")
    return broadcast_if_small(revisits, "content", "original.url", "original.date")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _serialize_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page: dict) -> str:
    return f"<{uuid5(NAMESPACE_URL, '{url} {date} {page_id}'.format_map(page)).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content. zlib verifies checksums."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(path, None, _BATCH_BYTES) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, length = zlib.decompressobj(_GZIP_WBITS), len(buffer)
            parts = [decompressor.decompress(buffer)]
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_BYTES)):
                    raise ValueError(f"{archive} ends inside the record at {offset}")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            buffer = decompressor.unused_data
            yield offset, length - len(buffer), b"".join(parts)
            offset += length - len(buffer)


def _parse_records(content: bytes) -> Iterator[dict]:
    offset = 0
    while offset < len(content):
        start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        fields = _parse_headers(content[offset:start])
        end = start + int(fields["content-length"])
        if not (
            content.startswith(b"WARC/", offset)
            and content.startswith(_BLANK_LINE, end)
        ):
            raise ValueError("malformed WARC record")
        offset = end + len(_BLANK_LINE)
        http_headers, _, payload = content[start:end].partition(_BLANK_LINE)
        if fields["warc-type"] == "response":
            size, digest = len(payload), _digest(payload)
        elif fields["warc-type"] == "revisit":
            payload = None
            size = _parse_optional_int(
                _parse_headers(http_headers).get("content-length")
            )
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        else:
            continue
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": fields["warc-target-uri"],
            "date": fields["warc-date"],
            "record_type": fields["warc-type"],
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def _parse_headers(headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
