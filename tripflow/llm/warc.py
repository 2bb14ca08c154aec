"""Build, read and write WARC records.

A record is represented by two binary columns. ``head`` holds the raw header bytes: the WARC header
and, if the record wraps an HTTP message, the HTTP header. ``payload`` holds the full content.
Revisit records do not store their content in the file, so their ``payload`` is omitted on write
and null on read.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import join_skewed, text_bytes, text_or_empty
from tripflow.storage.scratch import store

MIN_REVISIT_BYTES = 100
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"

_LINE_END = "\r\n"
_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 2**20


def build_page_records(
    pages: DataFrame,
    captured_at: str = UNKNOWN_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC record for each (page_id, url, html) row, with the UTF-8 html as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records. Smaller payloads are always
    responses. The ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` header fields.

    A null url or html is treated as empty, and line breaks in a url are percent-encoded. A null id
    is omitted from the header and sorts last; rows tied for the lowest id are all responses. Other
    columns are ignored, and empty input produces empty output.
    """
    uri = text_or_empty("url")
    for character in _LINE_END:
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        uri.alias("uri"),
        text_bytes("html").alias("payload"),
        F.sha2(text_or_empty("html"), 256).alias("digest"),
        F.octet_length(text_or_empty("html")).alias("size"),
    )
    sort_key = F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "uri")
    originals_df = (
        captures_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures")
    )
    return join_skewed(captures_df, store(originals_df), "digest", how="left").select(
        _build_page_headers(captured_at).cast("binary").alias("head"), "payload"
    )


def header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    warc_header = F.substring_index(F.col("head").cast("string"), _RECORD_END, 1)
    value = F.regexp_extract(
        warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def is_revisit() -> Column:
    """Return whether a record is a revisit, which references an earlier record's payload."""
    return header_field("WARC-Type").eqNullSafe("revisit")


def serialize_record() -> Column:
    """Serialize a record to its on-disk format, excluding the two trailing CRLFs."""
    return F.when(is_revisit(), F.col("head")).otherwise(F.concat("head", "payload"))


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write each partition as one WARC file. ``compression`` is ``gzip`` or ``none``."""
    serialized_df = records.select(serialize_record().cast("string"))
    serialized_df.write.text(folder, compression=compression, lineSep=_RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files.

    Tasks load each file's raw bytes fully into memory. A malformed or truncated file fails the job.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_parse_files, "head binary, payload binary")


def _build_page_headers(captured_at: str) -> Column:
    original = F.col("original")
    is_duplicate = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    stored_payload_size = F.when(is_duplicate, 0).otherwise(F.col("size"))
    fields = {
        "WARC-Type": F.when(is_duplicate, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("uri")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_duplicate, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_duplicate, _record_id(original["page_id"], original["uri"])
        ),
        "WARC-Refers-To-Target-URI": F.when(is_duplicate, original["uri"]),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_duplicate, original["page_id"]),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_payload_size,
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _record_id(page_id: Column, uri: Column) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so task retries write the same id."""
    hex_digest = F.sha2(F.concat_ws(" ", page_id.cast("string"), "digest", uri), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"head": pa.binary(), "payload": pa.binary()})
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            reader = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            stream = (
                gzip.GzipFile(fileobj=reader)
                if reader.peek(2)[:2] == b"\x1f\x8b"
                else reader
            )
            for head, payload in _parse_records(stream, path.as_py()):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes | None]]:
    blank_line = _RECORD_END.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path} has no WARC record where one should begin")
        fields = {}
        while (line := stream.readline()).strip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip()
            header += line
        header += line
        block = stream.read(int(fields.get(b"content-length", 0)))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"{path} has a record that does not end where its header says"
            )
        if fields.get(b"warc-type") == b"revisit":
            yield header + block, None
        elif fields.get(b"content-type", b"").startswith(b"application/http"):
            http_header, separator, payload = block.partition(blank_line)
            yield header + http_header + separator, payload
        else:
            yield header, block
