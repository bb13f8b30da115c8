"""Read and write WARC files (ISO 28500), with one DataFrame row per record.

A record is stored in two binary columns. ``head`` holds the exact bytes before the payload: the WARC header and any
HTTP header. ``payload`` is the rest of the block. The serialized record is both columns followed by two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefmatch.llm.batches import SLICE_BYTES

LINE_END = "\r\n"
RECORD_END = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32hex alphabet produced by Spark's conv, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"


def sha1_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the base32 encoding used by WARC. Every ten hex digits map to eight characters."""
    groups = (
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def record_id(*parts: Column) -> Column:
    """Build a deterministic UUID URN from ``parts``, so that a retried task writes the same record."""
    digest = F.md5(F.to_json(F.array(*(part.cast("string") for part in parts))))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header terminated by a blank line. Null fields are omitted, and line breaks in values are escaped."""

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
            F.lit("\n"),
            F.lit("%0A"),
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    lines = F.concat_ws(
        LINE_END,
        F.lit(first_line),
        *(format_field(name, value) for name, value in fields.items()),
    )
    return F.concat(lines, F.lit(RECORD_END))


def get_header_field(head: Column, name: str) -> Column:
    """Return the first value of a WARC header field, or null. Field names are case-insensitive."""
    warc_header = F.substring_index(head.cast("string"), RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write records to a new directory, one WARC file per partition. Spark's text writer preserves the raw bytes."""
    records.select(F.concat("head", "payload").cast("string")).write.text(
        output_dir, compression, lineSep=RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A corrupt file fails the read.

    Each task loads a whole file and decompresses it one record at a time, so files must fit in executor memory.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            raw_bytes = content.as_py()
            stream = (
                gzip.open(io.BytesIO(raw_bytes))
                if raw_bytes.startswith(_GZIP_MAGIC)
                else io.BytesIO(raw_bytes)
            )
            for head, payload in _split_records(stream):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_files, "head binary, payload binary")
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Split a stream into records by Content-Length, so payloads can hold arbitrary bytes, even another WARC file."""
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = re.search(rb"(?im)^content-length:\s*(\d+)", warc_header)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC header: {warc_header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(f"A WARC record is cut short: {warc_header[:200]!r}")
        is_http = re.search(rb"(?im)^content-type:\s*application/http", warc_header)
        http_header_end = is_http and re.search(rb"\r?\n\r?\n", block)
        payload_start = http_header_end.end() if http_header_end else 0
        yield warc_header + block[:payload_start], block[payload_start:]
