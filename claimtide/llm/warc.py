"""Reader for web archives in the WARC format (ISO 28500), producing one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    decode,
    get,
    inline_outer,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from claimtide.functions import ColumnOrName
from claimtide.llm.batches import SLICE_BYTES, configure_workers

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s*$")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into rows of ``file``, zero-based ``position`` and raw ``record``.

    A task loads one file as stored, which Spark limits to 2 GB, and decompresses it record by record. If
    a file is corrupt, the preceding records are kept and a null record marks the point of failure.
    """

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"file": "string", "position": "int64", "record": "binary"})
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(_iter_records(content.as_buffer())):
                    rows.append({"file": file, "position": position, "record": record})
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    configure_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "file string, position long, record binary")


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines = []
    try:
        for line in stream:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                length_match = _CONTENT_LENGTH.search(b"".join(header_lines))
                if not header_lines[0].startswith(b"WARC/") or not length_match:
                    break
                yield b"".join([*header_lines, line, stream.read(int(length_match[1]))])
                header_lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    else:
        if header_lines:
            yield None


def parse_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Parse each raw record into its WARC fields and the status, headers and payload of its HTTP message.

    ``http_headers`` is an array of (``name``, ``value``) in original order, with folded lines joined. The
    payload of a non-HTTP block is the block itself. Missing or malformed fields are null, as are all
    fields of a null or non-WARC record. ``truncated`` is true if ``WARC-Truncated`` is set or the block is
    shorter than its ``Content-Length``. Header lines may end in a bare line feed, as some servers send them.
    The output has one row per input row. Other columns are ignored.
    """
    is_warc = col("raw").cast("string").startswith("WARC/")
    is_http = lower(_extract_header_field("Content-Type")).startswith(
        "application/http"
    )
    sections = (
        records.select(col(record).alias("raw"))
        .withColumn("head_size", when(is_warc, _head_size("raw")))
        .withColumn(
            "head", make_valid_utf8(substring("raw", 1, "head_size").cast("string"))
        )
        .withColumn("head", _unfold_headers(col("head")))
        .withColumn("claimed", _extract_header_field("Content-Length").try_cast("int"))
        .withColumn("block", substring("raw", col("head_size") + 1, "claimed"))
        .withColumn("http_size", when(is_http, _head_size("block")))
        .withColumn("http", decode(substring("block", 1, "http_size"), "ISO-8859-1"))
    )
    fields = sections.select(
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        lower(_extract_header_field("WARC-Type")).alias("record_type"),
        btrim(_extract_header_field("WARC-Target-URI"), lit("<>")).alias("target_uri"),
        _extract_header_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _extract_header_field("WARC-Profile").alias("profile"),
        _extract_header_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            isnotnull(_extract_header_field("WARC-Truncated"))
            | (length("block") < col("claimed"))
        ).alias("truncated"),
        regexp_extract("http", r"\AHTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        _parse_http_headers(col("http")).alias("http_headers"),
        substr("block", zeroifnull("http_size") + 1).alias("payload"),
    )
    # Block predicate pushdown: a filter pushed below this step would repeat the parsing for each field it references.
    return fields.select(inline_outer(array(struct("*"))))


def header(headers: ColumnOrName, name: str) -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null if there is none."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def _head_size(message: str) -> Column:
    """Return the header size in bytes, including the first blank line, without decoding the payload."""
    lines = concat(substring_index(col(message).cast("string"), "\n\r\n", 1), lit("\n"))
    return octet_length(substring_index(lines, "\n\n", 1)) + 2


def _extract_header_field(name: str) -> Column:
    return nullif(
        btrim(regexp_extract("head", rf"\n(?i){name}:([^\r\n]*)", 1), lit(" \t")),
        lit(""),
    )


def _unfold_headers(lines: Column) -> Column:
    is_folded = lines.contains("\n ") | lines.contains("\n\t")
    return when(is_folded, regexp_replace(lines, r"\r?\n[ \t]+", " ")).otherwise(lines)


def _parse_http_headers(raw_headers: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(
        regexp_extract_all(_unfold_headers(raw_headers), lit(r"\n([^\s:]+:[^\r\n]*)")),
        parse_line,
    )
