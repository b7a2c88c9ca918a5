"""Ingest branch claim export files, which hold one pipe-delimited claim version per line."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import StructType

from claimtide.operators.joins import attach, semi_join
from claimtide.operators.scans import row_number, scan_global, scan_groups
from claimtide.session import cached
from claimtide.sources.schemas import CLAIM_FIELDS, SQL_TYPES, Kind
from claimtide.sources.storage import GrowingTable

LINE_KEY = ["file_name", "line_id"]

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required pattern and reject reason for each non-string field kind, in order of precedence.
# Spark's casts alone would accept a bare year, an exponent or a time zone.
_FORMATS = {
    Kind.DATE: (_DATE_PATTERN, "BAD_DATE"),
    Kind.MONEY: (r"-?[0-9]+(\.[0-9]+)?", "BAD_AMOUNT"),
    Kind.TIME: (_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}", "BAD_TIMESTAMP"),
}


def read_export_files(spark: SparkSession, path: str, registry_path: str) -> DataFrame:
    """Read the text files at ``path`` into ``line_id``, ``file_name`` and ``line_text`` columns.

    ``file_name`` is the full path, since branches use the same file names. The table at ``registry_path``
    assigns each file a stable number. A ``line_id`` is that number followed by the ten-digit, 1-based
    line number, so it is unique across files and stable across reads.
    """
    file_name = col("_metadata.file_path").alias("file_name")
    registry = GrowingTable(
        spark, registry_path, StructType.fromDDL("file_name string, file_number bigint")
    )
    known_files = registry.read()
    new_files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(file_name)
        .join(known_files, "file_name", "left_anti")
    )
    numbered_files = scan_global(new_files, ["file_name"], file_number=row_number())
    registry.append(
        numbered_files.withColumn(
            "file_number", col("file_number") + known_files.count()
        )
    )

    position = monotonically_increasing_id().alias("place")
    lines = spark.read.text(path).select(
        file_name, "_metadata.file_block_start", position, "value"
    )
    numbered_lines = scan_groups(
        lines, ["file_name"], ["file_block_start", "place"], line=row_number()
    )
    return attach(numbered_lines, registry.read(), ["file_name"], "inner").select(
        (col("file_number") * 10**10 + col("line")).alias("line_id"),
        "file_name",
        col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into either typed claim fields or a ``reject_reason``.

    Fields are trimmed and empty fields become null. Quotes are treated as literal characters.
    Malformed lines never fail the job, and the input may be a streaming DataFrame.
    """
    is_header = col("line_text").startswith("claim_id|")
    split_lines = lines.filter(~is_header).withColumn(
        "fields", split("line_text", r"\|")
    )
    raw_fields = split_lines.withColumns(
        {
            name: nullif(trim(get("fields", index)), lit(""))
            for index, name in enumerate(CLAIM_FIELDS)
        }
    )
    typed = raw_fields.withColumns(
        {
            f"typed_{name}": _cast_field(name, kind)
            for name, kind in CLAIM_FIELDS.items()
        }
    )
    is_accepted = isnull("reject_reason")
    return typed.withColumn("reject_reason", _reject_reason()).select(
        "line_id",
        "file_name",
        "line_text",
        "reject_reason",
        *(when(is_accepted, col(f"typed_{name}")).alias(name) for name in CLAIM_FIELDS),
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed claim versions with their source file and line ID."""
    return parsed.filter(isnull("reject_reason")).drop("line_text", "reject_reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their raw text and reject reason."""
    return parsed.filter(isnotnull("reject_reason")).select(
        "line_id", "file_name", "reject_reason", "line_text"
    )


class LineTable(GrowingTable):
    """Append-only table with one row per source line, plus an index from file names to write batches."""

    def add_new(self, lines: DataFrame) -> None:
        """Append the ``lines`` not already stored, reading only the batches that contain their files.

        The index is written first, so after a failure it may list an unwritten batch but never omits a written one.
        """
        index = GrowingTable(
            self.spark,
            f"{self.path}_index",
            StructType.fromDDL("file_name string, label string"),
        )
        prior_batches = (
            semi_join(index.read(), lines, "file_name")
            .select("label")
            .distinct()
            .collect()
        )
        existing_lines = semi_join(
            self.read({row.label for row in prior_batches}), lines, "file_name"
        )
        new_lines = lines.join(existing_lines, LINE_KEY, "left_anti")
        label = uuid.uuid4().hex
        index.append(
            new_lines.select("file_name").distinct().withColumn("label", lit(label))
        )
        self.append(new_lines, label)


def load_lines(
    lines: DataFrame, claims_path: str, quarantine_path: str
) -> tuple[LineTable, LineTable]:
    """Write each line to the typed claims table or the quarantine table, and return both tables.

    The load is idempotent: each table skips lines it already contains, so reloading a file adds
    nothing and a rerun completes a load that failed between the two writes.
    """
    with cached(parse_lines(lines)) as parsed:
        accepted = get_accepted_lines(parsed)
        rejected = get_rejected_lines(parsed)
        claims = LineTable(lines.sparkSession, claims_path, accepted.schema)
        quarantine = LineTable(lines.sparkSession, quarantine_path, rejected.schema)
        claims.add_new(accepted)
        quarantine.add_new(rejected)
    return claims, quarantine


def _cast_field(name: str, kind: Kind) -> Column:
    raw_value = col(name)
    if kind not in _FORMATS:
        return raw_value
    pattern, _ = _FORMATS[kind]
    return when(raw_value.rlike(rf"\A{pattern}\z"), raw_value).try_cast(SQL_TYPES[kind])


def _reject_reason() -> Column:
    reason = when(size("fields") != len(CLAIM_FIELDS), "FIELD_COUNT").when(
        isnull("claim_id"), "MISSING_KEY"
    )
    for format_kind, (_, reason_code) in _FORMATS.items():
        for name, kind in CLAIM_FIELDS.items():
            if kind is format_kind:
                reason = reason.when(
                    isnotnull(name) & isnull(f"typed_{name}"), reason_code
                )
    return reason
