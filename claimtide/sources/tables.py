"""Batch, streaming and SQL readers that apply each source table's declared schema.

A source is either a folder with one Parquet file or folder per table, named
``<table>.parquet``, or a catalog namespace, specified as ``catalog:<namespace>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from claimtide.sources.files import Folder
from claimtide.sources.schemas import SQL_TYPES, Kind, Table

CATALOG_PREFIX = "catalog:"

# Columns that only some source systems provide. They are read as null when missing.
OPTIONAL_COLUMNS = ("load_date", "load_seq", "member_number")

# Limits micro-batch size so that a stream starting on a large backlog commits incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a source table as a batch DataFrame."""
    if source.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(_qualified_table_name(source, table)), table
        )
    return spark.read.schema(table.schema).parquet(_table_path(source, table))


def stream_table(
    spark: SparkSession, source: str, table: Table, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a source table as a stream that picks up new files as they arrive."""
    # By default Spark skips a new file whose timestamp is over a week older than the newest it has seen.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    if source.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(_qualified_table_name(source, table)), table
        )
    folder = Folder(spark, source)
    name = f"{table.name}.parquet"
    # Streaming a single file requires a glob, but partition discovery only works without one.
    pattern = "{" + name + "}" if folder.has_file(name) else name
    return reader.schema(table.schema).parquet(f"{folder.path}/{pattern}")


def table_query(spark: SparkSession, source: str, table: Table) -> str:
    """Build a SELECT over the source table for use in a permanent view."""
    if source.startswith(CATALOG_PREFIX):
        relation = _qualified_table_name(source, table)
    else:
        relation = f"parquet.`{_table_path(Folder(spark, source).path, table).replace('`', '``')}`"
    return f"SELECT {', '.join(_build_cast_expressions(spark.table(relation).schema, table))} FROM {relation}"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast a table from an external system to the declared types.

    String IDs remain strings because they may not be numeric. Under Spark's default ANSI mode,
    an invalid cast fails the job instead of returning null.
    """
    return df.selectExpr(*_build_cast_expressions(df.schema, table))


def _build_cast_expressions(source_schema: StructType, table: Table) -> list[str]:
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    missing_columns = [
        name
        for name in table.columns
        if name not in source_types and name not in OPTIONAL_COLUMNS
    ]
    if missing_columns:
        raise ValueError(f"{table.name} lacks the columns {', '.join(missing_columns)}")
    casts = []
    for name, kind in table.columns.items():
        sql_type = (
            "string"
            if kind is Kind.ID and isinstance(source_types[name], StringType)
            else SQL_TYPES[kind]
        )
        casts.append(
            f"CAST({name if name in source_types else 'NULL'} AS {sql_type}) AS {name}"
        )
    return casts


def _table_path(source: str, table: Table) -> str:
    return f"{source.rstrip('/')}/{table.name}.parquet"


def _qualified_table_name(source: str, table: Table) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table.name}"
