"""Publish views and tables to the catalog for dashboards, with comments from the data dictionary."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from claimtide.session import new_scratch_path
from claimtide.sources.dictionary import get_column_description, get_grain
from claimtide.sources.files import Folder
from claimtide.sources.schemas import ID_COLUMNS
from claimtide.sources.storage import SnapshotTable, StoredTable

# Catalog namespaces. Each is also a subdirectory of the target.
LOOKUP = "lookup"
STAGING = "staging"
MART_RCM = "mart_rcm"
MART_CLINICAL = "mart_clinical"
LOADED = "loaded"
LIVE = "live"
MODELS = "models"
AUDIT = "audit"
EXTRACTS = "extracts"

BUILT_AT = "_built_at"

# Partition column for claim tables. It is a storage detail and is not published.
BLOCK = "id_block"

# Jobs may run concurrently in one session, and replacing a catalog entry is not atomic.
_CATALOG_LOCK = Lock()


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return the job's fully qualified output directory, defaulting to a new scratch path."""
    return Folder(spark, target or new_scratch_path(spark)).path


def publish_view(
    spark: SparkSession,
    target: str,
    namespace: str,
    name: str,
    query: str,
    columns: Sequence[str],
) -> None:
    """Create or replace the permanent view ``namespace.name`` from ``query``, which returns ``columns``."""
    relation = f"{namespace}.{name}"
    columns_ddl = ", ".join(
        column + _comment_clause(get_column_description(relation, column))
        for column in columns
    )
    with _CATALOG_LOCK:
        _create_namespace(spark, target, namespace)
        spark.sql(
            f"CREATE OR REPLACE VIEW {relation} ({columns_ddl}){_comment_clause(get_grain(relation))} AS {query}"
        )


def publish_table_view(
    target: str, namespace: str, name: str, table: StoredTable, where: str = "true"
) -> None:
    """Publish the current snapshot of an incrementally maintained table as the view ``namespace.name``.

    Ids are cast to strings. The view references the table's current directories, so it never exposes
    a partial load and can be queried without this library.
    """
    pattern, select_exprs = table.file_pattern(), {}
    for field in table.schema:
        value_expr = field.name if pattern else "NULL"
        if pattern and field.name == table.partition_by:
            # Derive the partition value from the file path so that filters on it prune files.
            value_expr = f"regexp_extract(_metadata.file_path, '=([^/]+)/[^/]+$')"
        data_type = (
            "string" if field.name in ID_COLUMNS else field.dataType.simpleString()
        )
        select_exprs[field.name] = f"CAST({value_expr} AS {data_type}) AS {field.name}"
    select_exprs.pop(BLOCK, None)
    source_clause = (
        f"FROM parquet.`{pattern.replace('`', '``')}` WHERE {where}"
        if pattern
        else "WHERE false"
    )
    publish_view(
        table.spark,
        target,
        namespace,
        name,
        f"SELECT {', '.join(select_exprs.values())} {source_clause}",
        list(select_exprs),
    )


def publish_table(
    df: DataFrame, target: str | None, namespace: str, name: str
) -> DataFrame:
    """Fully refresh the table ``namespace.name``, adding a build timestamp column.

    The data is written before the catalog location is updated, so dashboards never see
    a partial table and grants are preserved across builds. Returns the stored rows without
    the build timestamp.
    """
    spark = df.sparkSession
    target = resolve_target(spark, target)
    timestamped_df = df.withColumn(BUILT_AT, current_timestamp())
    table = SnapshotTable(spark, f"{target}/{namespace}/{name}", df.schema)
    location = table.replace(timestamped_df)
    with _CATALOG_LOCK:
        _create_namespace(spark, target, namespace)
        _set_table_location(
            spark, f"{namespace}.{name}", location, timestamped_df.schema
        )
    return table.read()


def read_published(
    spark: SparkSession, target: str, namespace: str, name: str
) -> DataFrame:
    """Read a table written by :func:`publish_table` directly from storage, bypassing the catalog."""
    return SnapshotTable(spark, f"{target}/{namespace}/{name}").read().drop(BUILT_AT)


def _set_table_location(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    expected_columns = [
        (
            field.name,
            field.dataType.simpleString(),
            get_column_description(name, field.name),
        )
        for field in schema
    ]
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and was not published by a build; it is left as it is"
            )
        if (
            existing_table.description == get_grain(name)
            and get_column_metadata(spark.table(name)) == expected_columns
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")
            return
        # Dropping an external table removes its catalog entry but not its data files.
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{column} {data_type}{_comment_clause(description)}"
        for column, data_type, description in expected_columns
    )
    storage_clause = f"USING parquet{_comment_clause(get_grain(name))} LOCATION {_quote_sql_string(location)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {storage_clause}")


def get_column_metadata(relation: DataFrame) -> list[tuple[str, str, str | None]]:
    """Return the name, type and comment of each column in a catalog relation."""
    return [
        (field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for field in relation.schema
    ]


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {_quote_sql_string(text)}" if text else ""


def _create_namespace(spark: SparkSession, target: str, namespace: str) -> None:
    if not spark.catalog.databaseExists(namespace):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(f'{target}/{namespace}')}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
