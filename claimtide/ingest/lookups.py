"""Read and write the diagnosis and denial-reason lookups, which are manually maintained UTF-8 CSV files.

In these files an empty field is null and ``""`` is an empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimtide.sources.catalog import LOOKUP, publish_table
from claimtide.sources.schemas import LOOKUPS, Table

# Follow RFC 4180: escape quotes by doubling them and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_lookup_csv(df: DataFrame, csv_dir: str, table: Table) -> None:
    """Write a lookup table to ``<csv_dir>/<table>.csv``, which must not already exist."""
    df.write.options(**_CSV_OPTIONS).csv(f"{csv_dir}/{table.name}.csv")


def read_lookup_csv(spark: SparkSession, csv_dir: str, table: Table) -> DataFrame:
    """Read ``<csv_dir>/<table>.csv`` with its declared schema. An invalid header or value fails the job."""
    # Spark reads nullValue as null even when quoted, so use a sentinel that no file contains.
    strict_opts = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(table.schema)
        .options(**_CSV_OPTIONS, **strict_opts)
        .csv(f"{csv_dir}/{table.name}.csv")
    )


def load_lookup_tables(
    spark: SparkSession, csv_dir: str, target: str
) -> dict[str, DataFrame]:
    """Overwrite both lookup tables from the files in ``csv_dir`` and return them keyed by table name."""
    return {
        table.name: publish_table(
            read_lookup_csv(spark, csv_dir, table), target, LOOKUP, table.name
        )
        for table in LOOKUPS
    }
