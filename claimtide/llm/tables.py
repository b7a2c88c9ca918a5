"""Reader for training corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.sources.tables import CATALOG_PREFIX


def read_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` in full from a directory or catalog namespace."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")
