"""Data dictionary built from catalog metadata."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from claimtide.sources.catalog import get_column_metadata
from claimtide.sources.dictionary import RELATIONS

_COLUMN_METADATA_FIELDS = "column_name", "data_type", "column_comment", "in_key"


def describe_relations(spark: SparkSession, relations: Mapping[str, str]) -> DataFrame:
    """Return one row per column of each model's ``namespace.name`` relation, excluding build timestamps.

    Types, comments and row counts are read through the catalog, so they match what consumers see.
    """
    return reduce(
        DataFrame.union,
        (
            _describe_relation(spark, model, relation)
            for model, relation in relations.items()
        ),
    )


def _describe_relation(spark: SparkSession, model: str, relation: str) -> DataFrame:
    df, (namespace, name) = spark.table(relation), relation.split(".")
    column_structs = [
        struct(
            *(lit(value).cast("string") for value in metadata),
            lit(metadata[0] in RELATIONS[relation].key)
        )
        for metadata in get_column_metadata(df)
        if not metadata[0].startswith("_")
    ]
    row_count_df = df.agg(count("*").alias("row_count"))
    return row_count_df.select(
        "row_count", inline(array(*column_structs)).alias(*_COLUMN_METADATA_FIELDS)
    ).select(
        lit(namespace).alias("namespace"),
        lit(model).alias("model"),
        lit(name).alias("relation_name"),
        "column_name",
        "data_type",
        "in_key",
        "row_count",
        lit(spark.catalog.getTable(relation).description).alias("relation_comment"),
        "column_comment",
    )
