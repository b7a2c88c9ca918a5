"""Publish staging models as permanent views, which always reflect the current source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimtide.sources.catalog import STAGING, publish_view, resolve_target
from claimtide.sources.tables import table_query
from claimtide.staging.models import LOADED_AT, StagingModel


def publish_staging(
    spark: SparkSession, source: str, models: Sequence[StagingModel], target: str | None
) -> list[DataFrame]:
    """Publish each model as a view in the staging namespace; return the DataFrames without the load timestamp."""
    target = resolve_target(spark, target)
    for model in models:
        query = model.view_query(table_query(spark, source, model.table))
        publish_view(
            spark, target, STAGING, model.name, query, [*model.view_columns, LOADED_AT]
        )
    return [spark.table(f"{STAGING}.{model.name}").drop(LOADED_AT) for model in models]
