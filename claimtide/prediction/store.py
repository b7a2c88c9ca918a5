"""Persistence for fitted models and their holdout metrics."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimtide.sources.catalog import MODELS, publish_table, read_published

log = logging.getLogger(__name__)

Metrics = Mapping[str, float | None]


def publish_metrics(
    spark: SparkSession,
    target: str,
    name: str,
    metrics: Metrics,
    model_path: str | None = None,
) -> None:
    """Log the metrics and publish them as the single-row table ``models.<name>``."""
    log.info("%s: %s", name, dict(metrics))
    metric_cols = [
        lit(value).cast("double").alias(metric_name)
        for metric_name, value in metrics.items()
    ]
    metrics_df = spark.range(1, numPartitions=1).select(
        *metric_cols, lit(model_path).cast("string").alias("model_path")
    )
    publish_table(metrics_df, target, MODELS, name)


def publish_model(
    spark: SparkSession, target: str, name: str, model: PipelineModel, metrics: Metrics
) -> None:
    """Save the model, then publish its metrics and path. The previous model stays active until both succeed."""
    path = f"{target}/{MODELS}/fitted/{name}-{uuid.uuid4().hex}"
    model.save(path)
    publish_metrics(spark, target, name, metrics, path)


def read_metrics(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the latest metrics published under ``name``."""
    return read_published(spark, target, MODELS, name)


def load_model(spark: SparkSession, target: str, name: str) -> PipelineModel:
    """Load the latest model published under ``name``."""
    return PipelineModel.load(read_metrics(spark, target, name).first()["model_path"])
