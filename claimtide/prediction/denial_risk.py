"""Denial risk model: predicts whether a claim will be denied from features known at billing time."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimtide.functions.dates import days_between
from claimtide.operators.joins import attach
from claimtide.prediction import linear
from claimtide.staging.enrich import with_authorization

FEATURES = (
    "payer_id",
    "payer_type",
    "procedure_code",
    "service_line",
    "gap_reason",
    "diagnosis_standing",
    "billing_delay",
)


def with_features(
    claims: DataFrame, orders: DataFrame, icd_codes: DataFrame
) -> DataFrame:
    """Add features for service authorization, diagnosis billability and billing delay."""
    icd_status = (
        when(col("is_billable"), "BILLABLE")
        .when(~col("is_billable"), "TOO_GENERAL")
        .otherwise("LISTED")
    )
    icd_lookup = icd_codes.select(
        col("icd_code").alias("primary_diagnosis_code"),
        icd_status.alias("diagnosis_standing"),
    )
    return (
        attach(
            with_authorization(claims, orders), icd_lookup, ["primary_diagnosis_code"]
        )
        .fillna({"diagnosis_standing": "UNLISTED"})
        .withColumn(
            "billing_delay",
            linear.log_scale_bucket(days_between("service_date", "billed_date")),
        )
    )


def fit(claims: DataFrame) -> PipelineModel:
    """Train on claims that have the feature columns and the ``was_denied`` label."""
    return linear.fit_classifier(claims, FEATURES, "was_denied")


def score(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add ``denial_probability`` to claims that have the feature columns."""
    return linear.with_probability(model, claims, "denial_probability")
