"""Payment delay model: predicts the days from billing to the payer's first payment.

The label is log-transformed, so predictions reflect the typical delay and are not inflated by
the long tail of disputed claims.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from claimtide.functions.dates import elapsed_days
from claimtide.functions.money import rounded_score
from claimtide.prediction import linear

FEATURES = ("payer_id", "payer_type", "procedure_code")

# Standard payment terms, used as the prior until there is payment history.
_DEFAULT_DAYS_TO_PAY = 30


def with_first_payment(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``first_paid``, the payer's first payment date, and ``actual_days`` since billing (null if negative)."""
    first_payments = (
        payments.filter(
            (col("payment_source") == "PAYER") & (col("payment_amount") > 0)
        )
        .groupBy("claim_id")
        .agg(F.min("paid_date").alias("first_paid"))
    )
    joined = claims.join(first_payments, "claim_id", "left")
    return joined.withColumn("actual_days", elapsed_days("billed_date", "first_paid"))


def fit(claims: DataFrame) -> PipelineModel:
    """Train on claims with a non-null ``actual_days``."""
    examples = claims.filter(isnotnull("actual_days")).withColumn(
        "log_days", log1p("actual_days")
    )
    return linear.fit_regressor(
        examples, FEATURES, "log_days", prior=math.log1p(_DEFAULT_DAYS_TO_PAY)
    )


def score(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to staged claims."""
    predicted_days = rounded_score(greatest(expm1("prediction"), lit(0.0)), 1)
    return model.transform(claims).select(
        *claims.columns, predicted_days.alias("predicted_days")
    )


def quality(scored: DataFrame, train_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in days for the model and a baseline that predicts the training median."""
    actual = col("actual_days")
    median = train_df.agg(F.median(actual)).first()[0]
    metrics = scored.agg(
        count(actual).alias("held_out_rows"),
        avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median))).alias("baseline_error"),
    )
    return metrics.first().asDict()
