"""Entry points for model training and scoring.

Each model is trained on all data before the last six full months and scores the holdout period
that follows. It is published under ``target`` with its holdout metrics, and can be loaded with
:func:`claimtide.prediction.store.load_model` to score new rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from claimtide.functions.codes import cast_ids_to_string
from claimtide.prediction import (
    appeal_success,
    cash,
    denial_risk,
    payment_delay,
    segments,
)
from claimtide.prediction.linear import evaluate_classifier
from claimtide.prediction.store import publish_model, publish_metrics
from claimtide.session import materialize, materialize_as_parquet
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import resolve_target
from claimtide.staging import Staged
from claimtide.staging.enrich import with_denial_history

HOLDOUT_MONTHS = 6
FORECAST_WEEKS = 4


def denial_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the denial probability of recent claims, so high-risk ones can be reviewed before submission."""
    staged = Staged(spark, source)
    billed_claims = with_denial_history(
        staged.claims.filter(isnotnull("billed_date")), staged.denials
    )
    claims = materialize_as_parquet(
        denial_risk.with_features(
            billed_claims, staged.orders, staged.icd_codes
        ).select(
            "claim_id",
            "billed_date",
            col("has_been_denied").alias("was_denied"),
            *denial_risk.FEATURES
        )
    )
    is_training = col("billed_date") <= _training_cutoff_date(settings)
    model = denial_risk.fit(claims.filter(is_training))
    scores = denial_risk.score(model, claims.filter(~is_training))
    scores = materialize_as_parquet(
        scores.select("claim_id", "was_denied", "denial_probability")
    )
    metrics = evaluate_classifier(scores, "was_denied", "denial_probability")
    publish_model(spark, resolve_target(spark, target), "denial_risk", model, metrics)
    return cast_ids_to_string(scores)


def appeal_success_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the overturn probability and expected appeal recovery for each recent denial."""
    denials = materialize_as_parquet(
        appeal_success.with_features(Staged(spark, source).denials)
    )
    is_training = col("denial_date") <= _training_cutoff_date(settings)
    model = appeal_success.fit(denials.filter(is_training))
    scores = appeal_success.score(model, denials.filter(~is_training))
    scores = materialize_as_parquet(
        scores.drop("denial_date", *appeal_success.FEATURES)
    )
    metrics = evaluate_classifier(scores, "was_overturned", "overturn_probability")
    publish_model(
        spark, resolve_target(spark, target), "appeal_success", model, metrics
    )
    return cast_ids_to_string(scores)


def days_to_pay_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the days until the payer's first payment on each recent claim, to schedule follow-up."""
    staged = Staged(spark, source)
    claims = materialize_as_parquet(
        payment_delay.with_first_payment(
            staged.claims, staged.delivered_payments
        ).select(
            "claim_id",
            "billed_date",
            "first_paid",
            "actual_days",
            *payment_delay.FEATURES
        )
    )
    cutoff_date = _training_cutoff_date(settings)
    train_df = claims.filter(col("first_paid") <= cutoff_date)
    model = payment_delay.fit(train_df)
    scores = payment_delay.score(model, claims.filter(col("billed_date") > cutoff_date))
    scores = materialize_as_parquet(
        scores.select("claim_id", "actual_days", "predicted_days")
    )
    publish_model(
        spark,
        resolve_target(spark, target),
        "days_to_pay",
        model,
        payment_delay.quality(scores, train_df),
    )
    return cast_ids_to_string(scores)


def cash_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    half_life_weeks: float = 13,
) -> DataFrame:
    """Backtest each payer's cash forecast against posted cash over the last four full weeks.

    Use :func:`claimtide.prediction.cash.forecast_weekly_cash` to forecast from any other week, including next week.
    """
    tomorrow = settings.as_of + timedelta(days=1)
    start_date = tomorrow - timedelta(days=tomorrow.weekday(), weeks=FORECAST_WEEKS)
    payments = Staged(spark, source).delivered_payments
    forecast = materialize(
        cash.forecast_weekly_cash(payments, start_date, FORECAST_WEEKS, half_life_weeks)
    )
    publish_metrics(
        spark, resolve_target(spark, target), "cash_forecast", cash.quality(forecast)
    )
    return cast_ids_to_string(forecast)


def payer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster payers into four behavioral segments, so similar payers can share a collection strategy."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        segments.with_segment(
            segments.build_payer_features(staged.claims, staged.denials)
        )
    )


def _training_cutoff_date(settings: Settings) -> date:
    return settings.month_ends(HOLDOUT_MONTHS + 1)[0]
