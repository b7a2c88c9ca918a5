"""Entry points for the denial jobs."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.denials import appeals, causes, monthly, rates, trends
from claimtide.functions.codes import cast_ids_to_string
from claimtide.session import materialize_as_parquet
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import (
    MART_RCM,
    publish_table_view,
    publish_table,
    resolve_target,
)
from claimtide.staging import Staged


def mart_denial_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the summary mart of recent denials and recoveries by month, payer and reason."""
    staged = Staged(spark, source)
    recent = trends.filter_recent_denials(staged.denials, settings)
    mart = trends.build_denial_mart(recent, staged.claims_named_by(recent), settings)
    return publish_table(
        cast_ids_to_string(mart), target, MART_RCM, "mart_denial_summary"
    )


def denial_weekly_trend(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report recent denials by payer and week to surface changes before month-end close."""
    staged = Staged(spark, source)
    recent = trends.filter_recent_denials(staged.denials, settings)
    return cast_ids_to_string(
        trends.compute_weekly_trend(recent, staged.claims_named_by(recent), settings)
    )


def denial_spike_alerts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag weeks in which a payer's denial count spikes above its baseline, e.g. after a policy change."""
    return cast_ids_to_string(
        trends.detect_spikes(Staged(spark, source).denials, settings)
    )


def open_denial_backlog(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the daily backlog of unresolved denials to show whether resolutions keep pace with new denials."""
    return trends.compute_daily_backlog(Staged(spark, source).denials, settings)


def denial_months_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh the monthly denial history, recomputing only the months affected by new denials.

    The first run loads two deliveries: denials created before the as-of month, and all remaining ones.
    Subsequent runs read only denials created after the last closed month.
    """
    target = resolve_target(spark, target)
    history = monthly.get_history_table(spark, f"{target}/{MART_RCM}/denial_months")
    monthly.refresh_history(Staged(spark, source).denials, settings.as_of, history.path)
    publish_table_view(target, MART_RCM, "denial_months", history)
    return history.read()


def denial_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute denial rates by payer, service line and reason."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        rates.compute_rates_by_reason(staged.claims, staged.denials, staged.orders)
    )


def first_pass_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each payer's monthly and trailing three-month percentage of claims paid without rework."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        rates.compute_first_pass_rates(staged.claims, staged.denials)
    )


def denial_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Find combinations of payer, procedure, diagnosis and place of service with elevated denial rates."""
    staged = Staged(spark, source)
    return cast_ids_to_string(rates.find_driver_patterns(staged.claims, staged.denials))


def appeal_worklist(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a prioritized appeal worklist to avoid missed deadlines on claims with an outstanding balance."""
    staged = Staged(spark, source)
    appealable = materialize_as_parquet(
        appeals.get_appealable_denials(staged.denials, staged.denial_reasons, settings)
    )
    return cast_ids_to_string(
        appeals.build_appeal_worklist(
            appealable, staged.claims_named_by(appealable), settings
        )
    )


def appeal_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize appeal overturn rates, recoveries and turnaround times by payer and category."""
    return cast_ids_to_string(
        appeals.summarize_appeal_outcomes(Staged(spark, source).distinct_denials)
    )


def denial_reason_lookup(spark: SparkSession, source: str) -> DataFrame:
    """List the reason codes in use, flagging those missing from the lookup table or categorized differently."""
    staged = Staged(spark, source)
    return causes.summarize_reason_usage(staged.denials, staged.denial_reasons)


def repeat_denials(spark: SparkSession, source: str) -> DataFrame:
    """Report which denial reasons tend to follow each other, so one resubmission can address both."""
    return causes.compute_reason_transitions(Staged(spark, source).denials)


def claim_state_at_denial(spark: SparkSession, source: str) -> DataFrame:
    """Return a point-in-time snapshot of each denied claim just before the denial date."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        causes.get_claim_state_before_denial(staged.denials, staged.claim_versions)
    )


def write_off_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Summarize write-off amounts by denial category."""
    staged = Staged(spark, source)
    return causes.summarize_write_offs_by_cause(
        staged.delivered_adjustments, staged.denials
    )
