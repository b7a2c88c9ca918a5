"""Entry points for the receivables jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.codes import cast_ids_to_string
from claimtide.receivables import aging, history, outcomes, reserves, review
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import (
    MART_RCM,
    publish_table_view,
    publish_table,
    resolve_target,
)
from claimtide.staging import Staged

LONG_CYCLE = Settings(bucket_bounds=(45, 90, 180))


def claims_with_aging(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Every claim that still has a balance, with its age, denials and patient. Nothing is stored."""
    staged = Staged(spark, source)
    aged_claims = aging.age_claims(staged.claims, staged.denials, settings)
    return cast_ids_to_string(
        aging.build_aged_claim_details(aged_claims, staged.patients)
    )


def mart_ar_aging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish open receivables by payer and aging bucket, including the balance with open denials."""
    staged = Staged(spark, source)
    mart = aging.build_aging_mart(staged.claims, staged.denials, settings)
    return publish_table(cast_ids_to_string(mart), target, MART_RCM, "mart_ar_aging")


def ar_aging_pivot(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly review sheet, with one row per payer name and one column per aging bucket."""
    return aging.build_review_sheet(Staged(spark, source).claims, settings)


def aging_custom_buckets(
    spark: SparkSession, source: str, settings: Settings = LONG_CYCLE
) -> DataFrame:
    """Compare aging to the partial payment date with aging to the as-of date, using wider buckets by default."""
    return cast_ids_to_string(
        aging.compare_aging_by_basis(Staged(spark, source).claims, settings)
    )


def ar_exclusion_bridge(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down balances included in and excluded from the aging mart so finance can reconcile the totals."""
    return cast_ids_to_string(
        aging.build_exclusion_bridge(Staged(spark, source).claims, settings)
    )


def ar_review_worklist(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 25 highest-priority claims per payer for collector follow-up."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        review.build_review_worklist(staged.claims, staged.denials, settings)
    )


def ar_executive_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up open receivables from individual plans to the grand total for dashboard drill-down."""
    return cast_ids_to_string(
        review.build_executive_rollup(Staged(spark, source).claims, settings)
    )


def days_in_ar(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute days in AR, which normalizes receivables by daily billing so payers of any size are comparable."""
    return cast_ids_to_string(
        review.compute_days_in_ar(Staged(spark, source).claims, settings)
    )


def patient_ar_concentration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank patient accounts by descending balance to show how concentrated receivables are."""
    return cast_ids_to_string(
        review.compute_account_concentration(Staged(spark, source).claims, settings)
    )


def diagnosis_hierarchy_ar(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up open receivables to every level of the diagnosis hierarchy."""
    staged = Staged(spark, source)
    return review.build_diagnosis_rollup(staged.claims, staged.icd_codes, settings)


def claim_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the claim status history, with a validity interval for each status period."""
    periods = history.build_status_history(Staged(spark, source).claim_versions)
    return publish_table(
        cast_ids_to_string(periods), target, MART_RCM, "claim_status_history"
    )


def ar_month_end_snapshots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    months: int = 24,
    restate: Sequence[date] = (),
) -> DataFrame:
    """Publish month-end aging snapshots, writing only the missing dates and those in ``restate``."""
    target = resolve_target(spark, target)
    table = history.snapshot_table(spark, f"{target}/{MART_RCM}/ar_month_end_snapshots")
    versions = Staged(spark, source).claim_versions
    snapshots = history.backfill_snapshots(
        versions, table.path, settings.month_ends(months), settings, restate
    )
    publish_table_view(target, MART_RCM, "ar_month_end_snapshots", table)
    return snapshots


def ar_roll_rates(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of claims in each bucket that aged, stayed or closed between the last two month ends."""
    return history.compute_roll_rates(
        Staged(spark, source).claim_versions, *settings.month_ends(2), settings
    )


def ar_reserve_estimate(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the uncollectible portion of current receivables from last year's collection outcomes."""
    return reserves.estimate_reserves(Staged(spark, source).claim_versions, settings)


def ar_rollforward(spark: SparkSession, source: str) -> DataFrame:
    """Build each payer's monthly rollforward from opening to closing balance using the ledger."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        history.build_rollforward(staged.delivered_ledger, staged.claims)
    )


def ar_expected_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability of eventual payment for each claim status from the payer's past transitions."""
    return outcomes.compute_outcome_probabilities(
        outcomes.count_status_transitions(Staged(spark, source).claim_versions)
    )
