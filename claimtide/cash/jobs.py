"""Entry points of the cash jobs."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.cash import allocation, payers, postings, statements
from claimtide.functions.codes import cast_ids_to_string
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import LOOKUP, MART_RCM, publish_table
from claimtide.staging import Staged


def mart_cash_collections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish daily posted versus expected cash, flagging variances for revenue integrity review."""
    mart = postings.build_cash_mart(Staged(spark, source).claims, settings)
    return publish_table(
        cast_ids_to_string(mart), target, MART_RCM, "mart_cash_collections"
    )


def cash_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the payment ledger into cash totals for the monthly close."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        postings.build_monthly_close(staged.delivered_payments, staged.claim_versions)
    )


def collection_curves(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute collection curves by billing month, to compare recent cohorts with mature ones."""
    staged = Staged(spark, source)
    return postings.compute_cohort_curves(
        staged.claims, staged.delivered_payments, settings
    )


def payment_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each payment to its claim's charge lines."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        allocation.allocate_payments(
            staged.delivered_charges, staged.delivered_payments
        )
    )


def unapplied_cash_matches(spark: SparkSession, source: str) -> DataFrame:
    """Match unapplied payer receipts one-to-one to claims that expect exactly the same amount."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        allocation.suggest_claim_matches(staged.delivered_payments, staged.claims)
    )


def patient_statements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish statements for patients with a balance due, overwriting the previous run, and return their lines."""
    staged = Staged(spark, source)
    statements_df = statements.build_statements(
        staged.claims, staged.delivered_payments, staged.patients, settings
    )
    return statements.explode_statement_lines(
        publish_table(
            cast_ids_to_string(statements_df), target, MART_RCM, "patient_statements"
        )
    )


def payer_directory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a canonical name and type per payer, so dashboards can merge spelling variants."""
    directory = payers.build_payer_directory(Staged(spark, source).claims, settings)
    return publish_table(cast_ids_to_string(directory), target, LOOKUP, "payers")


def payer_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute payer performance metrics for contract negotiations."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        payers.build_payer_scorecard(staged.claims, staged.denials)
    )


def approx_days_to_pay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 days to payment per payer and year."""
    return cast_ids_to_string(
        payers.compute_days_to_pay_percentiles(Staged(spark, source).claims)
    )


def time_to_payment_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each payer's share of unpaid claims by days since billing, to help schedule follow-up."""
    return cast_ids_to_string(
        payers.compute_unpaid_survival_curves(Staged(spark, source).claims, settings)
    )
