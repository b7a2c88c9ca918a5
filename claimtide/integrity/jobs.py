"""Entry points for the revenue integrity jobs."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.codes import cast_ids_to_string
from claimtide.integrity import audit, balances, billing, contracts, coverage
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging import Staged


def duplicate_claims(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate claims, which must be voided or refunded before a payer detects them."""
    return cast_ids_to_string(
        billing.find_duplicate_claims(Staged(spark, source).claims)
    )


def billing_lag(spark: SparkSession, source: str) -> DataFrame:
    """Summarize billing lag by service line, the only delay entirely within the provider's control."""
    staged = Staged(spark, source)
    return billing.summarize_billing_lag(staged.claims, staged.orders)


def authorization_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find services delivered without a valid payer authorization."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        billing.find_unauthorized_claims(staged.claims, staged.orders, staged.denials)
    )


def unbilled_therapy(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find therapies that were delivered but never billed."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        billing.find_unbilled_therapies(staged.therapies, staged.claims, settings)
    )


def timely_filing_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report unbilled claims by days remaining until the payer's timely filing deadline."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        contracts.assess_filing_risk(staged.claims, staged.contracts, settings)
    )


def contract_repricing(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprice each claim under its payer's contract and flag allowed amount variances."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        contracts.reprice(
            staged.claims, staged.delivered_charges, staged.contracts, settings
        )
    )


def coverage_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find claims submitted to a payer that did not cover the patient on the date of service."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        coverage.find_coverage_mismatches(staged.claims, staged.patient_versions)
    )


def ledger_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find claims that do not reconcile between the billing system and the detail ledgers."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        balances.reconcile(staged.claims, staged.delivered_ledger, settings)
    )


def credit_balances(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report overpaid claims, which the aging mart omits, with the age of each credit balance."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        balances.find_overpayments(staged.claims, staged.delivered_payments, settings)
    )


def underpaid_claims(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the amount each payer still owes under its contract on paid claims."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        balances.find_underpayments(staged.claims, staged.delivered_payments, settings)
    )


def claim_audit_sample(
    spark: SparkSession,
    source: str,
    start: Decimal = Decimal(25_000),
    interval: Decimal = Decimal(50_000),
) -> DataFrame:
    """Draw a reproducible monetary unit sample of paid claims, giving each paid dollar equal probability."""
    return cast_ids_to_string(
        audit.sample_monetary_units(Staged(spark, source).claims, start, interval)
    )


def billed_amount_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find claims whose billed amount is an outlier for the procedure, such as from a mistyped quantity."""
    return cast_ids_to_string(audit.find_amount_outliers(Staged(spark, source).claims))


def claim_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all claims by descending anomaly score over amounts, codes, charges and timing, with the top reason."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        audit.compute_anomaly_scores(
            staged.claims, staged.delivered_charges, staged.delivered_payments
        )
    )
