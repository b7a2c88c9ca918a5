"""Reconcile claims against their ledgers to find mismatches, overpayments and underpayments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, when

from claimtide.functions.aging import is_not_void
from claimtide.functions.dates import days_between
from claimtide.functions.money import BALANCE_TYPE, TOTAL, zero_if_null, total
from claimtide.operators.joins import with_group_aggregates
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.combined import ADJUSTMENT, CHARGE, PAYMENT, is_entry_type
from claimtide.staging.enrich import aggregate_by_claim

# Maps each claim amount to the ledger entry type that should sum to it.
_ENTRY_TYPE_BY_AMOUNT = {"billed": CHARGE, "paid": PAYMENT, "adjustment": ADJUSTMENT}


def reconcile(
    claims: DataFrame, ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find claims with mismatched or missing ledger entries, and orphaned entries with no matching claim."""
    ledger_totals = aggregate_by_claim(
        ledger.select("entry_kind", "entry_id", "claim_id", "amount"),
        *(
            total("amount", where=is_entry_type(kind)).alias(f"{name}_entries")
            for name, kind in _ENTRY_TYPE_BY_AMOUNT.items()
        ),
    )
    differences = {
        f"{name}_difference": (
            zero_if_null(f"{name}_amount") - zero_if_null(f"{name}_entries")
        ).cast(TOTAL)
        for name in _ENTRY_TYPE_BY_AMOUNT
    }
    finding = (
        when(isnull("is_claim"), "NO_CLAIM")
        .when(isnull("billed_entries"), "NO_ENTRIES")
        .when(greatest(*map(F.abs, differences)) > lit(settings.tolerance), "MISMATCH")
    )
    return (
        claims.withColumn("is_claim", lit(True))
        .join(ledger_totals, "claim_id", "full")
        .withColumns(differences)
        .select("claim_id", "payer_id", finding.alias("finding"), *differences)
        .filter(isnotnull("finding"))
    )


def find_overpayments(
    claims: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find claims with a negative balance and report the credit, amount refunded and refund still due."""
    amount = col("payment_amount")
    # Duplicates cannot affect the latest receipt date, so only the small set of refunds is deduplicated.
    refunds = (
        payments.filter(amount < 0)
        .select("payment_id", "claim_id", (-amount).alias("refund"))
        .distinct()
    )
    receipts = payments.filter(amount > 0).select("claim_id", "posted_date")
    payment_summary = (
        refunds.unionByName(receipts, allowMissingColumns=True)
        .groupBy("claim_id")
        .agg(
            total("refund").alias("refunded"),
            F.max("posted_date").alias("last_receipt_date"),
        )
    )
    credit = -col("outstanding_balance")
    refunded = zero_if_null("refunded")
    return (
        claims.filter(credit > 0)
        .join(payment_summary, "claim_id", "left")
        .select(
            "claim_id",
            "payer_id",
            "patient_id",
            credit.alias("credit_amount"),
            refunded.alias("refunded_amount"),
            greatest(credit - refunded, lit(0)).cast(TOTAL).alias("refund_due"),
            "last_receipt_date",
            days_between("last_receipt_date", settings.as_of).alias("days_held"),
        )
    )


def find_underpayments(
    claims: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find claims with payer payments that total less than the allowed amount minus patient responsibility."""
    remittances = payments.filter(col("payment_source") == "PAYER").select(
        "payment_id", "claim_id", "payment_amount"
    )
    paid_totals = aggregate_by_claim(
        remittances, total("payment_amount").alias("payer_paid")
    )
    expected = (col("allowed_amount") - zero_if_null("patient_responsibility")).cast(
        BALANCE_TYPE
    )
    underpaid = (
        claims.filter(isnotnull("allowed_amount") & is_not_void())
        .select(
            "claim_id", "payer_id", "procedure_code", expected.alias("expected_amount")
        )
        .join(paid_totals, "claim_id")
        .withColumn(
            "shortfall", (col("expected_amount") - col("payer_paid")).cast(TOTAL)
        )
        .filter(col("shortfall") > lit(settings.tolerance))
    )
    return with_group_aggregates(
        underpaid, ["payer_id"], payer_shortfall=total("shortfall")
    )
