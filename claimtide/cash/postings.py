"""Cash aggregates by posting date, posting month and billing cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
    year,
)

from claimtide.functions.dates import month_number, start_of_month
from claimtide.functions.money import TOTAL, zero_if_null, percent, total
from claimtide.operators.intervals import fill_gaps
from claimtide.operators.joins import join_one_to_many
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.enrich import aggregate_by_claim, aggregate_unassigned_entries


def build_cash_mart(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare posted and expected cash (allowed amount less patient responsibility) per posting date and payer."""
    variance = col("variance")
    expected = col("expected_cash")
    return (
        claims.filter(isnotnull("posted_date"))
        .groupBy("posted_date", "payer_id")
        .agg(
            count("*").alias("claim_count"),
            total("paid_amount").alias("cash_posted"),
            total(
                zero_if_null("allowed_amount") - zero_if_null("patient_responsibility")
            ).alias("expected_cash"),
        )
        .withColumn("variance", (col("cash_posted") - expected).cast(TOTAL))
        .withColumn("variance_pct", percent(variance, expected))
        .withColumn(
            "is_flagged",
            F.abs(variance) * 100 > F.abs(expected) * lit(settings.cash_variance_pct),
        )
    )


def build_monthly_close(payments: DataFrame, claim_versions: DataFrame) -> DataFrame:
    """Aggregate receipts and refunds by month, payer and source, with prior-month and year-to-date totals.

    A payment is unapplied if its ``claim_id`` is null or has no match in ``claim_versions``.
    """
    amount = col("payment_amount")
    posted_payments = payments.filter(isnotnull("posted_date")).select(
        "payment_id",
        "claim_id",
        start_of_month("posted_date").alias("posted_month"),
        "payer_id",
        "payment_source",
        amount,
    )
    known_claims = (
        claim_versions.select("claim_id").distinct().withColumn("is_applied", lit(True))
    )
    grain = ["posted_month", "payer_id", "payment_source"]
    aggregates = (
        count("*").alias("payment_count"),
        total(amount, where=amount > 0).alias("receipts"),
        total(amount, where=amount < 0).alias("refunds"),
    )
    net_cash = col("receipts") + col("refunds")
    monthly_totals = (
        aggregate_by_claim(posted_payments, *aggregates, by=grain)
        .join(known_claims, "claim_id", "left")
        .unionByName(
            aggregate_unassigned_entries(posted_payments, *aggregates, by=grain),
            allowMissingColumns=True,
        )
        .groupBy(*grain)
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("receipts").alias("receipts"),
            total("refunds").alias("refunds"),
            total(net_cash).alias("net_cash"),
            total(net_cash, where=isnull("is_applied")).alias("unapplied_cash"),
        )
    )
    partition_cols = ["payer_id", "payment_source"]
    prior_month_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(month_number("posted_month"))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(*partition_cols, year("posted_month")).orderBy(
        "posted_month"
    )
    return monthly_totals.withColumns(
        {
            "prior_month_cash": zero_if_null(
                F.sum("net_cash").over(prior_month_window)
            ).cast(TOTAL),
            "year_to_date_cash": F.sum("net_cash").over(ytd_window).cast(TOTAL),
        }
    )


def compute_cohort_curves(
    claims: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly and cumulative collections for each billing-month cohort.

    Cash posted before the billing month is attributed to the billing month.
    """
    posted_payments = payments.filter(col("posted_date") <= settings.as_of).select(
        "payment_id",
        "claim_id",
        month_number("posted_date").alias("posted"),
        "payment_amount",
    )
    monthly_cash = aggregate_by_claim(
        posted_payments, F.sum("payment_amount").alias("cash"), by=["posted"]
    )
    month_offset = greatest(col("posted") - month_number("billed_date"), lit(0))
    # Emit a billing event at offset zero, so each curve starts there even if no cash was posted that month.
    billing_event = lit(0), when(col("is_first"), col("billed_amount")), lit(None)
    events = stack(lit(2), *billing_event, month_offset, lit(None), col("cash"))
    monthly_totals = (
        join_one_to_many(
            claims.filter(col("billed_date") <= settings.as_of),
            monthly_cash,
            "claim_id",
            "posted",
        )
        .select(
            start_of_month("billed_date").alias("billed_month"),
            events.alias("months_since_billing", "billed", "cash"),
        )
        .groupBy("billed_month", "months_since_billing")
        .agg(total("billed").alias("billed"), total("cash").alias("collected"))
    )
    cohort_window = Window.partitionBy("billed_month")
    curves = monthly_totals.select(
        "billed_month",
        "months_since_billing",
        F.sum("billed").over(cohort_window).cast(TOTAL).alias("cohort_billed"),
        "collected",
        F.sum("collected")
        .over(cohort_window.orderBy("months_since_billing"))
        .cast(TOTAL)
        .alias("cumulative_collected"),
    ).withColumn("collected_pct", percent("cumulative_collected", "cohort_billed"))
    cohort_age = month_number(settings.as_of) - month_number("billed_month")
    return fill_gaps(
        curves,
        ["billed_month"],
        "months_since_billing",
        cohort_age,
        flows=["collected"],
    )
