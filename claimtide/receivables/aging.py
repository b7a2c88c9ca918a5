"""AR aging for current claims and summaries for the weekly finance review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from claimtide.functions import aging
from claimtide.functions.codes import surrogate_key
from claimtide.functions.money import TOTAL, rounded_percent, rounded_ratio, total
from claimtide.operators.joins import attach, with_group_aggregates
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.enrich import with_denial_history

AGING_GRAIN = ("payer_id", "ar_aging_bucket")

_PERCENT_TYPE = "decimal(5,2)"


def age_claims(
    claims: DataFrame, denials: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return claims with a reportable balance, enriched with age, aging bucket, denial history and status flags.

    ``claims`` must contain only the latest versions. Filtering on balance before deduplication
    would retain a stale version of a claim that has since been paid.
    """
    aged_claims = claims.filter(aging.has_reportable_balance(settings)).withColumn(
        "days_outstanding", aging.days_outstanding(settings.as_of)
    )
    return with_denial_history(aged_claims, denials).withColumns(
        {
            "ar_aging_bucket": aging.bucket_label(
                "days_outstanding", settings.bucket_bounds
            ),
            "ar_aging_bucket_order": aging.bucket_order(
                "days_outstanding", settings.bucket_bounds
            ),
            "is_paid": col("claim_status_code").eqNullSafe("PAID"),
            "is_open_ar": aging.is_collectable(),
        }
    )


def build_aged_claim_details(aged_claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Build the claim-level aging report for collectors, including patient name and date of birth."""
    return attach(
        aged_claims,
        patients.select("patient_id", "patient_name", "date_of_birth"),
        ["patient_id"],
    ).select(
        "claim_id",
        "patient_id",
        "payer_id",
        "order_id",
        "patient_name",
        "date_of_birth",
        "service_date",
        "billed_date",
        "paid_date",
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "adjustment_amount",
        "outstanding_balance",
        "payer_name",
        "payer_type",
        "plan_name",
        "claim_status_code",
        "primary_diagnosis_code",
        "procedure_code",
        "days_outstanding",
        "ar_aging_bucket",
        "ar_aging_bucket_order",
        "total_denials",
        "has_open_denial",
        "most_recent_denial_date",
        "has_been_denied",
        "is_paid",
        "is_open_ar",
    )


def aggregate_aging(
    claims: DataFrame, denials: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open receivables by payer and aging bucket, and add the payer total.

    A payer with multiple names or types gets a row for each, with one total across them.
    """
    balance = col("outstanding_balance")
    return (
        age_claims(claims, denials.filter("is_open"), settings)
        .filter("is_open_ar")
        .groupBy(
            "payer_id",
            "payer_name",
            "payer_type",
            "ar_aging_bucket",
            "ar_aging_bucket_order",
        )
        .agg(
            count("*").alias("claim_count"),
            count_distinct("patient_id").alias("patient_count"),
            total(balance).alias("outstanding_balance"),
            F.sum("billed_amount").cast(TOTAL).alias("total_billed"),
            count_if("has_open_denial").alias("claims_with_open_denial"),
            total(balance, where="has_open_denial").alias("balance_with_open_denial"),
        )
        .withColumn("payer_total_ar", _payer_total())
    )


def _payer_total(amount_column: str = "outstanding_balance") -> Column:
    return F.sum(amount_column).over(Window.partitionBy("payer_id")).cast(TOTAL)


def build_aging_mart(
    claims: DataFrame, denials: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extend :func:`aggregate_aging` with each row's percentage of payer AR and total AR."""
    balance = col("outstanding_balance")
    return with_group_aggregates(
        aggregate_aging(claims, denials, settings), [], grand_total_ar=total(balance)
    ).select(
        surrogate_key(*AGING_GRAIN).alias("aging_id"),
        "payer_id",
        "payer_name",
        "payer_type",
        "ar_aging_bucket",
        "ar_aging_bucket_order",
        "claim_count",
        "patient_count",
        "outstanding_balance",
        rounded_ratio(balance, "claim_count").alias("avg_balance_per_claim"),
        "total_billed",
        "payer_total_ar",
        "grand_total_ar",
        rounded_percent(balance, "payer_total_ar")
        .cast(_PERCENT_TYPE)
        .alias("pct_of_payer_ar"),
        rounded_percent(balance, "grand_total_ar")
        .cast(_PERCENT_TYPE)
        .alias("pct_of_total_ar"),
        "claims_with_open_denial",
        "balance_with_open_denial",
        rounded_percent("claims_with_open_denial", "claim_count")
        .cast(_PERCENT_TYPE)
        .alias("open_denial_rate_pct"),
    )


def review_bucket_conditions(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Map each bucket column of the review sheet to its filter condition."""
    age = aging.days_outstanding(settings.as_of)
    bounds = settings.bucket_bounds
    bounded_buckets = {
        f"bucket_{lower}_{upper}": age.between(lower, upper)
        for lower, upper in aging.bucket_ranges(bounds)
    }
    return {**bounded_buckets, f"bucket_{bounds[-1]}_plus": age > bounds[-1]}


def build_review_sheet(
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = ("payer_name",),
) -> DataFrame:
    """Pivot balances into one column per aging bucket plus a total, regardless of claim status.

    Unlike in the mart, a claim with a null or negative age counts toward the total but not toward any bucket.
    """
    bucket_totals = [
        total("outstanding_balance", where=condition).alias(name)
        for name, condition in review_bucket_conditions(settings).items()
    ]
    reportable_claims = claims.filter(aging.has_reportable_balance(settings))
    return reportable_claims.groupBy(*by).agg(
        *bucket_totals, total("outstanding_balance").alias("total_ar")
    )


def collect_bucket_totals(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bucket amount (``in_bucket``) with the payer total (``reported``), per ``model`` and payer.

    The models are the aging mart and the review sheet. Both are computed in a single pass over the claims.
    """
    balance = "outstanding_balance"
    bucket_totals = (
        claims.filter(aging.has_reportable_balance(settings))
        .groupBy(
            "payer_id",
            aging.bucket_label(
                aging.days_outstanding(settings.as_of), settings.bucket_bounds
            ),
        )
        .agg(
            F.sum(when(aging.is_collectable(), col(balance))).alias(balance),
            sum(
                total(balance, where=condition)
                for condition in review_bucket_conditions(settings).values()
            ).alias("on_sheet"),
            total(balance).alias("any_status"),
        )
        .withColumns(
            {"mart_total": _payer_total(), "sheet_total": _payer_total("any_status")}
        )
    )
    mart_columns = lit("mart_ar_aging"), col(balance).cast(TOTAL), col("mart_total")
    sheet_columns = (
        lit("ar_aging_pivot"),
        col("on_sheet").cast(TOTAL),
        col("sheet_total"),
    )
    stacked_columns = stack(lit(2), *mart_columns, *sheet_columns).alias(
        "model", "in_bucket", "reported"
    )
    return bucket_totals.select("payer_id", stacked_columns).filter(
        isnotnull("in_bucket")
    )


def compare_aging_by_basis(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open receivables by payer and bucket under two aging bases.

    TO_PAYMENT stops aging a claim at a partial payment, while TO_AS_OF ages it through the as-of
    date. The difference shows how much partial payments understate the age of receivables.
    """
    days_to_as_of = aging.days_outstanding(settings.as_of, paid=None)
    days_to_payment = aging.days_outstanding(settings.as_of)
    ages = stack(
        lit(2), lit("TO_AS_OF"), days_to_as_of, lit("TO_PAYMENT"), days_to_payment
    )
    return (
        claims.filter(aging.is_open_receivable(settings))
        .select("payer_id", "outstanding_balance", ages.alias("basis", "age"))
        .groupBy(
            "basis",
            "payer_id",
            aging.bucket_label("age", settings.bucket_bounds).alias("bucket"),
            aging.bucket_order("age", settings.bucket_bounds).alias("bucket_order"),
        )
        .agg(
            count("*").alias("claim_count"),
            total("outstanding_balance").alias("outstanding_balance"),
        )
    )


def build_exclusion_bridge(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all claims by payer and reason for inclusion in or exclusion from the aging mart."""
    disposition = (
        when(col("outstanding_balance") < 0, "CREDIT")
        .when(
            col("outstanding_balance") <= lit(max(settings.min_balance, 0)), "SETTLED"
        )
        .when(isnull("claim_status_code"), "NO_STATUS")
        .when(col("claim_status_code").isin(*aging.CLOSED_STATUSES), "CLOSED")
        .when(isnull("billed_date"), "NO_BILLED_DATE")
        .when(aging.days_outstanding(settings.as_of) < 0, "NEGATIVE_AGE")
        .otherwise("AGED")
    )
    in_mart = aging.is_open_receivable(settings)
    return claims.groupBy(
        "payer_id", disposition.alias("disposition"), in_mart.alias("in_mart")
    ).agg(
        count("*").alias("claim_count"), total("outstanding_balance").alias("balance")
    )
