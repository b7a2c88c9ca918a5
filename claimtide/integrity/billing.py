"""Billing checks for duplicate claims, billing lag, authorization gaps and unbilled therapies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from claimtide.clinical.therapy import get_covered_ranges
from claimtide.functions.aging import is_not_void
from claimtide.functions.dates import (
    days_between,
    days_inclusive,
    elapsed_days,
    start_of_month,
)
from claimtide.functions.money import ratio, total
from claimtide.operators.joins import attach, asof_join
from claimtide.session import materialize
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.enrich import (
    with_authorization,
    with_denial_history,
    with_service_line,
)

# Claims that match on these columns bill the same service.
DUPLICATE_KEY_COLUMNS = (
    "patient_id",
    "service_date",
    "procedure_code",
    "billed_amount",
)


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Find duplicate claims and pair each with the earliest billed claim for the same service."""
    candidates = materialize(
        claims.filter(is_not_void())
        .dropna(subset=DUPLICATE_KEY_COLUMNS)
        .select(
            "claim_id",
            *DUPLICATE_KEY_COLUMNS,
            "billed_date",
            (col("paid_amount") > 0).eqNullSafe(True).alias("is_paid")
        )
    )
    sort_key = struct(
        isnull("billed_date").alias("unbilled"), "billed_date", "claim_id", "is_paid"
    )
    duplicate_groups = (
        candidates.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(F.min(sort_key).alias("original"), count("*").alias("set_size"))
        .filter(col("set_size") > 1)
    )
    return (
        attach(candidates, duplicate_groups, DUPLICATE_KEY_COLUMNS, "inner")
        .filter(col("claim_id") != col("original.claim_id"))
        .select(
            "claim_id",
            col("original.claim_id").alias("original_claim_id"),
            "patient_id",
            "service_date",
            "billed_amount",
            "set_size",
            days_between("original.billed_date", "billed_date").alias(
                "days_after_original"
            ),
            (col("is_paid") & col("original.is_paid")).alias("both_paid"),
        )
    )


def summarize_billing_lag(
    claims: DataFrame, orders: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Summarize unbilled claims and billing lag by service month and service line."""
    eligible_claims = claims.filter(isnotnull("service_date") & is_not_void())
    lag = col("lag")
    is_unbilled = isnull("billed_date")
    lag_histogram = (
        with_service_line(eligible_claims, orders)
        .withColumns(
            {
                "service_month": start_of_month("service_date"),
                "lag": elapsed_days("service_date", "billed_date"),
            }
        )
        .groupBy("service_month", "service_line", "lag")
        .agg(
            count("*").alias("claims"),
            count(lag).alias("lags"),
            count_if(lag > late_after_days).alias("late"),
            count_if(is_unbilled).alias("unbilled"),
            total("billed_amount", where=is_unbilled).alias("amount"),
        )
    )
    window = Window.partitionBy("service_month", "service_line")
    reaches_p90 = (
        F.sum("lags").over(window.orderBy("lag")) * 10 >= F.sum("lags").over(window) * 9
    )
    return (
        lag_histogram.withColumn("high_lag", when(reaches_p90, lag))
        .groupBy("service_month", "service_line")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("unbilled").alias("unbilled_claims"),
            total("amount").alias("unbilled_amount"),
            F.sum("late").alias("late_claims"),
            ratio(F.sum(lag * col("lags")), F.sum("lags")).alias("avg_lag_days"),
            F.min("high_lag").alias("p90_lag_days"),
        )
    )


def find_unauthorized_claims(
    claims: DataFrame, orders: DataFrame, denials: DataFrame
) -> DataFrame:
    """Find claims not covered by an authorization and flag those with an authorization denial."""
    eligible_claims = claims.filter(isnotnull("service_date") & is_not_void())
    enriched = with_denial_history(
        eligible_claims, denials.filter(col("denial_category") == "AUTHORIZATION")
    )
    return (
        with_authorization(enriched, orders)
        .filter(isnotnull("gap_reason"))
        .select(
            "claim_id",
            "payer_id",
            "order_id",
            "gap_reason",
            "days_outside",
            "billed_amount",
            col("has_been_denied").alias("denied_for_authorization"),
        )
    )


def find_unbilled_therapies(
    therapies: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find therapies during which the patient has no claim, and report the previous claimed service date.

    Only the patient's first service date on or after the therapy start matters, so an as-of join
    compares each therapy with one date instead of all the patient's claims.
    """
    service_dates = (
        claims.filter(is_not_void())
        .select("patient_id", "service_date")
        .dropna()
        .distinct()
    )
    covered_ranges = get_covered_ranges(therapies, settings)
    return (
        asof_join(
            covered_ranges,
            col("first_day"),
            service_dates,
            "service_date",
            ["patient_id"],
        )
        .filter(isnull("after") | (col("after.service_date") > col("last_day")))
        .select(
            "therapy_id",
            "patient_id",
            "service_line",
            col("first_day").alias("start_date"),
            "last_day",
            days_inclusive("first_day", "last_day").alias("covered_days"),
            col("before.service_date").alias("previous_service_date"),
        )
    )
