"""Denial rates, first-pass rates and denial drivers for billed claims."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, isnotnull, lit, when

from claimtide.functions.dates import month_number, start_of_month
from claimtide.functions.money import count_as_decimal, percent, ratio
from claimtide.operators.joins import join_one_to_many, with_group_aggregates
from claimtide.staging.enrich import with_denial_history, with_service_line

DRIVER_COLUMNS = (
    "payer_id",
    "procedure_code",
    "primary_diagnosis_code",
    "place_of_service_code",
)


def compute_rates_by_reason(
    claims: DataFrame, denials: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute per-reason and overall denial rates for billed claims by payer and service line."""
    claim_reasons = (
        denials.filter(isnotnull("claim_id"))
        .select("claim_id", "denial_reason_code")
        .distinct()
    )
    billed = join_one_to_many(
        claims.filter(isnotnull("billed_date")),
        claim_reasons,
        "claim_id",
        "denial_reason_code",
    )
    counts = (
        with_service_line(billed, orders)
        .groupBy(
            "payer_id",
            "service_line",
            col("has_detail").alias("is_denied"),
            "denial_reason_code",
        )
        .agg(count("*").alias("denied_claims"), count_if("is_first").alias("claims"))
    )
    payer_line_window = Window.partitionBy("payer_id", "service_line")
    totals = {
        "billed_claims": F.sum("claims").over(payer_line_window),
        "denied_for_any": F.sum(when(col("is_denied"), col("claims"))).over(
            payer_line_window
        ),
    }
    return (
        counts.withColumns(totals)
        .filter("is_denied")
        .select(
            "payer_id",
            "service_line",
            "denial_reason_code",
            "billed_claims",
            "denied_claims",
            percent("denied_claims", "billed_claims").alias("denial_rate_pct"),
            percent("denied_for_any", "billed_claims").alias("any_reason_rate_pct"),
        )
    )


def compute_first_pass_rates(
    claims: DataFrame, denials: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute the percentage of adjudicated claims paid without any denial, by payer and billing month."""
    is_paid = col("paid_amount") > 0
    is_denied = col("has_been_denied")
    monthly_counts = (
        with_denial_history(claims.filter(isnotnull("billed_date")), denials)
        .groupBy("payer_id", start_of_month("billed_date").alias("billed_month"))
        .agg(
            count("*").alias("billed_claims"),
            count_if(is_paid & ~is_denied).alias("first_pass_claims"),
            count_if(is_denied).alias("denied_claims"),
            count_if(is_paid & is_denied).alias("reworked_claims"),
        )
    )
    first_pass = col("first_pass_claims")
    adjudicated = col("first_pass_claims") + col("denied_claims")
    trailing_window = (
        Window.partitionBy("payer_id")
        .orderBy(month_number("billed_month"))
        .rangeBetween(1 - trailing_months, 0)
    )
    return monthly_counts.withColumns(
        {
            "first_pass_pct": percent(first_pass, adjudicated),
            "trailing_pct": percent(
                F.sum(first_pass).over(trailing_window),
                F.sum(adjudicated).over(trailing_window),
            ),
        }
    )


def find_driver_patterns(
    claims: DataFrame,
    denials: DataFrame,
    columns: Sequence[str] = DRIVER_COLUMNS,
    min_claims: int = 20,
    min_lift: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Find value combinations in ``columns`` whose denial rate is at least ``min_lift`` times the overall rate.

    A null in the result is a wildcard. Claims are pre-aggregated by all of the columns, so the cube
    expands only the aggregated rows for each grouping set.
    """
    is_valid_pattern = reduce(
        and_, (isnotnull(name) | (grouping(name) == 1) for name in columns)
    )
    patterns = (
        with_denial_history(claims.filter(isnotnull("billed_date")), denials)
        .groupBy(*columns)
        .agg(count("*").alias("claims"), count_if("has_been_denied").alias("denied"))
        .cube(*columns)
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("denied").alias("denied_claims"),
            is_valid_pattern.alias("usable"),
        )
        .filter(
            col("usable")
            & (col("claim_count") >= min_claims)
            & (col("denied_claims") > 0)
        )
    )
    # The cube's grand total row covers every claim, so the maximum counts are the overall totals.
    with_totals = with_group_aggregates(
        patterns, [], all_claims=F.max("claim_count"), all_denied=F.max("denied_claims")
    )
    observed = count_as_decimal("denied_claims") * count_as_decimal("all_claims")
    expected = count_as_decimal("claim_count") * count_as_decimal("all_denied")
    return with_totals.filter(observed >= expected * lit(min_lift)).select(
        *columns,
        "claim_count",
        "denied_claims",
        ratio("denied_claims", "claim_count").alias("denial_rate"),
        ratio(observed, expected).alias("lift"),
    )
