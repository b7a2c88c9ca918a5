"""Shared helpers that enrich current claims from other tables without causing join fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
)

from claimtide.functions.dates import days_between
from claimtide.functions.money import zero_if_null
from claimtide.operators.joins import attach
from claimtide.operators.scans import Scan, apply_by_group


def with_denial_history(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Add ``total_denials``, ``has_open_denial``, ``most_recent_denial_date`` and ``has_been_denied``.

    Denials are aggregated to one row per claim first. Both sides are then already partitioned by
    claim, so the join needs no additional shuffle.
    """
    history = denials.groupBy("claim_id").agg(
        count("*").alias("total_denials"),
        bool_or("is_open").alias("has_open_denial"),
        F.max("denial_date").alias("most_recent_denial_date"),
    )
    return claims.join(history, "claim_id", "left").withColumns(
        {
            "total_denials": zero_if_null("total_denials"),
            "has_open_denial": col("has_open_denial").eqNullSafe(True),
            "has_been_denied": isnotnull("total_denials"),
        }
    )


def aggregate_by_claim(
    entries: DataFrame, *aggregations: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Drop exact duplicate ledger entries and aggregate the rest by claim.

    Duplicates share a ``claim_id``, so a single shuffle on that key covers the deduplication, the
    aggregation and the downstream join to claims.
    """

    def aggregate_distinct(df: DataFrame, _: Scan) -> DataFrame:
        return df.distinct().groupBy("claim_id", *by).agg(*aggregations)

    return apply_by_group(
        entries.filter(isnotnull("claim_id")), ["claim_id"], aggregate_distinct
    )


def aggregate_unassigned_entries(
    entries: DataFrame, *aggregations: Column, by: Sequence[str]
) -> DataFrame:
    """Aggregate the distinct entries with a null ``claim_id``, which :func:`aggregate_by_claim` excludes."""
    return entries.filter(isnull("claim_id")).distinct().groupBy(*by).agg(*aggregations)


def with_service_line(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the ``service_line`` of the claim's order, or null if no order matches."""
    return attach(claims, orders.select("order_id", "service_line"), ["order_id"])


def with_authorization(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's ``service_line`` and check the service date against its authorization period.

    ``gap_reason`` is NO_ORDER, NO_APPROVAL, TOO_EARLY, EXPIRED, or null for an authorized service.
    For TOO_EARLY and EXPIRED, ``days_outside`` is the number of days outside the period. An
    authorization with only one date is unbounded on the other side.
    """
    authorizations = orders.select(
        "order_id",
        "service_line",
        struct("auth_start_date", "auth_end_date").alias("approval"),
    )
    auth_start = col("approval.auth_start_date")
    auth_end = col("approval.auth_end_date")
    days_early = days_between("service_date", auth_start)
    days_late = days_between(auth_end, "service_date")
    gap_reason = (
        when(isnull("approval"), "NO_ORDER")
        .when(isnull(coalesce(auth_start, auth_end)), "NO_APPROVAL")
        .when(days_early > 0, "TOO_EARLY")
        .when(days_late > 0, "EXPIRED")
    )
    days_outside = when(days_early > 0, days_early).when(days_late > 0, days_late)
    enriched = attach(claims, authorizations, ["order_id"]).withColumns(
        {"gap_reason": gap_reason, "days_outside": days_outside}
    )
    return enriched.drop("approval")
