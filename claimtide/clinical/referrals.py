"""Referral conversion metrics, order renewal chains and expiring authorizations.

Child tables are pre-aggregated to one row per parent before joining, so all joins are one-to-one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, median

from claimtide.functions.dates import days_between, elapsed_days, start_of_month
from claimtide.functions.money import percent, total
from claimtide.operators.graphs import find_roots
from claimtide.operators.joins import attach
from claimtide.settings import DEFAULTS, Settings


def compute_time_to_start(
    referrals: DataFrame, orders: DataFrame, therapies: DataFrame
) -> DataFrame:
    """Summarize days from referral to first therapy by referral month and service line.

    Referrals received after therapy started are counted as backdated and excluded from the duration metrics.
    """
    start_dates = (
        orders.join(_get_first_start_dates(therapies), "order_id")
        .groupBy("referral_id")
        .agg(F.min("started").alias("started"))
    )
    days_to_start = elapsed_days("received_at", "started")
    return (
        referrals.filter(isnotnull("received_at"))
        .join(start_dates, "referral_id", "left")
        .groupBy(start_of_month("received_at").alias("referral_month"), "service_line")
        .agg(
            count("*").alias("referral_count"),
            count(days_to_start).alias("started_count"),
            count_if(days_between("received_at", "started") < 0).alias(
                "backdated_count"
            ),
            avg(days_to_start).alias("avg_days_to_start"),
            median(days_to_start).alias("median_days_to_start"),
            F.max(days_to_start).alias("max_days_to_start"),
        )
    )


def build_source_funnel(
    referrals: DataFrame, orders: DataFrame, therapies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the referral count at each funnel stage and the total paid amount per referral source."""
    billing = claims.groupBy("order_id").agg(
        F.min("billed_date").alias("billed"), total("paid_amount").alias("paid")
    )
    referral_stages = (
        orders.join(_get_first_start_dates(therapies), "order_id", "left")
        .join(billing, "order_id", "left")
        .groupBy("referral_id")
        .agg(
            count("*").alias("ordered"),
            F.min("started").alias("started"),
            F.min("billed").alias("billed"),
            total("paid").alias("paid"),
        )
    )
    return (
        referrals.join(referral_stages, "referral_id", "left")
        .groupBy("source_id")
        .agg(
            count("*").alias("referral_count"),
            count_if(col("referral_status") == "ACCEPTED").alias("accepted"),
            *(count(stage).alias(stage) for stage in ("ordered", "started", "billed")),
            total("paid").alias("paid_amount"),
        )
        .withColumn("start_rate_pct", percent("started", "referral_count"))
    )


def resolve_renewal_chains(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each order with the root order, order count and billed total of its renewal chain.

    Orders whose renewal chain contains a cycle have no root and are flagged ``is_looped``.
    """
    edges = orders.select(
        col("order_id").alias("node"), col("previous_order_id").alias("parent")
    )
    order_roots = find_roots(edges).toDF("order_id", "root_order_id", "renewal_number")
    billing = claims.groupBy("order_id").agg(total("billed_amount").alias("billed"))
    chain_totals = (
        order_roots.filter(isnotnull("root_order_id"))
        .join(billing, "order_id", "left")
        .groupBy("root_order_id")
        .agg(count("*").alias("chain_orders"), total("billed").alias("chain_billed"))
    )
    return attach(order_roots, chain_totals, ["root_order_id"]).withColumn(
        "is_looped", isnull("root_order_id")
    )


def find_expiring_orders(
    orders: DataFrame,
    therapies: DataFrame,
    settings: Settings = DEFAULTS,
    notice_days: int = 14,
) -> DataFrame:
    """Return active, unrenewed orders with ongoing therapy whose authorization expires within ``notice_days``.

    ``days_left`` is negative if the authorization has already expired. Cancelled and self-referencing
    orders do not count as renewals.
    """
    is_ongoing = (col("start_date") <= settings.as_of) & (
        isnull("end_date") | (col("end_date") > settings.as_of)
    )
    ongoing_counts = (
        therapies.filter(is_ongoing)
        .groupBy("order_id")
        .agg(count("*").alias("running_therapies"))
    )
    status = col("order_status")
    renewals = orders.filter(
        ~status.eqNullSafe("CANCELLED") & (col("previous_order_id") != col("order_id"))
    )
    renewed_ids = renewals.select(col("previous_order_id").alias("order_id"))
    days_left = days_between(settings.as_of, "auth_end_date")
    return (
        orders.filter((status == "ACTIVE") & (days_left <= notice_days))
        .select(
            "order_id",
            "patient_id",
            "service_line",
            "auth_end_date",
            days_left.alias("days_left"),
        )
        .join(ongoing_counts, "order_id")
        .join(renewed_ids.distinct(), "order_id", "left_anti")
    )


def _get_first_start_dates(therapies: DataFrame) -> DataFrame:
    return therapies.groupBy("order_id").agg(F.min("start_date").alias("started"))
