"""Denial time series: the monthly mart, weekly trends, spike alerts and the daily backlog."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    sha2,
    sqrt,
    stack,
    unix_date,
    when,
)

from claimtide.functions.codes import surrogate_key
from claimtide.functions.dates import days_between, start_of_month, start_of_week
from claimtide.functions.money import (
    TOTAL,
    count_as_decimal,
    zero_if_null,
    ratio,
    rounded_percent,
    total,
)
from claimtide.operators.intervals import fill_gaps
from claimtide.operators.joins import attach
from claimtide.operators.scans import running_sum, scan_groups
from claimtide.session import materialize_as_parquet
from claimtide.settings import DEFAULTS, Settings

DENIAL_GRAIN = ("denial_month", "payer_id", "denial_reason_code")

_GROUP_DETAIL_COLUMNS = (
    "payer_name",
    "payer_type",
    "denial_reason_code",
    "denial_reason_description",
    "denial_category",
)


def filter_recent_denials(
    denials: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter denials to the lookback period. There is no upper bound, so future-dated denials are included."""
    return denials.filter(col("denial_date") >= settings.lookback_start)


def aggregate_denials(
    denials: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate recent denials by month, payer and reason, with one row per variant of their descriptive columns.

    The payer comes from the claim, so denials with no matching claim are grouped under a null payer.
    Amounts and flags include duplicate rows, while ``denial_count`` counts distinct IDs. Descriptions can
    be very long, so they are hashed for the aggregation and joined back afterwards.
    """
    claim_payers = claims.select("claim_id", "payer_id", "payer_name", "payer_type")
    recent = filter_recent_denials(denials, settings)
    description_col = "denial_reason_description"
    description_hash = sha2(description_col, 256)
    descriptions = (
        recent.select(description_col)
        .distinct()
        .select(
            col(description_col).alias("text"), description_hash.alias(description_col)
        )
    )
    aggregated = (
        attach(
            recent.drop("payer_id").withColumn(description_col, description_hash),
            claim_payers,
            ["claim_id"],
        )
        .groupBy(
            start_of_month("denial_date").alias("denial_month"),
            "payer_id",
            *_GROUP_DETAIL_COLUMNS,
        )
        .agg(
            count_distinct("denial_id").alias("denial_count"),
            count_distinct("claim_id").alias("affected_claims"),
            count_distinct("patient_id").alias("affected_patients"),
            F.sum("denied_amount").cast(TOTAL).alias("total_denied_amount"),
            ratio(F.sum("denied_amount"), F.count("denied_amount")).alias(
                "avg_denied_amount"
            ),
            F.sum("recovered_amount").cast(TOTAL).alias("total_recovered_amount"),
            count_if("is_recovered").alias("recovered_count"),
            count_if("is_open").alias("open_count"),
            _mean_days_to_resolve(),
        )
    )
    return (
        attach(aggregated, descriptions, [description_col])
        .withColumn(description_col, col("text"))
        .drop("text")
    )


def build_denial_mart(
    denials: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extend :func:`aggregate_denials` with recovery rates and each payer's cumulative denied amount.

    Ties within a month are broken by the remaining grouping columns to keep the running total deterministic.
    Descriptions are free text, so the number of rows per payer is unbounded.
    """
    aggregated = materialize_as_parquet(aggregate_denials(denials, claims, settings))
    order_by = ["denial_month", *_GROUP_DETAIL_COLUMNS]
    return scan_groups(
        aggregated, ["payer_id"], order_by, so_far=running_sum("total_denied_amount")
    ).select(
        surrogate_key(*DENIAL_GRAIN).alias("denial_summary_id"),
        *aggregated.drop("avg_days_to_resolve").columns,
        rounded_percent("recovered_count", "denial_count").alias("recovery_rate_pct"),
        rounded_percent("total_recovered_amount", "total_denied_amount").alias(
            "recovery_dollar_rate_pct"
        ),
        "avg_days_to_resolve",
        col("so_far").cast(TOTAL).alias("cumulative_denied_by_payer"),
    )


def compute_weekly_trend(
    denials: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate recent denials by week and claim payer, with the prior week's count and cumulative denied amount."""
    claim_payers = claims.select("claim_id", "payer_id")
    weekly_totals = (
        attach(
            filter_recent_denials(denials, settings).drop("payer_id"),
            claim_payers,
            ["claim_id"],
        )
        .groupBy("payer_id", start_of_week("denial_date").alias("denial_week"))
        .agg(
            count_distinct("denial_id").alias("denial_count"),
            total("denied_amount").alias("denied_amount"),
            _mean_days_to_resolve(),
        )
    )
    return weekly_totals.select(
        "payer_id",
        "denial_week",
        "denial_count",
        zero_if_null(F.sum("denial_count").over(_prior_weeks_window(1))).alias(
            "previous_week_count"
        ),
        "denied_amount",
        F.sum("denied_amount")
        .over(_payer_week_window())
        .cast(TOTAL)
        .alias("cumulative_denied"),
        "avg_days_to_resolve",
    )


def detect_spikes(
    denials: DataFrame,
    settings: Settings = DEFAULTS,
    baseline_weeks: int = 8,
    z_threshold: int = 3,
    min_denials: int = 3,
) -> DataFrame:
    """Flag weekly denial counts more than ``z_threshold`` standard deviations above the payer's trailing mean.

    Weeks without denials count as zero. The comparison is rearranged to use integer arithmetic, so
    rounding error cannot affect a count exactly at the threshold.
    """
    weekly_counts = (
        denials.filter(isnotnull("payer_id") & (col("denial_date") <= settings.as_of))
        .groupBy("payer_id", start_of_week("denial_date").alias("denial_week"))
        .agg(count_distinct("denial_id").alias("denial_count"))
    )
    count = count_as_decimal("denial_count")
    baseline_window = _prior_weeks_window(baseline_weeks)
    baseline_sums = {
        "counts": count_as_decimal(zero_if_null(F.sum(count).over(baseline_window))),
        "squares": zero_if_null(F.sum(count * count).over(baseline_window)),
    }
    scaled_deviation = count * baseline_weeks - col("counts")
    scaled_variance = col("squares") * baseline_weeks - col("counts") * col("counts")
    return weekly_counts.withColumns(baseline_sums).select(
        *weekly_counts.columns,
        ratio("counts", lit(baseline_weeks)).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_weeks).alias("baseline_stddev"),
        (
            (count >= min_denials)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        ).alias("is_spike"),
    )


def compute_daily_backlog(
    denials: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each category's daily backlog of unresolved denials, from its first denial through the as-of date.

    Each denial is modeled as an open event and a close event, so the cost does not depend on
    how long denials stay open.
    """
    deduplicated = (
        denials.filter(col("denial_date") <= settings.as_of)
        .groupBy("denial_id", "denial_category")
        .agg(
            F.min("denial_date").alias("opened_on"),
            F.max("resolved_date").alias("resolved_on"),
            F.max("denied_amount").alias("amount"),
        )
    )
    closed_on = when(isnotnull("resolved_on"), greatest("opened_on", "resolved_on"))
    events = stack(lit(2), col("opened_on"), lit(1), closed_on, lit(-1))
    daily_deltas = (
        deduplicated.select(
            "denial_category", "amount", events.alias("backlog_date", "step")
        )
        .filter(isnotnull("backlog_date"))
        .groupBy("denial_category", "backlog_date")
        .agg(
            count_if(col("step") > 0).alias("opened"),
            count_if(col("step") < 0).alias("resolved"),
            total(col("amount") * col("step")).alias("amount"),
        )
    )
    running_window = Window.partitionBy("denial_category").orderBy("backlog_date")
    running_totals = daily_deltas.select(
        "denial_category",
        "backlog_date",
        "opened",
        "resolved",
        F.sum(col("opened") - col("resolved")).over(running_window).alias("backlog"),
        F.sum("amount").over(running_window).cast(TOTAL).alias("backlog_amount"),
    )
    return fill_gaps(
        running_totals,
        ["denial_category"],
        "backlog_date",
        lit(settings.as_of),
        flows=["opened", "resolved"],
    )


def _mean_days_to_resolve() -> Column:
    return avg(days_between("denial_date", "resolved_date")).alias(
        "avg_days_to_resolve"
    )


def _payer_week_window() -> WindowSpec:
    return Window.partitionBy("payer_id").orderBy(unix_date("denial_week"))


def _prior_weeks_window(num_weeks: int) -> WindowSpec:
    return _payer_week_window().rangeBetween(-7 * num_weeks, -7)
