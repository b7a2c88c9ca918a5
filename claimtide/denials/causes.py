"""Denial root-cause analysis: reason codes, prior claim state, repeat denials and write-offs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimtide.functions.dates import as_date, days_between, start_of_month
from claimtide.functions.money import ratio, total
from claimtide.operators.joins import attach, asof_join
from claimtide.operators.scans import (
    Scan,
    apply_by_group,
    group_sum,
    last_non_null,
    next_row,
    running_sum,
)
from claimtide.operators.versions import first_row_per_key

# Adjustment types that count as write-offs; excludes contractual discounts and corrections.
WRITE_OFF_TYPES = ("DENIAL_WRITE_OFF", "BAD_DEBT", "SMALL_BALANCE")


def summarize_reason_usage(denials: DataFrame, reasons: DataFrame) -> DataFrame:
    """Summarize denials by reason code, reporting unlisted codes and category mismatches against the lookup table."""
    reason_lookup = reasons.select(
        "denial_reason_code",
        lit(True).alias("is_listed"),
        col("description").alias("standard_description"),
        col("denial_category").alias("standard_category"),
    )
    miscategorized_id = when(
        col("denial_category") != col("standard_category"), col("denial_id")
    )
    return (
        attach(denials, reason_lookup, ["denial_reason_code"])
        .fillna({"is_listed": False})
        .groupBy(*reason_lookup.columns)
        .agg(
            count_distinct("denial_id").alias("denial_count"),
            total("denied_amount").alias("denied_amount"),
            count_distinct(miscategorized_id).alias("category_mismatches"),
        )
    )


def compute_reason_transitions(denials: DataFrame) -> DataFrame:
    """Count reason code transitions between consecutive denials of a claim, with the average days between them."""
    order_by = ["denial_date", "denial_id", "denial_reason_code"]

    def with_next_denial(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            df.distinct(), order_by, after=next_row("denial_date", "denial_reason_code")
        )

    events = denials.dropna(subset=["claim_id", "denial_date"]).select(
        "claim_id", *order_by
    )
    transitions = (
        apply_by_group(events, ["claim_id"], with_next_denial)
        .filter(isnotnull("after"))
        .groupBy(
            col("denial_reason_code").alias("previous_reason_code"),
            col("after.denial_reason_code").alias("next_reason_code"),
        )
        .agg(
            count("*").alias("step_count"),
            count_distinct("claim_id").alias("claim_count"),
            avg(days_between("denial_date", "after.denial_date")).alias(
                "avg_days_between"
            ),
        )
    )
    outgoing_count = F.sum("step_count").over(
        Window.partitionBy("previous_reason_code")
    )
    return transitions.withColumn(
        "share_of_previous", ratio("step_count", outgoing_count)
    )


def get_claim_state_before_denial(denials: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each denial with the latest claim version from before the denial date.

    Denials and versions are unioned into one timeline per claim to avoid a many-to-many join.
    """
    state = struct(
        col("updated_at").alias("version_updated_at"),
        "payer_id",
        "claim_status_code",
        "primary_diagnosis_code",
        "outstanding_balance",
    )
    version_events = versions.filter(isnotnull("updated_at")).select(
        "claim_id", col("updated_at").alias("time"), "load_seq", state.alias("state")
    )
    denial_events = denials.select(
        "claim_id", col("denial_date").cast("timestamp_ntz").alias("time"), "denial_id"
    ).dropna()
    is_version = isnull("denial_id").cast("int")

    def with_prior_state(timeline: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            timeline.distinct(),
            ["time", asc_nulls_last("denial_id"), "load_seq"],
            before=last_non_null("state"),
            earlier=running_sum(is_version),
            versions=group_sum(is_version),
        )

    return (
        apply_by_group(
            version_events.unionByName(denial_events, allowMissingColumns=True),
            ["claim_id"],
            with_prior_state,
        )
        .filter(isnotnull("denial_id"))
        .select(
            "denial_id",
            "claim_id",
            as_date("time").alias("denial_date"),
            "before.*",
            (col("versions") - col("earlier")).alias("later_versions"),
        )
    )


def summarize_write_offs_by_cause(
    adjustments: DataFrame, denials: DataFrame
) -> DataFrame:
    """Summarize monthly write-offs by the category of the claim's latest denial on or before the posting date."""
    write_offs = (
        adjustments.filter(
            col("adjustment_type").isin(*WRITE_OFF_TYPES) & isnotnull("posted_date")
        )
        .select(
            "adjustment_id",
            "claim_id",
            "adjustment_type",
            "posted_date",
            "adjustment_amount",
        )
        .distinct()
    )
    last_denial_per_day = first_row_per_key(
        denials.dropna(subset=["claim_id", "denial_date"]),
        ["claim_id", "denial_date"],
        [desc("denial_id"), asc_nulls_last("denial_category")],
    ).select("claim_id", "denial_date", "denial_category")
    return (
        asof_join(
            write_offs,
            date_add("posted_date", 1),
            last_denial_per_day,
            "denial_date",
            ["claim_id"],
        )
        .groupBy(
            start_of_month("posted_date").alias("posted_month"),
            "adjustment_type",
            isnotnull("before").alias("after_denial"),
            col("before.denial_category").alias("denial_category"),
        )
        .agg(
            count("*").alias("adjustment_count"),
            count_distinct("claim_id").alias("claim_count"),
            total("adjustment_amount").alias("written_off"),
        )
    )
