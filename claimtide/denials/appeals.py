"""Appeal prioritization and outcome reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    isnull,
    lit,
)

from claimtide.functions.aging import has_reportable_balance
from claimtide.functions.dates import days_between, elapsed_days
from claimtide.functions.money import percent, total
from claimtide.operators.joins import attach
from claimtide.operators.scans import row_number, scan_global
from claimtide.settings import DEFAULTS, Settings


def get_appealable_denials(
    denials: DataFrame,
    reasons: DataFrame,
    settings: Settings = DEFAULTS,
    default_window_days: int = 90,
) -> DataFrame:
    """Return unresolved, unappealed denials whose ``deadline`` has not passed."""
    unappealed = denials.filter(
        isnull("resolved_date") & (col("appeal_status") == "NOT_APPEALED")
    )
    window_days = coalesce("appeal_window_days", lit(default_window_days))
    return (
        attach(
            unappealed,
            reasons.select("denial_reason_code", "appeal_window_days"),
            ["denial_reason_code"],
        )
        .select(
            "denial_id",
            "claim_id",
            date_add("denial_date", window_days).alias("deadline"),
        )
        .filter(col("deadline") >= settings.as_of)
    )


def build_appeal_worklist(
    appealable: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank claims with a reportable balance and an appealable denial by earliest deadline, then largest balance."""
    deadlines = appealable.groupBy("claim_id").agg(
        count_distinct("denial_id").alias("denial_count"),
        F.min("deadline").alias("appeal_deadline"),
    )
    appealable_claims = (
        claims.filter(has_reportable_balance(settings))
        .select("claim_id", "payer_id", "outstanding_balance")
        .join(deadlines, "claim_id")
        .withColumn("days_left", days_between(settings.as_of, "appeal_deadline"))
    )
    return scan_global(
        appealable_claims,
        ["appeal_deadline", desc("outstanding_balance"), "claim_id"],
        priority=row_number(),
    )


def summarize_appeal_outcomes(denials: DataFrame) -> DataFrame:
    """Summarize appeal rates, overturn rates, amounts and turnaround times by payer and denial category."""
    pending, upheld, overturned = (
        count_if(col("appeal_status") == status)
        for status in ("PENDING", "UPHELD", "OVERTURNED")
    )
    return denials.groupBy("payer_id", "denial_category").agg(
        count("*").alias("denial_rows"),
        pending.alias("pending"),
        upheld.alias("upheld"),
        overturned.alias("overturned"),
        percent(pending + upheld + overturned, count("*")).alias("appeal_rate_pct"),
        percent(overturned, upheld + overturned).alias("overturn_rate_pct"),
        total("appeal_amount").alias("appeal_amount"),
        total("recovered_amount").alias("recovered_amount"),
        avg(elapsed_days("denial_date", "appeal_date")).alias("avg_days_to_appeal"),
        avg(elapsed_days("appeal_date", "resolved_date")).alias("avg_days_to_decision"),
    )
