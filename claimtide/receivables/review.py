"""Reports on open receivables for collectors and executives."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    when,
)

from claimtide.functions.aging import days_outstanding, is_not_void, is_open_receivable
from claimtide.functions.money import TOTAL, zero_if_null, percent, ratio, total
from claimtide.operators.graphs import collect_ancestors
from claimtide.operators.joins import attach, with_group_aggregates
from claimtide.operators.scans import group_sum, row_number, running_sum, scan_global
from claimtide.operators.versions import top_n_per_key
from claimtide.receivables.aging import age_claims
from claimtide.session import materialize
from claimtide.settings import DEFAULTS, Settings

# These values are fixed because they appear in output column names.
_OVERDUE_DAYS = 90
_BILLING_LOOKBACK_DAYS = 90
_TOP_SHARE_PCT = 80


def build_review_worklist(
    claims: DataFrame,
    denials: DataFrame,
    settings: Settings = DEFAULTS,
    per_payer: int = 25,
) -> DataFrame:
    """Return each payer's top open claims, ranking those with an open denial first, then by descending balance."""
    receivables = materialize(
        age_claims(claims, denials.filter("is_open"), settings)
        .filter("is_open_ar")
        .select(
            "payer_id",
            "claim_id",
            "outstanding_balance",
            "days_outstanding",
            "has_open_denial",
        )
    )
    priority_order = [
        desc("has_open_denial"),
        desc("outstanding_balance"),
        asc("claim_id"),
    ]
    top_claims = top_n_per_key(
        receivables, ["payer_id"], priority_order, per_payer, "review_rank"
    )
    open_claim_counts = receivables.groupBy("payer_id").agg(
        count("*").alias("payer_open_claims")
    )
    return attach(top_claims, open_claim_counts, ["payer_id"]).select(
        "payer_id",
        "review_rank",
        "claim_id",
        "outstanding_balance",
        "days_outstanding",
        "has_open_denial",
        "payer_open_claims",
    )


def build_executive_rollup(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open receivables by plan, with subtotals by payer and payer type and a grand total."""
    balance = col("outstanding_balance")
    age = col("age")
    upper_levels = when(grouping("payer_type") == 1, "TOTAL").when(
        grouping("payer_id") == 1, "TYPE"
    )
    rollup_level = upper_levels.when(grouping("plan_name") == 1, "PAYER").otherwise(
        "PLAN"
    )
    summary = (
        claims.filter(is_open_receivable(settings))
        .withColumn("age", days_outstanding(settings.as_of))
        .rollup("payer_type", "payer_id", "plan_name")
        .agg(
            count("*").alias("claim_count"),
            count_distinct("patient_id").alias("patient_count"),
            total(balance).alias("outstanding_balance"),
            total(balance, where=age > _OVERDUE_DAYS).alias("balance_over_90"),
            ratio(
                F.sum(when(age >= 0, balance * age)), total(balance, where=age >= 0)
            ).alias("weighted_age_days"),
            rollup_level.alias("rollup_level"),
        )
    )
    return summary.select("rollup_level", *summary.columns[:-1])


def compute_days_in_ar(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Divide open receivables by average daily billing over the last 90 days, per payer and overall."""
    is_recent = col("billed_date").between(
        settings.as_of - timedelta(days=_BILLING_LOOKBACK_DAYS - 1), settings.as_of
    )
    payer_totals = claims.groupBy("payer_id").agg(
        total("outstanding_balance", where=is_open_receivable(settings)).alias(
            "open_ar"
        ),
        total("billed_amount", where=is_recent & is_not_void()).alias(
            "billed_last_90_days"
        ),
    )
    open_ar = col("open_ar")
    billed = col("billed_last_90_days")
    payer_days, overall_days = (
        when(billing > 0, ratio(receivables, billing) * _BILLING_LOOKBACK_DAYS)
        for receivables, billing in ((open_ar, billed), (F.sum(open_ar), F.sum(billed)))
    )
    return with_group_aggregates(
        payer_totals.withColumn("days_in_ar", payer_days),
        [],
        overall_days_in_ar=overall_days,
    )


def compute_account_concentration(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank patient accounts by open balance and flag those that make up the top 80 percent of the total."""
    balance = col("outstanding_balance")
    accounts = (
        claims.filter(is_open_receivable(settings) & isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(
            count("*").alias("open_claims"), total(balance).alias("outstanding_balance")
        )
    )
    ranked = scan_global(
        accounts,
        [balance.desc(), "patient_id"],
        account_rank=row_number(),
        cumulative=running_sum(balance),
        overall=group_sum(balance),
    )
    cumulative_balance = col("cumulative").cast(TOTAL)
    total_balance = col("overall").cast(TOTAL)
    return ranked.select(
        *accounts.columns,
        "account_rank",
        cumulative_balance.alias("cumulative_balance"),
        percent(cumulative_balance, total_balance).alias("cumulative_pct"),
        ((cumulative_balance - balance) * 100 < total_balance * _TOP_SHARE_PCT).alias(
            "in_top_80"
        ),
    )


def build_diagnosis_rollup(
    claims: DataFrame, icd_codes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up open receivables for each code in ``icd_codes`` and its descendants, from leaf codes to chapters.

    Claims are pre-aggregated by code and patient before being exploded to the code's ancestors.
    """
    hierarchy = collect_ancestors(
        icd_codes.select(
            col("icd_code").alias("node"), col("parent_code").alias("parent")
        )
    )
    code_patient_totals = (
        claims.filter(is_open_receivable(settings))
        .groupBy(col("primary_diagnosis_code").alias("node"), "patient_id")
        .agg(count("*").alias("claims"), total("outstanding_balance").alias("balance"))
    )
    totals = (
        attach(code_patient_totals, hierarchy, ["node"], "inner")
        .withColumn("icd_code", explode("ancestors"))
        .groupBy("icd_code")
        .agg(
            F.sum(when(col("icd_code") == col("node"), col("claims"))).alias(
                "own_claims"
            ),
            F.sum("claims").alias("total_claims"),
            count_distinct("patient_id").alias("total_patients"),
            total("balance").alias("total_balance"),
        )
    )
    codes_with_totals = icd_codes.select("icd_code").join(totals, "icd_code", "left")
    return codes_with_totals.withColumns(
        {name: zero_if_null(name) for name in totals.columns[1:]}
    )
