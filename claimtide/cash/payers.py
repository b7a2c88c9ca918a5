"""Payer directory, collection metrics and time to payment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    min_by,
    percentile_approx,
    product,
    struct,
    when,
    year,
)

from claimtide.functions.aging import is_not_void
from claimtide.functions.dates import days_between, elapsed_days
from claimtide.functions.money import percent, total
from claimtide.operators.scans import rank, scan_global
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.enrich import with_denial_history

_PERCENTILES = (50, 90, 99)


def build_payer_scorecard(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Return each payer's most frequent name, volume, collection rate, denial rate and median days to pay.

    Claims are pre-aggregated by payer, name and days to pay. The most frequent name and the exact
    median are derived from those counts, which avoids shuffling all of a payer's claims to one task.
    """
    billed_claims = claims.filter(
        isnotnull("payer_id") & isnotnull("billed_date") & is_not_void()
    )
    is_settled = isnotnull("paid_date") & (col("allowed_amount") > 0)
    counts = (
        with_denial_history(billed_claims, denials)
        .groupBy(
            "payer_id",
            "payer_name",
            elapsed_days("billed_date", "paid_date").alias("days"),
        )
        .agg(
            count("*").alias("claims"),
            count_if("has_been_denied").alias("denied"),
            total("billed_amount").alias("billed"),
            total("paid_amount").alias("paid"),
            total("paid_amount", where=is_settled).alias("settled_paid"),
            total("allowed_amount", where=is_settled).alias("settled_allowed"),
        )
        .withColumn(
            "name_uses",
            F.sum("claims").over(Window.partitionBy("payer_id", "payer_name")),
        )
    )
    name_sort_key = when(
        isnotnull("payer_name"), struct(-col("name_uses"), "payer_name")
    )
    payer_metrics = counts.groupBy("payer_id").agg(
        min_by("payer_name", name_sort_key).alias("payer_name"),
        F.sum("claims").alias("claim_count"),
        total("billed").alias("billed_amount"),
        total("paid").alias("paid_amount"),
        percent(F.sum("settled_paid"), F.sum("settled_allowed")).alias(
            "net_collection_pct"
        ),
        percent(F.sum("denied"), F.sum("claims")).alias("denial_rate_pct"),
        F.percentile("days", 0.5, col("claims")).alias("median_days_to_pay"),
    )
    ranked = scan_global(payer_metrics, [desc("billed_amount")], volume_rank=rank())
    return ranked.withColumn("volume_rank", col("volume_rank").cast("int"))


def build_payer_directory(
    claims: DataFrame, settings: Settings = DEFAULTS, recent_days: int = 90
) -> DataFrame:
    """Return each payer's canonical name and type, and the number of distinct variants on its claims.

    The canonical value is the most frequent on claims billed in the last ``recent_days``, so a payer
    rename is picked up quickly. Ties are broken by overall frequency, then by the lowest value.
    """
    is_recent = days_between("billed_date", settings.as_of).between(0, recent_days - 1)
    variant_counts = (
        claims.filter(isnotnull("payer_id"))
        .groupBy("payer_id", "payer_name", "payer_type")
        .agg(count("*").alias("claims"), count_if(is_recent).alias("recent"))
    )

    def sort_key(column: str) -> Column:
        window = Window.partitionBy("payer_id", column)
        return when(
            isnotnull(column),
            struct(
                -F.sum("recent").over(window), -F.sum("claims").over(window), column
            ),
        )

    return (
        variant_counts.withColumns(
            {"name_order": sort_key("payer_name"), "type_order": sort_key("payer_type")}
        )
        .groupBy("payer_id")
        .agg(
            min_by("payer_name", "name_order").alias("payer_name"),
            min_by("payer_type", "type_order").alias("payer_type"),
            count_distinct("payer_name").alias("names_used"),
            count_distinct("payer_type").alias("types_used"),
            F.sum("claims").alias("claim_count"),
            F.sum("recent").alias("recent_claims"),
        )
    )


def compute_days_to_pay_percentiles(
    claims: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate days-to-pay percentiles per payer and year, with a relative rank error of 1/``accuracy``."""
    quantiles = percentile_approx(
        "days", [percentile / 100 for percentile in _PERCENTILES], accuracy
    )
    return (
        claims.withColumn("days", elapsed_days("billed_date", "paid_date"))
        .filter(isnotnull("days"))
        .groupBy("payer_id", year("paid_date").alias("paid_year"))
        .agg(
            count("*").alias("claim_count"),
            *(
                quantiles[index].alias(f"p{percentile}_days")
                for index, percentile in enumerate(_PERCENTILES)
            ),
            F.max("days").alias("max_days"),
        )
    )


def compute_unpaid_survival_curves(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each payer's share of unpaid claims by days since billing.

    Unpaid claims are right-censored: they count as at risk up to the as-of date. Excluding them
    would make slow payers look fast.
    """
    duration = elapsed_days("billed_date", least("paid_date", lit(settings.as_of)))
    payer_window = Window.partitionBy("payer_id")
    survival = product(1 - col("paid_claims") / col("at_risk")).over(
        payer_window.orderBy("days_since_billing")
    )
    return (
        claims.filter(duration.isNotNull())
        .groupBy("payer_id", duration.alias("days_since_billing"))
        .agg(
            count("*").alias("claims"),
            count_if(col("paid_date") <= settings.as_of).alias("paid_claims"),
        )
        .withColumn(
            "at_risk",
            F.sum("claims").over(payer_window.orderBy(desc("days_since_billing"))),
        )
        .filter(col("paid_claims") > 0)
        .select(
            "payer_id",
            "days_since_billing",
            "at_risk",
            "paid_claims",
            survival.alias("unpaid_share"),
        )
    )
