"""Data quality checks for the claim feed: daily load audits and diagnosis code validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from claimtide.functions.codes import normalize_diagnosis_code
from claimtide.functions.dates import days_between
from claimtide.functions.money import total
from claimtide.operators.joins import attach
from claimtide.operators.scans import Scan, apply_by_group, preceding_max
from claimtide.operators.versions import version_sort_key


def audit_daily_loads(raw_claims: DataFrame) -> DataFrame:
    """Count duplicates, null-key rows, new claims, updates and stale versions per load date.

    A row is stale if a newer version of the same claim was loaded before it.
    """
    has_key = isnotnull("claim_id")
    is_first = isnull("newest")
    # Rows with a null claim_id share no version history, so each gets its own group.
    load_records = raw_claims.select(
        "claim_id",
        when(~has_key, col("load_seq")).alias("stray"),
        "load_seq",
        "load_date",
        "updated_at",
    )

    def with_latest_prior_version(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            df.groupBy(*df.columns).count(),
            ["load_seq"],
            newest=preceding_max(version_sort_key()),
        )

    is_stale = col("newest") > version_sort_key()
    return (
        apply_by_group(load_records, ["claim_id", "stray"], with_latest_prior_version)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_if(~has_key).alias("null_key_rows"),
            count_if(has_key & is_first).alias("new_claims"),
            count_if(~is_first & ~is_stale).alias("applied_updates"),
            count_if(is_stale).alias("stale_rows"),
            F.max(days_between("updated_at", "load_date")).alias("max_delay_days"),
        )
    )


def validate_diagnosis_codes(claims: DataFrame, icd_codes: DataFrame) -> DataFrame:
    """Aggregate claims by payer, diagnosis code and validation outcome (MISSING, INVALID, LISTED or UNLISTED)."""
    code_lookup = icd_codes.select(
        col("icd_code").alias("clean_code"), lit(True).alias("is_listed")
    )
    code_totals = (
        claims.groupBy("payer_id", "primary_diagnosis_code")
        .agg(count("*").alias("claims"), total("billed_amount").alias("billed"))
        .withColumn("clean_code", normalize_diagnosis_code("primary_diagnosis_code"))
    )
    outcome = (
        when(isnull("primary_diagnosis_code"), "MISSING")
        .when(isnull("clean_code"), "INVALID")
        .when(col("is_listed"), "LISTED")
        .otherwise("UNLISTED")
    )
    return (
        attach(code_totals, code_lookup, ["clean_code"])
        .groupBy("payer_id", outcome.alias("outcome"), "clean_code")
        .agg(
            F.sum("claims").alias("claim_count"), total("billed").alias("billed_amount")
        )
    )
