"""Entry points for the data quality jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count_if, lit

from claimtide.denials.jobs import denial_months_refresh, mart_denial_summary
from claimtide.denials.trends import (
    DENIAL_GRAIN,
    aggregate_denials,
    filter_recent_denials,
)
from claimtide.functions.codes import cast_ids_to_string
from claimtide.quality import checks, histories, suite
from claimtide.quality.claims import validate_diagnosis_codes, audit_daily_loads
from claimtide.receivables.aging import (
    AGING_GRAIN,
    aggregate_aging,
    collect_bucket_totals,
)
from claimtide.receivables.jobs import (
    ar_month_end_snapshots,
    claim_status_history,
    mart_ar_aging,
)
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import resolve_target
from claimtide.sources.schemas import (
    ACCEPTED_VALUES,
    ENTRY_TIME_COLUMNS,
    RAW_CLAIMS,
    RAW_DENIALS,
    RAW_PATIENTS,
    REFERENCES,
)
from claimtide.staging import Staged


def mart_test_suite(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the aging and denial marts and run data tests on the published tables.

    Use :func:`suite.run_published_tests` to test without rebuilding and :func:`suite.all_passed` to check the results.
    """
    target = resolve_target(spark, target)
    mart_ar_aging(spark, source, target, settings)
    mart_denial_summary(spark, source, target, settings)
    return suite.run_published_tests(spark, target, suite.revenue_cycle_tests(settings))


def history_test_suite(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the three history tables, test them and reconcile each against current data.

    Use :func:`histories.run_history_tests` to test without rebuilding and :func:`suite.all_passed` to check the results.
    """
    target = resolve_target(spark, target)
    claim_status_history(spark, source, target)
    for job in (ar_month_end_snapshots, denial_months_refresh, mart_ar_aging):
        job(spark, source, target, settings)
    return histories.run_history_tests(Staged(spark, source), target, settings)


def ar_bucket_sum_check(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each payer's buckets sum to its total in both the aging mart and the review sheet."""
    buckets = collect_bucket_totals(Staged(spark, source).claims, settings)
    results = checks.reconcile_bucket_totals(
        buckets, "in_bucket", "reported", settings.tolerance, per=["model", "payer_id"]
    )
    return cast_ids_to_string(
        results.withColumn(
            "failure_count", count_if("is_failure").over(Window.partitionBy("model"))
        )
    )


def dq_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Profile null and blank values in every column of the raw claim, denial and patient feeds."""
    staged = Staged(spark, source)
    tables = (RAW_CLAIMS, RAW_DENIALS, RAW_PATIENTS)
    return _union_with_label(
        "table_name",
        {table.name: checks.profile_nulls(staged.raw(table)) for table in tables},
    )


def dq_unique(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys at the declared grain of the staged denials and the aging and denial marts."""
    staged = Staged(spark, source)
    recent_denials = filter_recent_denials(staged.denials, settings)
    denial_summary = aggregate_denials(
        recent_denials, staged.claims_named_by(recent_denials), settings
    )
    duplicates = {
        "stg_denials": checks.find_duplicate_keys(staged.denials, ["denial_id"]),
        "mart_ar_aging": checks.find_duplicate_keys(
            aggregate_aging(staged.claims, staged.denials, settings), AGING_GRAIN
        ),
        "mart_denial_summary": checks.find_duplicate_keys(denial_summary, DENIAL_GRAIN),
    }
    report = _union_with_label("model", duplicates)
    return report.select(*report.drop("row_count").columns, "row_count")


def dq_accepted_values(
    spark: SparkSession,
    source: str,
    accepted: Mapping[str, Sequence[str]] = ACCEPTED_VALUES,
) -> DataFrame:
    """Find statuses and categories outside the accepted values in the staged claims and denials."""
    staged = Staged(spark, source)
    models = {"stg_claims": staged.claims, "stg_denials": staged.denials}
    return _union_with_label(
        "model",
        {
            name: checks.find_unaccepted_values(df, accepted)
            for name, df in models.items()
        },
    )


def dq_orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned foreign keys in the source tables."""
    staged = Staged(spark, source)
    orphan_counts = {
        parent.name: checks.count_orphan_references(
            staged.raw(parent),
            parent.key,
            {child.name: staged.raw(child) for child in children},
        ).withColumn("child_column", lit(parent.key))
        for parent, children in REFERENCES
    }
    return _union_with_label("parent_table", orphan_counts).select(
        "child_table",
        "child_column",
        "parent_table",
        "row_count",
        "null_rows",
        "orphan_rows",
        "orphan_ids",
    )


def source_freshness(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    max_days_behind: int = 3,
) -> DataFrame:
    """Check the freshness of each feed. A stalled feed passes every other test while the marts go stale."""
    staged = Staged(spark, source)
    freshness_by_table = {
        table.name: checks.check_freshness(
            staged.raw(table), column, settings.as_of, max_days_behind
        )
        for table, column in ENTRY_TIME_COLUMNS
    }
    return _union_with_label("table_name", freshness_by_table)


def claim_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the daily claim loads to detect duplicate or late-arriving records."""
    return audit_daily_loads(Staged(spark, source).raw(RAW_CLAIMS))


def diagnosis_code_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report how much is billed to each payer with a missing, malformed or unknown diagnosis code."""
    staged = Staged(spark, source)
    return cast_ids_to_string(validate_diagnosis_codes(staged.claims, staged.icd_codes))


def _union_with_label(label_column: str, results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results into one report, with the table name in a leading ``label_column``."""
    labeled_dfs = [
        cast_ids_to_string(df.select(lit(name).alias(label_column), "*"))
        for name, df in results.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
