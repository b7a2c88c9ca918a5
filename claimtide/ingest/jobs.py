"""Entry points for the ingestion jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimtide.functions.codes import cast_ids_to_string
from claimtide.ingest import exports, lookups
from claimtide.ingest.merge import Delivery, merge_deliveries
from claimtide.session import new_scratch_path
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import (
    BLOCK,
    LOADED,
    MART_RCM,
    publish_table_view,
    resolve_target,
)
from claimtide.sources.schemas import CLAIM_EXPORT_LINES, LOOKUPS
from claimtide.sources.tables import read_table
from claimtide.staging import Staged


def reference_data_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Overwrite the diagnosis and denial-reason lookup tables from the CSV files in the ``files`` directory.

    If ``files`` is omitted, both lookup tables are first exported from the source to CSV.
    """
    if files is None:
        files = new_scratch_path(spark)
        for table in LOOKUPS:
            lookups.write_lookup_csv(read_table(spark, source, table), files, table)
    loaded = lookups.load_lookup_tables(spark, files, resolve_target(spark, target))
    diagnoses, denial_reasons = (
        loaded[table.name].withColumns(
            {"list_name": lit(table.name), "code": col(table.key)}
        )
        for table in LOOKUPS
    )
    return diagnoses.unionByName(denial_reasons, allowMissingColumns=True).select(
        "list_name",
        "code",
        "description",
        "parent_code",
        "is_billable",
        "denial_category",
        "appeal_window_days",
    )


def claim_export_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load branch claim exports into a typed table and quarantine malformed lines for correction.

    Reads the text files at ``files`` if given, otherwise the source's claim export lines table.
    """
    target = resolve_target(spark, target)
    output_dir = f"{target}/{LOADED}"
    if files:
        lines = exports.read_export_files(spark, files, f"{output_dir}/branch_files")
    else:
        lines = read_table(spark, source, CLAIM_EXPORT_LINES)
    claims, quarantine = exports.load_lines(
        lines, f"{output_dir}/branch_claims", f"{output_dir}/branch_quarantine"
    )
    publish_table_view(target, LOADED, "branch_claims", claims)
    publish_table_view(target, LOADED, "branch_quarantine", quarantine)
    return (
        quarantine.read()
        .drop("line_text")
        .unionByName(claims.read(), allowMissingColumns=True)
    )


def claims_incremental_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: Sequence[Delivery] | None = None,
) -> DataFrame:
    """Incrementally upsert claim versions into the current claims table.

    A daily run passes that day's delivery. The default loads everything: the history, the month
    before the as-of month, all later arrivals, and then that prior month again to simulate a retry.
    """
    if deliveries is None:
        one_day = timedelta(days=1)
        month_end = settings.as_of.replace(day=1) - one_day
        month = Delivery(month_end.replace(day=1), month_end)
        deliveries = [
            Delivery(last_day=month.first_day - one_day),
            month,
            Delivery(month_end + one_day),
            month,
        ]
    target = resolve_target(spark, target)
    table = merge_deliveries(
        Staged(spark, source).claim_versions,
        deliveries,
        f"{target}/{LOADED}/current_claims",
    )
    publish_table_view(target, MART_RCM, "current_claims", table)
    return cast_ids_to_string(table.read().drop(BLOCK))
