"""Claim streams in which new rows can invalidate earlier results.

Per-claim state is stored in a :class:`ClaimTable`, and derived tables are recomputed for the
blocks affected by each micro-batch. Every step is idempotent, so replaying a batch after a
restart neither loses nor duplicates data.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    upper,
    when,
)

from claimtide.functions.aging import (
    CLOSED_STATUSES,
    bucket_label,
    days_outstanding,
    is_open_receivable,
)
from claimtide.functions.money import total
from claimtide.ingest import exports
from claimtide.ingest.merge import ClaimTable
from claimtide.operators.joins import attach
from claimtide.operators.versions import get_latest_versions, first_row_per_key
from claimtide.session import cached
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import BLOCK
from claimtide.sources.storage import PartitionedTable, SnapshotTable
from claimtide.staging.models import BALANCE_SQL
from claimtide.streaming.runner import LiveTable, run_stream

# Statuses indicating that the payer has responded to a submission.
PAYER_RESPONSE_STATUSES = ("DENIED", "APPEALED", "BALANCE_DUE", *CLOSED_STATUSES)


def maintain_aging(
    versions: DataFrame, live_table: LiveTable, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update and return open receivables by payer and aging bucket.

    Subtotals are stored per block, so a batch reads only the claims in the blocks it affects.
    If the as-of date or thresholds have changed, aging is first recomputed for all stored claims.
    """
    spark = versions.sparkSession
    path = live_table.path
    claim_updates = versions.select(
        "claim_id",
        "updated_at",
        "load_seq",
        "payer_id",
        "claim_status_code",
        "outstanding_balance",
        "billed_date",
        "paid_date",
    )
    claims = ClaimTable(spark, f"{path}/claims", claim_updates.schema)
    empty_subtotals = _aggregate_aging_by_block(claims.read([]), settings)
    subtotals = PartitionedTable(
        spark, f"{path}/subtotals", BLOCK, empty_subtotals.schema
    )
    aging = SnapshotTable(
        spark, f"{path}/aging", _merge_aging_subtotals(empty_subtotals).schema
    )
    # Label each write with the aging settings used to compute it.
    settings_label = "_".join(
        map(str, [settings.as_of, f"{settings.min_balance:f}", *settings.bucket_bounds])
    )

    def recompute_aging(blocks: list) -> None:
        subtotals.replace(
            _aggregate_aging_by_block(claims.read(blocks), settings),
            blocks,
            settings_label,
        )
        aging.replace(_merge_aging_subtotals(subtotals.read()), settings_label)

    def process_batch(batch: DataFrame, label: str) -> None:
        recompute_aging(
            claims.merge(batch, lambda df: get_latest_versions(df, ["claim_id"]), label)
        )

    if any(
        last_label != settings_label
        for table in (subtotals, aging)
        for last_label in table.labels()[-1:]
    ):
        recompute_aging(list(claims.partitions()))
    run_stream(
        claim_updates, process_batch, lambda: live_table.publish(aging), live_table
    )
    return aging.read()


def upsert_branch_claims(lines: DataFrame, live_table: LiveTable) -> DataFrame:
    """Upsert claims from streamed export lines and return the latest versions. Invalid lines are quarantined."""
    spark = lines.sparkSession
    parsed = exports.parse_lines(lines)
    claims = ClaimTable(
        spark, f"{live_table.path}/claims", _extract_branch_claims(parsed).schema
    )
    quarantine = exports.LineTable(
        spark,
        f"{live_table.path}/quarantine",
        exports.get_rejected_lines(parsed).schema,
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            quarantine.add_new(exports.get_rejected_lines(batch))
            claims.merge(
                _extract_branch_claims(batch),
                lambda df: get_latest_versions(df, ["claim_id"], "line_id"),
                label,
            )

    def publish() -> None:
        live_table.publish(claims)
        live_table.publish(quarantine, "branch_quarantine")

    run_stream(parsed, process_batch, publish, live_table)
    return claims.read().drop(BLOCK)


def maintain_follow_ups(
    versions: DataFrame,
    live_table: LiveTable,
    settings: Settings = DEFAULTS,
    wait_days: int = 45,
) -> DataFrame:
    """Track submissions without a timely payer response and return those due on or before the as-of date.

    Submissions that are not yet due are also stored, so a later run returns them even without new input.
    """
    spark = versions.sparkSession
    status = col("claim_status_code")
    events = versions.filter(
        isnotnull("updated_at") & status.isin("SUBMITTED", *PAYER_RESPONSE_STATUSES)
    ).select(
        "claim_id",
        "payer_id",
        "load_seq",
        when(status == "SUBMITTED", col("updated_at")).alias("submitted_at"),
        when(status != "SUBMITTED", col("updated_at")).alias("answered_at"),
    )
    history = ClaimTable(spark, f"{live_table.path}/history", events.schema)
    follow_ups = ClaimTable(
        spark,
        f"{live_table.path}/follow_ups",
        _find_unanswered_submissions(history.read([]), 0).drop(BLOCK).schema,
    )
    is_due = f"CAST(due_at AS date) <= DATE '{settings.as_of}'"

    def deduplicate_events(df: DataFrame) -> DataFrame:
        # Keep the first submission and every response: an earlier submission may arrive late
        # and change which response counts as the first.
        return first_row_per_key(
            df, ["claim_id", "answered_at"], [asc("submitted_at"), desc("load_seq")]
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        blocks = history.merge(batch, deduplicate_events, label)
        follow_ups.replace(
            _find_unanswered_submissions(history.read(blocks), wait_days), blocks, label
        )

    run_stream(
        events,
        process_batch,
        lambda: live_table.publish(follow_ups, where=is_due),
        live_table,
    )
    return follow_ups.read().filter(is_due).drop(BLOCK)


def _aggregate_aging_by_block(claims: DataFrame, settings: Settings) -> DataFrame:
    bucket = bucket_label(days_outstanding(settings.as_of), settings.bucket_bounds)
    return (
        claims.filter(is_open_receivable(settings))
        .groupBy(BLOCK, "payer_id", bucket.alias("ar_aging_bucket"))
        .agg(count("*").alias("claims"), total("outstanding_balance").alias("balance"))
    )


def _merge_aging_subtotals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("payer_id", "ar_aging_bucket").agg(
        F.sum("claims").alias("claim_count"),
        total("balance").alias("outstanding_balance"),
    )


def _extract_branch_claims(parsed: DataFrame) -> DataFrame:
    return exports.get_accepted_lines(parsed).select(
        "claim_id",
        "line_id",
        "file_name",
        "payer_id",
        upper("claim_status_code").alias("claim_status_code"),
        expr(BALANCE_SQL).alias("outstanding_balance"),
        "updated_at",
    )


def _find_unanswered_submissions(history: DataFrame, wait_days: int) -> DataFrame:
    submissions = history.filter(isnotnull("submitted_at")).select(
        "claim_id", "payer_id", "submitted_at", BLOCK
    )
    first_responses = (
        attach(
            history.select("claim_id", "answered_at"),
            submissions,
            ["claim_id"],
            "inner",
        )
        .filter(col("answered_at") > col("submitted_at"))
        .groupBy("claim_id")
        .agg(F.min("answered_at").alias("answered_at"))
    )
    return (
        submissions.withColumn(
            "due_at", col("submitted_at") + timedelta(days=wait_days)
        )
        .join(first_responses, "claim_id", "left")
        .filter(isnull("answered_at") | (col("answered_at") > col("due_at")))
    )
