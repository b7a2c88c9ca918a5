"""Point-in-time receivables history, reconstructed from claim versions and the ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimtide.functions.aging import bucket_label, days_outstanding, is_open_receivable
from claimtide.functions.codes import cast_ids_to_string
from claimtide.functions.dates import end_of_day, start_of_month, search_sorted_days
from claimtide.functions.money import TOTAL, ratio, total
from claimtide.operators.scans import (
    Scan,
    apply_by_group,
    group_sum,
    next_row,
    previous_row,
    row_number,
)
from claimtide.operators.versions import get_latest_versions, get_timestamped_versions
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.storage import PartitionedTable
from claimtide.staging.combined import ADJUSTMENT, CHARGE, PAYMENT, is_entry_type
from claimtide.staging.enrich import aggregate_by_claim, aggregate_unassigned_entries

_SNAPSHOT_SCHEMA = "snapshot_date date, payer_id string, ar_aging_bucket string, claim_count bigint, outstanding_balance decimal(24,2)"


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive claim versions with the same status."""

    def build_status_periods(df: DataFrame, scan: Scan) -> DataFrame:
        timeline = scan(
            get_timestamped_versions(df, "claim_id"),
            ["updated_at"],
            before=previous_row("claim_status_code"),
            position=row_number(),
            versions=group_sum(lit(1)),
        )
        changes = timeline.filter(
            isnull("before")
            | ~equal_null("before.claim_status_code", "claim_status_code")
        )
        periods = scan(
            changes,
            ["updated_at"],
            period=row_number(),
            after=next_row("updated_at", "position"),
        )
        return periods.select(
            "claim_id",
            col("period").cast("int").alias("period_number"),
            "claim_status_code",
            col("updated_at").alias("valid_from"),
            col("after.updated_at").alias("valid_to"),
            isnull("after").alias("is_current"),
            (coalesce("after.position", col("versions") + 1) - col("position")).alias(
                "version_count"
            ),
            col("outstanding_balance").alias("opening_balance"),
        )

    status_versions = versions.select(
        "claim_id", "updated_at", "load_seq", "claim_status_code", "outstanding_balance"
    )
    return apply_by_group(status_versions, ["claim_id"], build_status_periods)


def build_aging_snapshots(
    versions: DataFrame, days: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open receivables by payer and aging bucket as of the end of each date in ``days``.

    Only a claim's latest version as of each snapshot date is kept, so its window partition has at
    most one row per date. Each version then appears in every snapshot until it is superseded.
    """
    days = sorted(set(days))
    indexed_versions = versions.filter(col("updated_at") < end_of_day(days[-1])).select(
        "claim_id",
        "updated_at",
        "load_seq",
        "payer_id",
        "billed_date",
        "paid_date",
        when(is_open_receivable(settings), col("outstanding_balance")).alias(
            "outstanding_balance"
        ),
        search_sorted_days("updated_at", days).alias("first"),
    )
    next_start_index = lead("first", default=len(days)).over(
        Window.partitionBy("claim_id").orderBy("first")
    )

    def with_last_snapshot_index(df: DataFrame, _: Scan) -> DataFrame:
        return get_latest_versions(df, ["claim_id", "first"]).withColumn(
            "last", next_start_index - 1
        )

    return (
        apply_by_group(indexed_versions, ["claim_id"], with_last_snapshot_index)
        .filter(isnotnull("outstanding_balance"))
        .withColumn("index", explode(sequence("first", "last")))
        .withColumn("snapshot_date", get(lit(days), "index"))
        .groupBy(
            "snapshot_date",
            "payer_id",
            bucket_label(
                days_outstanding("snapshot_date"), settings.bucket_bounds
            ).alias("ar_aging_bucket"),
        )
        .agg(
            count("*").alias("claim_count"),
            total("outstanding_balance").alias("outstanding_balance"),
        )
    )


def snapshot_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the snapshot table at ``path``, partitioned by ``snapshot_date``."""
    return PartitionedTable(
        spark, path, "snapshot_date", StructType.fromDDL(_SNAPSHOT_SCHEMA)
    )


def backfill_snapshots(
    versions: DataFrame,
    path: str,
    days: Sequence[date],
    settings: Settings = DEFAULTS,
    restate: Sequence[date] = (),
    days_per_write: int = 24,
) -> DataFrame:
    """Backfill missing snapshots for ``days``, overwrite those in ``restate``, and return the table at ``path``.

    Each batch reads the versions once and commits up to ``days_per_write`` snapshots, so an
    interrupted run loses at most one batch of work.
    """
    table = snapshot_table(versions.sparkSession, path)
    existing_partitions = table.partitions()
    pending_days = sorted(
        {*restate, *(day for day in days if str(day) not in existing_partitions)}
    )
    for start in range(0, len(pending_days), days_per_write):
        batch = pending_days[start : start + days_per_write]
        table.replace(
            cast_ids_to_string(build_aging_snapshots(versions, batch, settings)), batch
        )
    return table.read()


def compute_roll_rates(
    versions: DataFrame, from_day: date, to_day: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute transition rates between aging buckets across two dates, including claims entering and leaving AR.

    A claim's state on a date is its bucket if open, ABSENT before its first version, and CLOSED otherwise.
    """

    def get_state_as_of(day: date) -> Column:
        is_open = is_open_receivable(settings)
        state = when(
            is_open, bucket_label(days_outstanding(day), settings.bucket_bounds)
        ).otherwise("CLOSED")
        state_struct = struct(
            state.alias("state"),
            when(is_open, col("outstanding_balance")).alias("balance"),
        )
        return max_by(
            state_struct,
            when(col("updated_at") < end_of_day(day), struct("updated_at", "load_seq")),
        )

    transitions = (
        versions.groupBy("claim_id")
        .agg(
            get_state_as_of(from_day).alias("before"),
            get_state_as_of(to_day).alias("after"),
        )
        .filter(isnotnull("before.balance") | isnotnull("after.balance"))
        .groupBy(
            coalesce("before.state", lit("ABSENT")).alias("from_state"),
            coalesce("after.state", lit("ABSENT")).alias("to_state"),
        )
        .agg(
            count("*").alias("claim_count"),
            total("before.balance").alias("from_balance"),
            total("after.balance").alias("to_balance"),
        )
    )
    from_state_count = F.sum("claim_count").over(Window.partitionBy("from_state"))
    return transitions.withColumn("roll_rate", ratio("claim_count", from_state_count))


def build_rollforward(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the opening balance, ledger activity and closing balance per payer and month.

    Entries are attributed to the payer on the current claim, or to a null payer if no claim matches.
    """
    month = start_of_month("entry_date").alias("ledger_month")
    dated_entries = ledger.filter(isnotnull("entry_date")).select(
        "entry_kind", "entry_id", "claim_id", month, "amount"
    )
    entry_types = {"charges": CHARGE, "payments": PAYMENT, "adjustments": ADJUSTMENT}
    aggregates = [
        total("amount", where=is_entry_type(entry_type)).alias(name)
        for name, entry_type in entry_types.items()
    ]
    monthly_totals = (
        aggregate_by_claim(dated_entries, *aggregates, by=["ledger_month"])
        .join(claims.select("claim_id", "payer_id"), "claim_id", "left")
        .unionByName(
            aggregate_unassigned_entries(
                dated_entries, *aggregates, by=["ledger_month"]
            ),
            allowMissingColumns=True,
        )
        .groupBy("payer_id", "ledger_month")
        .agg(*(total(name).alias(name) for name in entry_types))
    )
    net_change = col("charges") - col("payments") - col("adjustments")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("payer_id").orderBy("ledger_month")
    )
    return monthly_totals.withColumn(
        "closing_balance", closing_balance.cast(TOTAL)
    ).select(
        "payer_id",
        "ledger_month",
        (col("closing_balance") - net_change).cast(TOTAL).alias("opening_balance"),
        "charges",
        "payments",
        "adjustments",
        "closing_balance",
    )
