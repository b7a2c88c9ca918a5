"""Incremental load of the monthly denial history, overwriting only changed partitions.

A delivery is a batch of denials created within a fixed date range, so a row maps to the same delivery
on every run. Distinct counts are not additive, so the columns needed to recompute them are stored in
a separate details table, also partitioned by month.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimtide.functions.codes import cast_ids_to_string
from claimtide.functions.dates import start_of_month
from claimtide.functions.money import total
from claimtide.ingest.merge import Delivery
from claimtide.sources.storage import PartitionedTable

_HISTORY_SCHEMA = """
    denial_month date, payer_id string, denial_category string, denial_count bigint, affected_claims bigint,
    denied_amount decimal(24,2), recovered_amount decimal(24,2), last_delivery int
"""
_ONE_DAY = timedelta(days=1)


def get_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the monthly history table at ``path``."""
    return PartitionedTable(
        spark, path, "denial_month", StructType.fromDDL(_HISTORY_SCHEMA)
    )


def refresh_history(denials: DataFrame, as_of: date, path: str) -> None:
    """Load pending deliveries into the history table at ``path``.

    Creation dates before the ``as_of`` month that are not yet closed form one closed delivery, which is
    never reread. All later dates form the open delivery, which is reloaded on every run. To backfill
    source corrections for closed dates, call :func:`load_delivery`.
    """
    loaded_deliveries = map(
        Delivery.from_label, _get_details_table(denials, path).labels()
    )
    watermarks = sorted(
        {delivery.last_day for delivery in loaded_deliveries if delivery.last_day}
    )
    prior_month_end = as_of.replace(day=1) - _ONE_DAY
    if not watermarks or watermarks[-1] < prior_month_end:
        load_delivery(
            denials,
            Delivery(
                watermarks[-1] + _ONE_DAY if watermarks else None, prior_month_end
            ),
            len(watermarks) + 1,
            path,
        )
        watermarks.append(prior_month_end)
    load_delivery(
        denials, Delivery(watermarks[-1] + _ONE_DAY), len(watermarks) + 1, path
    )


def load_delivery(
    denials: DataFrame, delivery: Delivery, delivery_number: int, path: str
) -> None:
    """Replace all stored rows created in the delivery's date range with the source denials for that range.

    Only changed months are overwritten, so the load is idempotent and a rerun writes no rows. Denials
    with a null ``created_at`` can arrive in any delivery and are always assigned to delivery 1. The details
    table is written last, so a retry after a partial failure still detects the changes.
    """
    details_table = _get_details_table(denials, path)
    in_delivery = isnull("created_at") | delivery.covers(col("created_at").cast("date"))
    incoming = _details(denials, delivery_number).filter(in_delivery)
    changed_months = _find_changed_months(
        details_table.read().filter(in_delivery), incoming
    )
    merged = (
        details_table.read(changed_months)
        .filter(~in_delivery)
        .union(incoming.filter(col("denial_month").isin(changed_months)))
    )
    get_history_table(denials.sparkSession, path).replace(
        cast_ids_to_string(_compute_monthly_totals(merged)),
        changed_months,
        delivery.label,
    )
    details_table.replace(merged, changed_months, delivery.label)


def _details(denials: DataFrame, delivery_number: int) -> DataFrame:
    return denials.filter(isnotnull("denial_date")).select(
        start_of_month("denial_date").alias("denial_month"),
        "payer_id",
        "denial_category",
        "denial_id",
        "claim_id",
        "denied_amount",
        "recovered_amount",
        "created_at",
        when(isnull("created_at"), 1).otherwise(delivery_number).alias("delivery"),
    )


def _get_details_table(denials: DataFrame, path: str) -> PartitionedTable:
    return PartitionedTable(
        denials.sparkSession,
        f"{path}_details",
        "denial_month",
        _details(denials, 1).schema,
    )


def _find_changed_months(existing: DataFrame, incoming: DataFrame) -> list[date]:
    row_hash = xxhash64(to_json(struct(*incoming.columns))).cast("decimal(28,0)")
    signed_hashes = incoming.select("denial_month", row_hash.alias("digest")).union(
        existing.select("denial_month", -row_hash)
    )
    return [
        month
        for month, hash_diff in signed_hashes.groupBy("denial_month")
        .sum("digest")
        .collect()
        if hash_diff
    ]


def _compute_monthly_totals(details: DataFrame) -> DataFrame:
    totals = details.groupBy("denial_month", "payer_id", "denial_category").agg(
        count_distinct("denial_id").alias("denial_count"),
        count_distinct("claim_id").alias("affected_claims"),
        total("denied_amount").alias("denied_amount"),
        total("recovered_amount").alias("recovered_amount"),
        F.max("delivery").alias("last_delivery"),
    )
    return totals.withColumn(
        "last_delivery", F.max("last_delivery").over(Window.partitionBy("denial_month"))
    )
