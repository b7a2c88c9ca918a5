"""Dashboard aggregates over feeds that may redeliver rows. Both support batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    sequence,
    sha2,
    to_json,
    unhex,
)

from claimtide.functions.dates import as_date, days_between
from claimtide.functions.money import total
from claimtide.staging.models import DENIALS
from claimtide.streaming.copies import deduplicate


def aggregate_daily_cash(payments: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Aggregate deduplicated payments by posting date and source, including a separate count of late entries."""
    postings = payments.select(
        "payment_id",
        "claim_id",
        "posted_date",
        "payment_source",
        "payment_amount",
        "created_at",
    )
    return (
        deduplicate(postings, ["payment_id"])
        .groupBy("posted_date", "payment_source")
        .agg(
            count("*").alias("payment_count"),
            total("payment_amount").alias("net_cash"),
            total("payment_amount", where=isnull("claim_id")).alias("unapplied_cash"),
            count_if(days_between("posted_date", "created_at") > late_after_days).alias(
                "late_count"
            ),
        )
    )


def count_rolling_denials(raw_denials: DataFrame, window_days: int = 7) -> DataFrame:
    """Aggregate denials per category over sliding windows of ``window_days`` calendar days, by creation date.

    Identical raw rows are counted once. The streaming state holds a hash of each row instead
    of the full row, because descriptions can be thousands of characters long.
    """
    raw_row_json = to_json(
        array(*(col(name).cast("string") for name in raw_denials.columns))
    )
    hashed_denials = raw_denials.filter(isnotnull("created_at")).withColumn(
        "digest", unhex(sha2(raw_row_json, 256))
    )
    denials = DENIALS.clean(hashed_denials, keep=["digest"]).select(
        "digest",
        as_date("created_at").alias("entered_on"),
        "denial_category",
        "denied_amount",
    )
    return (
        deduplicate(denials, ["digest"])
        .withColumn(
            "period_start",
            explode(sequence(date_sub("entered_on", window_days - 1), "entered_on")),
        )
        .groupBy(
            "period_start",
            date_add("period_start", window_days - 1).alias("period_end"),
            "denial_category",
        )
        .agg(
            count("*").alias("denial_rows"),
            total("denied_amount").alias("denied_amount"),
        )
    )
