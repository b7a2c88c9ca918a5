"""Allowance for uncollectible receivables, estimated from historical collections (hindsight analysis)."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from claimtide.functions.aging import bucket_label, days_outstanding, is_open_receivable
from claimtide.functions.dates import end_of_day
from claimtide.functions.money import zero_if_null, ratio, total
from claimtide.operators.versions import version_sort_key
from claimtide.settings import DEFAULTS, Settings


def estimate_reserves(
    versions: DataFrame, settings: Settings = DEFAULTS, hindsight_days: int = 365
) -> DataFrame:
    """Estimate the loss rate and reserve for open receivables per payer type and aging bucket.

    ``loss_rate`` is the fraction of the balance in the same payer type and bucket ``hindsight_days``
    ago that remains unpaid. A payer type with no historical balance falls back to the bucket's
    overall rate, which is null if the bucket has no historical balance either.

    Claims are evaluated as of the end of each date, so later updates cannot leak in. As in the
    month-end snapshots, versions with a null ``updated_at`` cannot be dated and are excluded.
    """
    hindsight_date = settings.as_of - timedelta(days=hindsight_days)

    def get_state_as_of(snapshot_date: date) -> Column:
        bucket = bucket_label(days_outstanding(snapshot_date), settings.bucket_bounds)
        state = struct(
            "payer_type",
            when(is_open_receivable(settings), bucket).alias("ar_aging_bucket"),
            col("outstanding_balance").alias("balance"),
            zero_if_null("paid_amount").alias("paid"),
        )
        return max_by(
            state,
            when(
                col("updated_at") < end_of_day(snapshot_date),
                version_sort_key("load_seq"),
            ),
        )

    claim_states = versions.groupBy("claim_id").agg(
        get_state_as_of(settings.as_of).alias("now"),
        get_state_as_of(hindsight_date).alias("then"),
    )
    is_current = col("moment") == 0
    balance = col("state.balance")
    collected = least(greatest(col("now.paid") - col("state.paid"), lit(0)), balance)
    segment_totals = (
        claim_states.select(
            "now", posexplode(array("now", "then")).alias("moment", "state")
        )
        .filter(isnotnull("state.ar_aging_bucket"))
        .groupBy("state.payer_type", "state.ar_aging_bucket")
        .agg(
            count_if(is_current).alias("claim_count"),
            total(balance, where=is_current).alias("outstanding_balance"),
            total(balance, where=~is_current).alias("hindsight_balance"),
            total(collected, where=~is_current).alias("hindsight_collected"),
        )
    )
    bucket_window = Window.partitionBy("ar_aging_bucket")
    bucket_collection_rate = ratio(
        F.sum("hindsight_collected").over(bucket_window),
        F.sum("hindsight_balance").over(bucket_window),
    )
    return (
        segment_totals.withColumn(
            "loss_rate",
            1
            - coalesce(
                ratio("hindsight_collected", "hindsight_balance"),
                bucket_collection_rate,
            ),
        )
        .withColumn("reserve_amount", col("loss_rate") * col("outstanding_balance"))
        .filter(col("claim_count") > 0)
    )
