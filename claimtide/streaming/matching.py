"""Join denials to their corresponding claim updates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from claimtide.functions.dates import as_date
from claimtide.sources.storage import GrowingTable
from claimtide.streaming.copies import deduplicate
from claimtide.streaming.runner import LiveTable, run_stream


def match_denials_to_updates(
    denials: DataFrame,
    claim_versions: DataFrame,
    within_days: int = 7,
    num_salts: int = 4,
) -> DataFrame:
    """Join each denial to every DENIED update of its claim up to ``within_days`` before or after its creation.

    The join key includes the claim and a time bucket. This distributes a claim with a long history across
    tasks and compares each denial only with updates close in time. Supports batch and streaming DataFrames.

    Spark does not handle skewed keys in streaming joins, so both sides are salted. Each row is hashed by id
    to one of ``num_salts`` values and replicated for every salt of the other side. This spreads a burst on
    one claim over ``num_salts ** 2`` keys while still matching each pair exactly once. ``num_salts`` must
    not change for an existing stream.
    """
    tolerance = lit(timedelta(days=within_days))

    def time_bucket(timestamp: Column) -> Column:
        return floor(unix_date(as_date(timestamp)) / (2 * within_days))

    def add_salt_columns(
        df: DataFrame, id_col: str, hashed_salt_col: str, exploded_salt_col: str
    ) -> DataFrame:
        all_salts = explode(sequence(lit(0), lit(num_salts - 1).cast("bigint")))
        return df.withColumn(
            hashed_salt_col, pmod(xxhash64(id_col), lit(num_salts))
        ).withColumn(exploded_salt_col, all_salts)

    created_at = col("created_at")
    updated_at = col("updated_at")
    denial_events = denials.select("denial_id", "claim_id", "created_at").dropna()
    updates = claim_versions.filter(
        (col("claim_status_code") == "DENIED") & updated_at.isNotNull()
    ).select(
        "claim_id",
        time_bucket(updated_at).alias("stretch"),
        "load_seq",
        "updated_at",
        "payer_id",
    )
    denial_events = add_salt_columns(
        deduplicate(denial_events, denial_events.columns),
        "denial_id",
        "denial_salt",
        "update_salt",
    )
    updates = deduplicate(updates, ["claim_id", "updated_at", "load_seq"])
    join_keys = ["claim_id", "stretch", "denial_salt", "update_salt"]
    return (
        denial_events.withColumn(
            "stretch",
            explode(
                sequence(
                    time_bucket(created_at - tolerance),
                    time_bucket(created_at + tolerance),
                )
            ),
        )
        .join(
            add_salt_columns(updates, "load_seq", "update_salt", "denial_salt"),
            join_keys,
        )
        .filter(F.abs(created_at - updated_at) <= tolerance)
        .select(
            "denial_id",
            "claim_id",
            "created_at",
            "load_seq",
            "updated_at",
            "payer_id",
            (created_at - updated_at)
            .cast("decimal(18,6)")
            .cast("double")
            .alias("lag_seconds"),
        )
    )


def append_matches(matches: DataFrame, live_table: LiveTable) -> DataFrame:
    """Append each streamed match to the live table exactly once and return the table."""
    table = GrowingTable(matches.sparkSession, live_table.path, matches.schema)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if batch_label in table.labels():
            # This batch is already written, but it must be re-executed so the join commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch_label)

    run_stream(matches, write_batch, lambda: live_table.publish(table), live_table)
    return table.read()
