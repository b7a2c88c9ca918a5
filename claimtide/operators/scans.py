"""Skew-tolerant window computations over ordered groups of any size.

A window function processes each group in a single task. That is fine for groups bounded by a date
range, but the versions of one claim or a ranking of all accounts are unbounded. Such groups are
range-partitioned into chunks by their sort order. Windows are evaluated per chunk, then combined
with one-row summaries of the other chunks.

:func:`apply_by_group` uses this chunked path only for hot keys; all other groups share a single
shuffle and regular windows. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimtide.functions import ColumnOrName
from claimtide.operators.joins import attach
from claimtide.session import materialize, shuffle_partitions

# Session config: groups with roughly this many rows or more are split into chunks.
HOT_KEY_THRESHOLD_CONF = "spark.claimtide.hotGroupRows"
_DEFAULT_HOT_KEY_THRESHOLD = "100000"
_SAMPLES_PER_HOT_KEY = 100
_MIN_STORED_ROW_BYTES = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window computation that can be evaluated per chunk and then merged.

    Attributes:
        within: Computes the value over an ordered window.
        summary: Aggregates one chunk, given the column that orders its rows.
        carry: Computes a chunk's carry-in value, given the summaries and a window over the chunks.
        combine: Merges the chunk-local value and the carry-in value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


class Scan(Protocol):
    """Adds window measures per group, sorted by ``order``. Except for ranks, ``order`` must have no ties."""

    def __call__(
        self, rows: DataFrame, order: Sequence[ColumnOrName], **measures: WindowMeasure
    ) -> DataFrame: ...


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the current row; null until the first non-null value."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda chunk_sum, chunk_window: F.sum(chunk_sum).over(
            _preceding_frame(chunk_window)
        ),
        combine=lambda local, carry_in: coalesce(local + carry_in, local, carry_in),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return replace(
        running_sum(lit(1)),
        within=lambda window: F.row_number().over(window).cast("bigint"),
    )


def rank() -> WindowMeasure:
    """Compute the rank: one plus the number of rows that sort strictly before the current row."""
    return replace(
        running_sum(lit(1)), within=lambda window: F.rank().over(window).cast("bigint")
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the sum over the whole group, repeated on each row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda chunk_sum, chunk_window: F.sum(chunk_sum).over(
            _unbounded_frame(chunk_window)
        ),
        combine=lambda _, carry_in: carry_in,
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda chunk_max, chunk_window: F.max(chunk_max).over(
            _preceding_frame(chunk_window)
        ),
        combine=greatest,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Forward-fill with the last non-null value up to and including the current row."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda position: max_by(value, when(isnotnull(value), position)),
        carry=lambda chunk_last, chunk_window: last(chunk_last, ignorenulls=True).over(
            _preceding_frame(chunk_window)
        ),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the previous row (lag) as a struct; null for the first row."""
    return WindowMeasure(
        within=lambda window: lag(struct(*columns)).over(window),
        summary=lambda position: max_by(struct(*columns), position),
        carry=lambda chunk_last, chunk_window: lag(chunk_last).over(chunk_window),
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the next row (lead) as a struct; null for the last row."""
    return WindowMeasure(
        within=lambda window: lead(struct(*columns)).over(window),
        summary=lambda position: min_by(struct(*columns), position),
        carry=lambda chunk_first, chunk_window: lead(chunk_first).over(chunk_window),
    )


def scan_global(
    rows: DataFrame, order: Sequence[ColumnOrName], **measures: WindowMeasure
) -> DataFrame:
    """Add window measures over a global ordering. Every column is checkpointed, so keep the input narrow."""
    return _scan_chunked(
        ["_all"], rows.withColumn("_all", lit(0)), order, **measures
    ).drop("_all")


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures per group, sorted by ``order``; see :func:`apply_by_group`."""
    return apply_by_group(rows, keys, lambda df, scan: scan(df, order, **measures))


def apply_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which must process groups independently, choosing the scan by group size.

    Regular groups are repartitioned once by ``keys``, so ``transform`` can aggregate, deduplicate
    or scan within them without another shuffle. Hot-key rows are passed unshuffled and split into
    chunks by each scan. Hot-key detection reads the key columns of ``rows`` an extra time, so
    pass a source table or a checkpoint rather than the result of a shuffle.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = _detect_hot_keys(rows, key_hash)
    regular_rows = rows.filter(~key_hash.isin(hot_hashes)) if hot_hashes else rows
    result = transform(
        regular_rows.repartition(*keys), partial(_scan_single_window, keys)
    )
    return (
        result.unionByName(
            transform(
                rows.filter(key_hash.isin(hot_hashes)), partial(_scan_chunked, keys)
            )
        )
        if hot_hashes
        else result
    )


def _detect_hot_keys(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of hot keys, estimated by sampling. The sample affects performance, never results.

    Returns at most one key per shuffle partition; any further group is smaller than an average partition.
    Sampling is skipped if the input is too small for skew to matter.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, _DEFAULT_HOT_KEY_THRESHOLD)
    )
    if (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < threshold * _MIN_STORED_ROW_BYTES
    ):
        return []
    min_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
    sample_counts = (
        rows.select(key_hash.alias("group"))
        .sample(min_samples / threshold, seed=0)
        .groupBy("group")
        .count()
    )
    hot_keys = sample_counts.filter(col("count") >= min_samples).orderBy(desc("count"))
    return [
        row["group"] for row in hot_keys.take(shuffle_partitions(rows.sparkSession))
    ]


def _scan_single_window(
    keys: Sequence[str],
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _scan_chunked(
    keys: Sequence[str],
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    # Checkpoint so that summaries, windows and retried tasks all see the same chunk boundaries.
    chunks = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_piece": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    chunk_keys = ["_piece", *keys]
    summaries = chunks.groupBy(*chunk_keys).agg(
        *(
            measure.summary(col("_position")).alias(name)
            for name, measure in measures.items()
        )
    )
    chunk_window = Window.partitionBy(*keys).orderBy("_piece")
    carry_ins = summaries.select(
        *chunk_keys,
        *(
            measure.carry(col(name), chunk_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )
    partitioned = chunks.repartitionById(
        shuffle_partitions(rows.sparkSession), "_piece"
    )
    # Safe to broadcast: one row per chunk plus one per hot key, so at most twice the shuffle partition count.
    scanned = attach(
        _scan_single_window(chunk_keys, partitioned, order, **measures),
        broadcast(carry_ins),
        chunk_keys,
    )
    return scanned.select(
        *rows.columns,
        *(
            measure.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
