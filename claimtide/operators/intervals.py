"""Date interval and daily time series operators. Each key is reduced to one row per day before windowing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lead,
    least,
    sequence,
    when,
)

from claimtide.functions.dates import days_between


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap_days: int = 0
) -> DataFrame:
    """Merge each key's inclusive ``first_day``..``last_day`` ranges into disjoint spans.

    Ranges are merged when separated by at most ``max_gap_days`` uncovered days. Returns the keys,
    a one-based ``span_number``, ``first_day``, ``last_day``, the ``range_count`` merged into the span
    and the ``gap_days`` since the previous span, which is null for the first.
    """
    starts = df.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day"), count("*").alias("ranges")
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = isnull("gap") | (col("gap") > max_gap_days)
    return (
        starts.withColumn("gap", days_between(previous_max_end, "first_day") - 1)
        .withColumn("span_number", count_if(is_span_start).over(window).cast("int"))
        .groupBy(*keys, "span_number")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("ranges").alias("range_count"),
            F.max(when(is_span_start, col("gap"))).alias("gap_days"),
        )
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    end: Column,
    flows: Sequence[str] = (),
) -> DataFrame:
    """Expand a sparse series, with rows only where a value changed, into one row per key and step.

    ``step`` is a date or integer column, unique within a key. Each row is repeated until the
    key's next row, and the last one through ``end`` inclusive; nothing later is returned. Columns
    named in ``flows`` are zero on the added rows, and all other values are forward-filled.
    """
    next_step = lead(step).over(Window.partitionBy(*keys).orderBy(step))
    expanded = (
        df.withColumn("_last", least(next_step - 1, end))
        .filter(col(step) <= col("_last"))
        .withColumn("_step", explode(sequence(step, "_last")))
    )
    zero_filled = {
        name: when(col("_step") == col(step), col(name)).otherwise(0) for name in flows
    }
    return expanded.withColumns({**zero_filled, step: col("_step")}).drop(
        "_last", "_step"
    )
