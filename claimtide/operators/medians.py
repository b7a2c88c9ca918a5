"""Exact medians of monetary amounts.

Spark's ``median`` keeps a counter for each of a group's distinct values in one task's memory.
That works for low-cardinality values such as day counts, but not for monetary amounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from claimtide.operators.scans import group_sum, running_sum, scan_groups


def exact_medians(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of ``value_col`` per key as ``output_col``, and the number of values as ``count``.

    ``frequencies`` must contain distinct rows with a non-null ``value_col`` and its frequency in
    ``count``. For an even number of values the median is the mean of the middle two.
    """
    tiebreakers = [
        column
        for column in frequencies.columns
        if column not in (*keys, value_col, "count")
    ]
    cumulative = scan_groups(
        frequencies,
        keys,
        [value_col, *tiebreakers],
        through=running_sum("count"),
        size=group_sum("count"),
    )
    # A value is a median candidate if at most half of the group lies on each side of it.
    count_below = col("through") - col("count")
    count_above = col("size") - col("through")
    candidates = cumulative.filter(
        greatest(count_below, count_above) * 2 <= col("size")
    )
    return candidates.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col),
        F.max("size").alias("count"),
    )
