"""Generic data quality checks that return diagnostic details, whereas data tests only count failures."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from claimtide.functions import ColumnOrName
from claimtide.functions.dates import as_date, days_between, end_of_day
from claimtide.functions.money import TOTAL, zero_if_null, percent


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the null and blank values in each column in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_if(trim(name) == "" if dtype == "string" else lit(False)).alias(
                "blank_count"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.select(inline(array(*column_stats))).withColumns(
        {
            "null_pct": percent("null_count", "row_count"),
            "passed": col("null_count") == 0,
        }
    )


def check_freshness(
    df: DataFrame, column: str, as_of: date, max_days_behind: int
) -> DataFrame:
    """Check how many days the latest date or timestamp in ``column`` lags behind ``as_of``.

    Future-dated rows are counted separately so that a mistyped year cannot mask a stalled feed.
    """
    is_future = col(column) >= end_of_day(as_of)
    latest_date = as_date(F.max(when(~is_future, col(column))))
    return df.agg(
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        count_if(is_future).alias("future_rows"),
        latest_date.alias("newest_date"),
        days_between(latest_date, as_of).alias("days_behind"),
    ).withColumn("is_fresh", (col("days_behind") <= max_days_behind).eqNullSafe(True))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur on more than one row, with their ``row_count``."""
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows for each value outside its column's accepted list. Columns absent from ``df`` are ignored."""
    violations = [
        when(
            ~col(name).isin(*accepted[name]),
            struct(lit(name), col(name).cast("string").alias("value")),
        )
        for name in df.columns
        if name in accepted
    ]
    invalid_df = df.select(
        inline(
            array(*violations).cast(
                "array<struct<column_name: string, bad_value: string>>"
            )
        )
    )
    return (
        invalid_df.dropna()
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def count_orphan_references(
    parent: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows in each child table whose foreign key is null or has no match in ``parent``.

    Keys from all tables are aggregated in a single shuffle, so the parent is read once and
    duplicate keys on either side cause no join fan-out.
    """
    tables = [parent, *children.values()]
    keys = reduce(
        DataFrame.union,
        (df.select(key, lit(index).alias("side")) for index, df in enumerate(tables)),
    )
    key_counts = keys.groupBy(key).agg(
        *(
            count_if(col("side") == index).alias(f"uses_{index}")
            for index in range(len(tables))
        )
    )
    is_orphan = isnotnull(key) & (col("uses_0") == 0)

    def summarize_child(name: str, row_count: Column) -> Column:
        return struct(
            lit(name).alias("child_table"),
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(when(isnull(key), row_count))).alias("null_rows"),
            zero_if_null(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan & (row_count > 0)).alias("orphan_ids"),
        )

    summaries = [
        summarize_child(name, col(f"uses_{index}"))
        for index, name in enumerate(children, start=1)
    ]
    return key_counts.select(inline(array(*summaries)))


def bucket_variance(
    bucket_amount: ColumnOrName, reported_total: ColumnOrName
) -> Column:
    """Return an aggregate for the absolute difference between a group's bucket sum and its reported total."""
    return F.abs(F.sum(bucket_amount) - F.max(reported_total))


def reconcile_bucket_totals(
    df: DataFrame,
    bucket_amount: ColumnOrName,
    reported_total: ColumnOrName,
    tolerance: Decimal,
    per: Sequence[str] = ("payer_id",),
) -> DataFrame:
    """Compare each group's bucket sum with its reported total. A group passes if either is null."""
    variance = bucket_variance(bucket_amount, reported_total)
    return df.groupBy(*per).agg(
        F.sum(bucket_amount).cast(TOTAL).alias("sum_of_buckets"),
        F.max(reported_total).cast(TOTAL).alias("reported_total"),
        variance.cast(TOTAL).alias("variance"),
        (variance > lit(tolerance)).eqNullSafe(True).alias("is_failure"),
    )
