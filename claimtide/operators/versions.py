"""Ranking and deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, isnotnull, isnull, struct


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str], sequence_col: str = "load_seq"
) -> DataFrame:
    """Return the latest version per key by ``updated_at``, breaking ties by the highest ``sequence_col``.

    A null ``updated_at`` is treated as newer than any timestamp.
    """
    return first_row_per_key(
        versions, keys, [desc_nulls_first("updated_at"), desc(sequence_col)]
    )


def version_sort_key(sequence_col: str | None = None) -> Column:
    """Build a sort key that is highest for the version :func:`get_latest_versions` selects."""
    return struct(
        isnull("updated_at").alias("undated"),
        "updated_at",
        *([sequence_col] if sequence_col else [])
    )


def get_timestamped_versions(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` and ``updated_at``, keeping the last loaded row and dropping null timestamps."""
    return first_row_per_key(
        versions.filter(isnotnull("updated_at")),
        [key, "updated_at"],
        [desc("load_seq")],
    )
