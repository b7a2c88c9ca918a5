"""Many-to-one joins: lookups, group aggregates and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, row_number, struct

from claimtide.session import materialize


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup``, which must be unique on ``keys``.

    Adaptive query execution can split a skewed join partition only if both sides come directly
    from a shuffle. A plain join would reuse the partitioning of a lookup that was just grouped or
    deduplicated by the same keys, leaving all rows of a hot key in one task. Null-safe join keys
    are partitioned differently, so the lookup gets its own shuffle and skew splitting still
    applies. A lookup whose measured size is small is broadcast as usual.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``right_df``."""
    return attach(rows, right_df.select(key).dropna().distinct(), [key], "left_semi")


def join_one_to_many(
    rows: DataFrame, details: DataFrame, key: str, detail_key: str
) -> DataFrame:
    """Left-join ``rows``, unique on ``key``, to a few ``details`` each, one per ``detail_key``.

    ``has_detail`` flags matched rows. ``is_first`` is true on exactly one output row per input
    row, so both sides can be aggregated in one pass without double counting.
    """
    numbered = details.withColumn(
        "_number", row_number().over(Window.partitionBy(key).orderBy(detail_key))
    )
    flags = {
        "has_detail": isnotnull("_number"),
        "is_first": coalesce("_number", lit(1)) == 1,
    }
    return rows.join(numbered, key, "left").withColumns(flags).drop("_number")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``keys`` is empty.

    A window function would shuffle each entire group into one task. Instead, the input is
    materialized once and aggregated in parallel, and the aggregates are joined back.
    """
    rows = materialize(rows)
    if not keys:
        return rows.withColumns(
            {name: rows.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    return attach(
        rows,
        rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        keys,
    )


def asof_join(
    rows: DataFrame,
    as_of: Column,
    events: DataFrame,
    event_date_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add each row's nearest events as the structs ``before`` and ``after``.

    ``before`` is the key's last event strictly before the ``as_of`` date and ``after`` is its first
    event on or after it; either is null if there is none. ``events`` must have at most one row per
    key and date. ``rows`` is also reduced to distinct keys and dates before windowing, so each
    window partition is bounded by the date range, however many rows a key has.
    """
    rows = rows.withColumn("_day", as_of)
    event_cols = [name for name in events.columns if name not in keys]
    timeline = events.select(
        *keys, col(event_date_col).alias("_day"), struct(*event_cols).alias("_event")
    ).unionByName(rows.select(*keys, "_day").distinct(), allowMissingColumns=True)
    window = Window.partitionBy(*keys).orderBy("_day", "_is_event")
    before, after = (
        F.expr(f"{func_name}(_event) IGNORE NULLS").over(window)
        for func_name in ("lag", "lead")
    )
    nearest = timeline.withColumn("_is_event", isnotnull("_event")).withColumns(
        {"before": before, "after": after}
    )
    return attach(
        rows,
        nearest.filter(~col("_is_event")).drop("_event", "_is_event"),
        [*keys, "_day"],
    ).drop("_day")
