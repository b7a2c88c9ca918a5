"""Accounts receivable aging: open receivable predicates, days outstanding and aging buckets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, element_at, lit, when

from claimtide.functions import ColumnOrName, as_column
from claimtide.functions.dates import Day, as_date, days_between
from claimtide.settings import Settings

# Terminal claim statuses, after which nothing more is collected.
CLOSED_STATUSES = ("PAID", "WRITTEN_OFF", "VOID")


def has_reportable_balance(settings: Settings) -> Column:
    """Return whether the claim's balance exceeds the reporting threshold."""
    return col("outstanding_balance") > lit(settings.min_balance)


def is_collectable() -> Column:
    """Return whether the claim has a positive balance and a non-null, open status. Never null."""
    has_open_status = coalesce(
        ~col("claim_status_code").isin(*CLOSED_STATUSES), lit(False)
    )
    return has_open_status & (col("outstanding_balance") > 0)


def is_open_receivable(settings: Settings) -> Column:
    """Return whether the claim qualifies for the aging mart. Never null."""
    return has_reportable_balance(settings) & is_collectable()


def is_not_void() -> Column:
    """Return whether the claim is not void. A null status counts as not void."""
    return ~col("claim_status_code").eqNullSafe("VOID")


def days_outstanding(
    as_of: Day,
    billed: ColumnOrName = "billed_date",
    paid: ColumnOrName | None = "paid_date",
) -> Column:
    """Return the days from billing to payment, or to ``as_of`` if unpaid.

    A claim stops aging on any payment, even a partial one. Pass ``paid=None`` to always age through ``as_of``.
    """
    return days_between(
        billed, as_date(as_of) if paid is None else coalesce(paid, as_date(as_of))
    )


def bucket_ranges(bounds: Sequence[int]) -> list[tuple[int, int]]:
    """Return the inclusive day range of each aging bucket except the open-ended one."""
    return list(zip([0, *(bound + 1 for bound in bounds)], bounds))


def bucket_labels(bounds: Sequence[int]) -> list[str]:
    """Return the aging bucket labels in ascending order, e.g. ``0-30``, ``31-60``, ``61-90`` and ``90+``."""
    return [
        *(f"{lower}-{upper}" for lower, upper in bucket_ranges(bounds)),
        f"{bounds[-1]}+",
    ]


def bucket_order(days: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Return the 1-based index of the aging bucket for ``days``.

    Null and negative ages are assigned to the oldest bucket so their balances are still reported.
    """
    days = as_column(days)
    bounds_exceeded = sum((days > bound).cast("int") for bound in bounds)
    return when(days >= 0, bounds_exceeded).otherwise(len(bounds)) + 1


def bucket_label(days: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Return the label of the aging bucket for ``days``."""
    return element_at(lit(bucket_labels(bounds)), bucket_order(days, bounds))
