"""Sum and ratio expressions. Monetary amounts stay decimal, and division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    call_function,
    coalesce,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from claimtide.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(12,2)"
BALANCE_TYPE = "decimal(14,2)"
TOTAL = "decimal(24,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Return zero if there are no non-null values."""
    if where is not None:
        amount = when(as_column(where), as_column(amount))
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(numerator, denominator) * 100


def signed_log(value: ColumnOrName) -> Column:
    """Apply a transform that is logarithmic for large values and also defined for zero and negative values.

    Computes ``asinh`` on the absolute value because Spark's version returns -Infinity for large negative inputs.
    """
    number = as_column(value).cast("double")
    return signum(number) * asinh(F.abs(number))


def rounded_score(score: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimal places to remove floating-point noise caused by summation order.

    Avoids Spark's ``round``, which converts each value to a decimal and is much slower.
    """
    return rint(score * 10**digits) / 10**digits


def count_as_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow."""
    return as_column(count).cast("decimal(16,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio to two decimal places, rounding half away from zero.

    Decimal division rounds its own result, so double rounding could round up a value just below the midpoint.
    Integer division in hundredths rounds only once.
    """
    numerator = as_column(numerator).cast("decimal(30,2)")
    denominator = as_column(denominator).cast("decimal(30,2)")
    abs_denominator = when(denominator != 0, F.abs(denominator))
    hundredths = integer_divide(
        F.abs(numerator) * 200 + abs_denominator, abs_denominator * 2
    )
    signed_hundredths = when(
        (numerator < 0) != (denominator < 0), -hundredths
    ).otherwise(hundredths)
    return (signed_hundredths * lit(Decimal("0.01"))).cast(TOTAL)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage to two decimal places, rounding half away from zero."""
    return rounded_ratio(as_column(numerator).cast(TOTAL) * 100, denominator)
