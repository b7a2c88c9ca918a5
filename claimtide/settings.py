"""Business settings shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise


@dataclass(frozen=True)
class Settings:
    """The reporting date and thresholds of a run.

    Jobs never derive business dates from the system clock, so past runs are reproducible.

    Attributes:
        as_of: Reference date for receivables aging and lookback windows.
        bucket_bounds: Inclusive upper bound of each aging bucket in days; a final bucket holds everything else.
        min_balance: A claim is a receivable only while its balance is strictly above this.
        denial_lookback_days: Lookback window for the denial mart and weekly trend.
        cash_variance_pct: Flag daily cash that deviates from the expected amount by more than this percentage.
        tolerance: Maximum difference at which two amounts still count as reconciled.
        filing_warning_days: An unbilled claim within this many days of its filing deadline is due soon.
        contract_variance_pct: Flag allowed amounts that deviate from the contract price by more than this percentage.
    """

    as_of: date = date(2025, 12, 31)
    bucket_bounds: tuple[int, ...] = (30, 60, 90)
    min_balance: Decimal = Decimal("0.01")
    denial_lookback_days: int = 90
    cash_variance_pct: Decimal = Decimal(10)
    tolerance: Decimal = Decimal("0.01")
    filing_warning_days: int = 30
    contract_variance_pct: Decimal = Decimal(10)

    def __post_init__(self) -> None:
        if not self.bucket_bounds or any(
            low >= high for low, high in pairwise((-1, *self.bucket_bounds))
        ):
            raise ValueError(
                f"bucket_bounds must be non-negative and rising, got {self.bucket_bounds}"
            )
        for name in ("denial_lookback_days", "filing_warning_days"):
            if getattr(self, name) < 0:
                raise ValueError(
                    f"{name} must not be negative, got {getattr(self, name)}"
                )
        for name in (
            "min_balance",
            "cash_variance_pct",
            "tolerance",
            "contract_variance_pct",
        ):
            if not isinstance(getattr(self, name), Decimal | int):
                raise TypeError(
                    f"{name} must be a Decimal, so that money is never compared as floating point"
                )

    @property
    def lookback_start(self) -> date:
        """Inclusive start date of the denial lookback window."""
        return self.as_of - timedelta(days=self.denial_lookback_days)

    def month_ends(self, count: int) -> list[date]:
        """Return the last ``count`` month ends on or before the as-of date, oldest first."""
        end_dates = []
        cursor_date = self.as_of + timedelta(days=1)
        for _ in range(count):
            cursor_date = cursor_date.replace(day=1) - timedelta(days=1)
            end_dates.append(cursor_date)
        return end_dates[::-1]


DEFAULTS = Settings()
