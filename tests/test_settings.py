from datetime import date

import pytest

from claimtide import Settings


def test_lookback_starts_ninety_days_before_the_as_of_date():
    assert Settings().lookback_start == date(2025, 10, 2)


def test_month_ends_exclude_incomplete_month():
    assert Settings(as_of=date(2024, 3, 30)).month_ends(2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert Settings(as_of=date(2024, 3, 31)).month_ends(1) == [date(2024, 3, 31)]


@pytest.mark.parametrize("bounds", [(), (30, 30), (60, 30), (-1, 30)])
def test_bucket_bounds_must_be_non_negative_and_strictly_increasing(bounds):
    with pytest.raises(ValueError, match="bucket_bounds"):
        Settings(bucket_bounds=bounds)


def test_lookback_must_not_be_negative():
    with pytest.raises(ValueError, match="denial_lookback_days"):
        Settings(denial_lookback_days=-1)


def test_min_balance_must_not_be_a_float():
    with pytest.raises(TypeError, match="min_balance"):
        Settings(min_balance=0.01)
