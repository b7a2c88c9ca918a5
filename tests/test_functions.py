import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from claimtide.functions import aging, codes, dates, money


def evaluate(spark, schema, rows, *expressions):
    result_rows = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in result_rows]


def test_bucket_bounds_are_inclusive_and_invalid_ages_use_last_bucket(spark):
    expected = {
        0: ("0-30", 1),
        30: ("0-30", 1),
        31: ("31-60", 2),
        60: ("31-60", 2),
        61: ("61-90", 3),
        90: ("61-90", 3),
        91: ("90+", 4),
        -1: ("90+", 4),
        None: ("90+", 4),
    }
    bucket_exprs = aging.bucket_label("age", (30, 60, 90)), aging.bucket_order(
        "age", (30, 60, 90)
    )
    assert evaluate(
        spark, "age int", [(age,) for age in expected], *bucket_exprs
    ) == list(expected.values())


def test_bucket_labels_support_any_number_of_bounds():
    assert aging.bucket_labels((15,)) == ["0-15", "15+"]
    assert aging.bucket_labels((30, 60, 90, 120)) == [
        "0-30",
        "31-60",
        "61-90",
        "91-120",
        "120+",
    ]


def test_days_outstanding_ends_at_paid_date_unless_disabled(spark):
    as_of = date(2025, 3, 1)
    rows = [
        (date(2025, 1, 1), date(2025, 1, 11)),
        (date(2025, 1, 1), None),
        (None, None),
    ]
    age_exprs = aging.days_outstanding(as_of), aging.days_outstanding(as_of, paid=None)
    assert evaluate(spark, "billed_date date, paid_date date", rows, *age_exprs) == [
        (10, 59),
        (59, 59),
        (None, None),
    ]


def test_diagnosis_code_requires_three_alphanumerics_and_preserves_punctuation(spark):
    expected = {
        " e11.9 ": "E11.9",
        "E 11 9": "E 11 9",
        "e11\t": "E11\t",
    } | dict.fromkeys(["E-1", "é1.2", "", None])
    rows = [(code,) for code in expected]
    assert evaluate(
        spark, "code string", rows, codes.normalize_diagnosis_code("code")
    ) == list(expected.values())


def test_surrogate_keys_are_deterministic_and_unique(spark):
    pairs = list(product([None, "", "-", "a", "a-", "1:a", "0:"], repeat=2))
    keys = evaluate(
        spark, "a string, b string", pairs + pairs, codes.surrogate_key("a", "b")
    )
    assert keys[: len(pairs)] == keys[len(pairs) :]
    assert len(set(keys) - {None}) == len(pairs)


def test_percentages_round_half_up_without_double_rounding(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0.01",
            "1",
            "-1",
            "3",
            "800",
            "-800",
            "20000",
            "20000.01",
            "9999999999.99",
        )
    ]
    pairs = list(product(amounts, repeat=2))
    expected = [
        (100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for part, whole in pairs
    ]
    schema = "part decimal(24,2), whole decimal(24,2)"
    assert (
        evaluate(spark, schema, pairs, money.rounded_percent("part", "whole"))
        == expected
    )


def test_ratio_returns_null_for_zero_divisor_or_null_operand(spark):
    ratio_exprs = money.ratio("part", "whole"), money.rounded_ratio("part", "whole")
    assert set(
        evaluate(
            spark, "part int, whole int", [(1, 0), (1, None), (None, 1)], *ratio_exprs
        )
    ) == {(None, None)}


def test_signed_log_is_finite_for_largest_credit(spark):
    amounts = [Decimal("-9999999999.99"), Decimal(0), Decimal("12.50")]
    scaled = evaluate(
        spark,
        "amount decimal(12,2)",
        [(amount,) for amount in amounts],
        money.signed_log("amount"),
    )
    assert scaled == pytest.approx([math.asinh(amount) for amount in amounts])


def test_weeks_start_on_monday(spark):
    sunday = date(2025, 12, 28)
    monday = date(2025, 12, 29)
    assert evaluate(
        spark, "day date", [(sunday,), (monday,)], dates.start_of_week("day")
    ) == [date(2025, 12, 22), monday]


def test_end_of_day_is_exclusive_upper_bound(spark):
    rows = [(datetime(2025, 11, 30, 23, 59, 59, 999_999),), (datetime(2025, 12, 1),)]
    is_within_day = col("time") < dates.end_of_day(date(2025, 11, 30))
    assert evaluate(spark, "time timestamp_ntz", rows, is_within_day) == [True, False]
