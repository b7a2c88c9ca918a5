"""Declarative data tests and a runner that applies them to any table.

Tests at the same grain (row-level, or grouped by the same key) are evaluated in a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from claimtide.functions.aging import bucket_labels
from claimtide.quality.checks import bucket_variance
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import MART_RCM, read_published
from claimtide.sources.schemas import ACCEPTED_VALUES, SERVICE_LINES


@dataclass(frozen=True, eq=False)
class DataTest:
    """A single assertion about a table.

    Attributes:
        name: The test type.
        column: The column that results are reported under.
        fails: The failure condition: a row predicate, or an aggregate expression for a grouped test.
        per: The grouping columns; empty for a row-level test.
    """

    name: str
    column: str
    fails: Column
    per: tuple[str, ...] = ()


def not_null(column: str) -> DataTest:
    """Build a test that fails for each row where ``column`` is null."""
    return DataTest("not_null", column, isnull(column))


def unique(*columns: str) -> DataTest:
    """Build a test that fails for each duplicate key. Nulls are treated as equal."""
    return DataTest("unique", ", ".join(columns), count("*") > 1, per=columns)


def accepted_values(column: str, values: Sequence[str]) -> DataTest:
    """Build a test that fails for each row where ``column`` is not in ``values``. Nulls pass."""
    return DataTest("accepted_values", column, ~col(column).isin(*values))


def buckets_sum_to_total(
    amount_column: str, total_column: str, tolerance: Decimal, per: str = "payer_id"
) -> DataTest:
    """Build a test that fails for each group whose bucket sum and reported total differ by more than ``tolerance``."""
    return DataTest(
        "buckets_sum_to_total",
        total_column,
        bucket_variance(amount_column, total_column) > lit(tolerance),
        per=(per,),
    )


def revenue_cycle_tests(settings: Settings = DEFAULTS) -> dict[str, list[DataTest]]:
    """Return the tests for the aging and denial marts, keyed by table name."""
    return {
        "mart_ar_aging": [
            *map(not_null, ["aging_id", "payer_id", "outstanding_balance"]),
            unique("aging_id"),
            accepted_values("ar_aging_bucket", bucket_labels(settings.bucket_bounds)),
            buckets_sum_to_total(
                "outstanding_balance", "payer_total_ar", settings.tolerance
            ),
        ],
        "mart_denial_summary": [
            *map(
                not_null,
                [
                    "denial_summary_id",
                    "payer_id",
                    "denial_reason_code",
                    "total_denied_amount",
                ],
            ),
            unique("denial_summary_id"),
            accepted_values("denial_category", ACCEPTED_VALUES["denial_category"]),
        ],
    }


def warehouse_tests(settings: Settings = DEFAULTS) -> dict[str, list[DataTest]]:
    """Return the tests for all marts, keyed by table name."""
    service_line_test = accepted_values("service_line", SERVICE_LINES)
    return {
        **revenue_cycle_tests(settings),
        "mart_cash_collections": [
            *map(not_null, ["posted_date", "payer_id", "cash_posted", "expected_cash"]),
            unique("posted_date", "payer_id"),
        ],
        "mart_patient_census": [
            *map(not_null, ["census_date", "service_line", "active_patients"]),
            unique("census_date", "service_line"),
            service_line_test,
        ],
        "mart_referral_to_start": [
            *map(not_null, ["referral_month", "service_line", "referral_count"]),
            unique("referral_month", "service_line"),
            service_line_test,
        ],
        "mart_therapy_days": [
            *map(not_null, ["patient_id", "service_line", "therapy_days"]),
            unique("patient_id", "service_line"),
            service_line_test,
        ],
    }


def run_tests(df: DataFrame, model: str, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its ``failure_count``. A failing test does not stop the others."""
    grains = dict.fromkeys(test.per for test in tests)
    counts = reduce(
        DataFrame.union,
        (_count_failures(df, [t for t in tests if t.per == grain]) for grain in grains),
    )
    return counts.select(
        lit(model).alias("model"), "*", (col("failure_count") == 0).alias("passed")
    )


def run_published_tests(
    spark: SparkSession,
    target: str,
    suites: Mapping[str, Sequence[DataTest]],
    namespace: str = MART_RCM,
) -> DataFrame:
    """Run the tests for each table published under ``target`` without rebuilding it."""
    results = (
        run_tests(read_published(spark, target, namespace, name), name, tests)
        for name, tests in suites.items()
    )
    return reduce(DataFrame.union, results)


def all_passed(results: DataFrame) -> bool:
    """Return whether every test in ``results`` passed."""
    return results.filter(~col("passed")).isEmpty()


def _count_failures(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    failure_flags = [
        test.fails.alias(f"fails_{index}") for index, test in enumerate(tests)
    ]
    flags_df = (
        df.groupBy(*tests[0].per).agg(*failure_flags)
        if tests[0].per
        else df.select(*failure_flags)
    )
    results = [
        struct(
            lit(test.name).alias("test_name"),
            lit(test.column).alias("column_name"),
            count_if(f"fails_{index}").alias("failure_count"),
        )
        for index, test in enumerate(tests)
    ]
    return flags_df.select(inline(array(*results)))
