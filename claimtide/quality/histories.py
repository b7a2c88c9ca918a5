"""Data tests for the history tables, including reconciliation against current data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from claimtide.denials.monthly import get_history_table
from claimtide.functions.aging import bucket_labels
from claimtide.functions.codes import cast_ids_to_string
from claimtide.functions.dates import start_of_month
from claimtide.functions.money import total
from claimtide.operators.joins import attach
from claimtide.quality.suite import (
    DataTest,
    accepted_values,
    not_null,
    run_tests,
    unique,
)
from claimtide.receivables.history import snapshot_table
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import MART_RCM, read_published
from claimtide.sources.dictionary import RELATIONS
from claimtide.sources.schemas import ACCEPTED_VALUES
from claimtide.staging import Staged

_RECONCILIATION_TEST_NAME = "matches_current"


def run_history_tests(
    staged: Staged, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the status history, month-end snapshots and denial months under ``target`` without rebuilding them.

    The latest snapshot is reconciled against the published aging mart, so the two can match only at month end.
    """
    spark = staged.spark
    mart_path = f"{target}/{MART_RCM}"
    periods = read_published(spark, target, MART_RCM, "claim_status_history")
    snapshots = snapshot_table(spark, f"{mart_path}/ar_month_end_snapshots").read()
    denial_months = get_history_table(spark, f"{mart_path}/denial_months").read()

    status_column = "claim_status_code"
    unmatched_claims = attach(
        cast_ids_to_string(staged.claims),
        periods.filter("is_current"),
        ["claim_id", status_column],
        "left_anti",
    )
    latest_snapshot = snapshots.filter(
        col("snapshot_date") == settings.month_ends(1)[0]
    )
    aging_mart = read_published(spark, target, MART_RCM, "mart_ar_aging")
    denials = staged.denials.filter(isnotnull("denial_date")).withColumn(
        "denial_month", start_of_month("denial_date")
    )
    accepted_by_column = {
        **ACCEPTED_VALUES,
        "ar_aging_bucket": bucket_labels(settings.bucket_bounds),
    }

    def build_schema_tests(
        table_name: str, required_columns: Sequence[str], enum_column: str
    ) -> list[DataTest]:
        unique_key_test = replace(
            unique(*RELATIONS[f"{MART_RCM}.{table_name}"].key), column="*"
        )
        return [
            *map(not_null, required_columns),
            unique_key_test,
            accepted_values(enum_column, accepted_by_column[enum_column]),
        ]

    suites = {
        "claim_status_history": [
            (
                periods,
                build_schema_tests(
                    "claim_status_history",
                    [status_column, "opening_balance"],
                    status_column,
                ),
            ),
            (
                unmatched_claims,
                [DataTest(_RECONCILIATION_TEST_NAME, status_column, lit(True))],
            ),
        ],
        "ar_month_end_snapshots": [
            (
                snapshots,
                build_schema_tests(
                    "ar_month_end_snapshots",
                    ["payer_id", "outstanding_balance"],
                    "ar_aging_bucket",
                ),
            ),
            _build_reconciliation_test(
                latest_snapshot, aging_mart, "payer_id", "outstanding_balance", settings
            ),
        ],
        "denial_months_refresh": [
            (
                denial_months,
                build_schema_tests(
                    "denial_months", ["payer_id", "denied_amount"], "denial_category"
                ),
            ),
            _build_reconciliation_test(
                denial_months, denials, "denial_month", "denied_amount", settings
            ),
        ],
    }
    results = (
        run_tests(df, model, tests)
        for model, test_groups in suites.items()
        for df, tests in test_groups
    )
    return reduce(DataFrame.union, results)


def _build_reconciliation_test(
    stored_df: DataFrame,
    current_df: DataFrame,
    group_key: str,
    amount_column: str,
    settings: Settings,
) -> tuple[DataFrame, list[DataTest]]:
    """Return the union of stored and negated current amounts, and a test that each group nets to zero."""
    signed_amounts = stored_df.select(group_key, amount_column).union(
        current_df.select(group_key, -col(amount_column))
    )
    return signed_amounts, [
        DataTest(
            _RECONCILIATION_TEST_NAME,
            amount_column,
            F.abs(total(amount_column)) > lit(settings.tolerance),
            per=(group_key,),
        )
    ]
