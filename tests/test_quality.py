from decimal import Decimal

from claimtide.quality import checks, jobs, suite
from claimtide.sources.schemas import RAW_CLAIMS, RAW_PAYMENTS
from tests.support import assert_same_rows, collect_as_dict

CENT = Decimal("0.01")


def test_suite_counts_failures_per_test_without_failing_fast(spark):
    df = spark.createDataFrame(
        [
            (1, "a", 1, 3),
            (1, "z", 2, 3),
            (None, None, 1, 9),
            (None, "z", 1, 9),
            (2, "a", 5, 5),
        ],
        "payer_id int, kind string, bucket int, reported int",
    )
    tests = [
        suite.not_null("kind"),
        suite.not_null("bucket"),
        suite.unique("payer_id"),
        suite.unique("payer_id", "kind"),
        suite.accepted_values("kind", ["a"]),
        suite.buckets_sum_to_total("bucket", "reported", CENT),
    ]
    results_df = suite.run_tests(df, "sheet", tests)
    assert_same_rows(
        results_df.drop("model").collect(),
        [
            ("not_null", "kind", 1, False),
            ("not_null", "bucket", 0, True),
            ("unique", "payer_id", 2, False),
            ("unique", "payer_id, kind", 0, True),
            ("accepted_values", "kind", 2, False),
            ("buckets_sum_to_total", "reported", 1, False),
        ],
    )
    assert not suite.all_passed(results_df)
    assert suite.all_passed(suite.run_tests(df.filter("payer_id = 2"), "sheet", tests))


def test_bucket_reconciliation_passes_within_tolerance_or_with_null_total(spark):
    totals = {1: Decimal("10.01"), 2: Decimal("10.02"), 3: Decimal("9.98"), 4: None}
    df = spark.createDataFrame(
        [(k, 10, v) for k, v in totals.items()],
        "plan int, part int, whole decimal(12,2)",
    )
    reconciled_df = checks.reconcile_bucket_totals(
        df, "part", "whole", CENT, per=["plan"]
    )
    assert collect_as_dict(reconciled_df, "plan", "is_failure") == {
        1: False,
        2: True,
        3: True,
        4: False,
    }


def test_only_empty_or_all_space_strings_count_as_blank(spark):
    df = spark.createDataFrame(["", "  ", "\t", " x ", None], "string")
    assert checks.profile_nulls(df).first()[1:] == (5, 1, 2, 20.0, False)


def test_accepted_values_can_be_overridden(spark, source):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, payer_type="medicare"),
        dict(claim_id=2, payer_type="tribal"),
    )
    violations_df = jobs.dq_accepted_values(
        spark, source.path, {"payer_type": ["TRIBAL"]}
    )
    assert_same_rows(
        violations_df.collect(), [("stg_claims", "payer_type", "MEDICARE", 1)]
    )


def test_row_is_stale_if_newer_version_was_loaded_first(spark, source):
    timestamps = ["2025-01-02", "2025-01-01", "2025-01-02", None, "2025-01-09", None]
    rows = [
        dict(claim_id=1, updated_at=timestamp, load_seq=load_seq)
        for load_seq, timestamp in enumerate(timestamps)
    ]
    source.deliver(
        RAW_CLAIMS,
        *rows,
        rows[1],
        dict(claim_id=None, load_seq=99),
        load_date="2025-01-10"
    )
    assert jobs.claim_load_audit(spark, source.path).drop(
        "load_date"
    ).first().asDict() == dict(
        row_count=8,
        repeated_rows=1,
        null_key_rows=1,
        new_claims=1,
        applied_updates=3,
        stale_rows=2,
        max_delay_days=9,
    )


def test_future_timestamp_does_not_mask_stale_source(spark, source):
    source.deliver(
        RAW_PAYMENTS,
        dict(created_at="2025-12-01 09:00"),
        dict(created_at="2052-12-01 09:00"),
        payment_id=1,
    )
    freshness = collect_as_dict(
        jobs.source_freshness(spark, source.path),
        "table_name",
        "future_rows",
        "days_behind",
        "is_fresh",
    )
    assert (freshness["raw_payments"], freshness["raw_claims"]) == (
        (1, 30, False),
        (0, None, False),
    )
