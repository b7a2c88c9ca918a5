"""Small hand-calculated cases covering each job's boundary values, tie-breaking and null handling.

These verify the intended behavior independently of the reference SQL, which could share a bug with the jobs.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from claimtide import Settings
from claimtide.cli import get_all_jobs
from claimtide.quality.histories import run_history_tests
from claimtide.quality.suite import all_passed
from claimtide.sources.schemas import (
    DENIAL_REASONS,
    ICD_CODES,
    RAW_ADJUSTMENTS,
    RAW_CHARGES,
    RAW_CLAIMS,
    RAW_DENIALS,
    RAW_ORDERS,
    RAW_PATIENTS,
    RAW_PAYMENTS,
    RAW_REFERRALS,
    RAW_THERAPIES,
)
from claimtide.staging import Staged
from tests.support import assert_same_rows

OPEN = {"claim_status_code": "SUBMITTED"}
CENT = Decimal("0.01")


def days_ago(days):
    """Return the date the given number of days before the as-of date, 2025-12-31."""
    return date(2025, 12, 31) - timedelta(days=days)


def month(number, year=2025):
    return date(year, number, 1)


@pytest.fixture
def given(source):
    """Write row tuples to the named columns of a source table. Omitted keys are numbered from 1."""

    def deliver(table, columns, *rows, **defaults):
        records = (
            {table.key: i, **defaults, **dict(zip(columns.split(), row))}
            for i, row in enumerate(rows, 1)
        )
        source.deliver(table, *records)

    return deliver


@pytest.fixture
def expect(spark, source):
    """Assert that a job returns exactly the expected rows for the named columns."""

    def assert_job_output(job_name, columns, *expected, where="true", **options):
        result_df = get_all_jobs()[job_name](spark, source.path, **options)
        assert_same_rows(
            result_df.filter(where).select(*columns.split()).collect(), expected
        )

    return assert_job_output


def test_patient_deduplication_prefers_undated_then_latest_version_and_preserves_nulls(
    given, expect
):
    # The patient names are synthetic test data.
    versions = (
        (1, None, " Ash,  Al\t "),
        (1, days_ago(0), "Bo"),
        (2, days_ago(1), "Cy"),
        (2, days_ago(1), None),
        (None, None, "x"),
    )
    given(RAW_PATIENTS, "patient_id updated_at patient_name", *versions)
    expect("stg_patients", "patient_id patient_name", ("1", "Ash,  Al\t"), ("2", None))


def test_ledger_applies_sign_by_entry_kind_and_removes_duplicates(given, expect):
    given(RAW_CHARGES, "charge_id charge_amount", (1, 10), (1, 10), (2, None))
    given(RAW_PAYMENTS, "payment_amount", (-4,))
    given(RAW_ADJUSTMENTS, "adjustment_amount", (3,))
    expected = (
        ("CHARGE", "1", 10),
        ("CHARGE", "2", 0),
        ("PAYMENT", "1", 4),
        ("ADJUSTMENT", "1", -3),
    )
    expect("stg_billing_ledger", "entry_kind entry_id balance_effect", *expected)


def test_clinical_event_requires_patient_and_valid_date_range(given, expect):
    therapies = (
        (1, days_ago(1), days_ago(1)),
        (1, days_ago(1), days_ago(2)),
        (None, days_ago(1), None),
        (1, None, None),
        (1, days_ago(1), None),
    )
    given(RAW_THERAPIES, "patient_id start_date end_date", *therapies)
    expect(
        "stg_clinical_events", "record_id", ("2",), ("3",), ("4",), where="NOT is_valid"
    )


def test_custom_bucket_bounds_are_inclusive_for_each_aging_basis(given, expect):
    claims = (
        (1, days_ago(45), None),
        (2, days_ago(46), days_ago(40)),
        (4, days_ago(180), None),
        (8, days_ago(181), None),
        (16, None, None),
    )
    given(RAW_CLAIMS, "billed_amount billed_date paid_date", *claims, **OPEN)
    to_as_of = [
        ("TO_AS_OF", *bucket)
        for bucket in (("0-45", 1), ("46-90", 2), ("91-180", 4), ("180+", 24))
    ]
    to_payment = [
        ("TO_PAYMENT", *bucket) for bucket in (("0-45", 3), ("91-180", 4), ("180+", 24))
    ]
    expect(
        "aging_custom_buckets",
        "basis bucket outstanding_balance",
        *to_as_of,
        *to_payment,
    )


def test_exclusion_bridge_assigns_first_matching_disposition(given, expect):
    claims = {
        ("CREDIT", False): (-CENT, None, None),
        ("SETTLED", False): (CENT, None, None),
        ("NO_STATUS", False): (2 * CENT, None, None),
        ("CLOSED", False): (3, "void", None),
        ("NO_BILLED_DATE", True): (4, "DRAFT", None),
        ("NEGATIVE_AGE", True): (5, "DENIED", days_ago(-1)),
        ("AGED", True): (6, "DENIED", days_ago(0)),
    }
    given(RAW_CLAIMS, "billed_amount claim_status_code billed_date", *claims.values())
    expect(
        "ar_exclusion_bridge",
        "disposition in_mart balance",
        *((*outcome, row[0]) for outcome, row in claims.items()),
    )


def test_worklist_ranks_open_denials_first_and_keeps_top_25(given, expect):
    given(RAW_CLAIMS, "billed_amount", *[(5,)] * 28, (9,), (1,), **OPEN)
    given(RAW_DENIALS, "claim_id appeal_status", (30, "PENDING"), (28, "UPHELD"))
    expected = [
        (rank, str(claim_id), 30)
        for rank, claim_id in enumerate([30, 29, *range(1, 24)], 1)
    ]
    expect("ar_review_worklist", "review_rank claim_id payer_open_claims", *expected)


def test_rollup_counts_distinct_patients_per_level_and_weights_only_valid_ages(
    given, expect
):
    claims = ("A", 10, days_ago(90)), ("A", 30, days_ago(91)), (None, 5, days_ago(-1))
    given(
        RAW_CLAIMS, "plan_name billed_amount billed_date", *claims, patient_id=1, **OPEN
    )
    expect(
        "ar_executive_rollup",
        "rollup_level plan_name patient_count outstanding_balance balance_over_90 weighted_age_days",
        *((level, None, 1, 45, 30, 90.75) for level in ("TOTAL", "TYPE", "PAYER")),
        ("PLAN", "A", 1, 40, 30, 90.75),
        ("PLAN", None, 1, 5, 0, None),
    )


def test_days_in_ar_uses_90_day_billing_window(given, expect):
    claims = (
        (1, days_ago(89), "DENIED"),
        (1, days_ago(0), None),
        (1, days_ago(0), "VOID"),
        (1, days_ago(-1), "PAID"),
    )
    given(
        RAW_CLAIMS,
        "payer_id billed_date claim_status_code",
        *claims,
        (2, days_ago(90), "DENIED"),
        billed_amount=10,
    )
    expect(
        "days_in_ar",
        "payer_id days_in_ar overall_days_in_ar",
        ("1", 45, 90),
        ("2", None, 90),
    )


def test_top_80_excludes_accounts_after_cumulative_share_reaches_80_percent(
    given, expect
):
    given(
        RAW_CLAIMS,
        "patient_id billed_amount",
        (10, 20),
        (9, 20),
        (11, 30),
        (11, 30),
        (None, 500),
        **OPEN,
    )
    expected = ("11", 1, 60, True), ("9", 2, 80, True), ("10", 3, 100, False)
    expect(
        "patient_ar_concentration",
        "patient_id account_rank cumulative_pct in_top_80",
        *expected,
    )


def test_diagnosis_hierarchy_counts_claim_once_per_ancestor_despite_cycles(
    given, expect
):
    given(
        ICD_CODES,
        "icd_code parent_code",
        ("A", "B"),
        ("B", "A"),
        ("A1", "A"),
        ("Z", None),
    )
    given(
        RAW_CLAIMS,
        "primary_icd10_code billed_amount",
        ("a1", 1),
        ("B", 2),
        ("X", 4),
        patient_id=1,
        **OPEN,
    )
    expected = (
        ("A", 0, 2, 1, 3),
        ("B", 1, 2, 1, 3),
        ("A1", 1, 1, 1, 1),
        ("Z", 0, 0, 0, 0),
    )
    expect(
        "diagnosis_hierarchy_ar",
        "icd_code own_claims total_claims total_patients total_balance",
        *expected,
    )


def test_status_history_starts_new_period_when_status_recurs(given, expect):
    versions = (
        (days_ago(4), "A"),
        (days_ago(3), "B"),
        (days_ago(3), None),
        (days_ago(2), None),
        (days_ago(1), "a"),
        (None, "C"),
    )
    given(RAW_CLAIMS, "updated_at claim_status_code", *versions, claim_id=1)
    expected = (1, "A", 1, False), (2, None, 2, False), (3, "A", 1, True)
    expect(
        "claim_status_history",
        "period_number claim_status_code version_count is_current",
        *expected,
    )


def test_month_end_snapshot_includes_versions_through_end_of_day(given, expect):
    versions = (
        ("2025-09-30 23:59:59.999999", "DENIED"),
        ("2025-11-01 00:00", "PAID"),
        (None, "DENIED"),
    )
    given(
        RAW_CLAIMS,
        "updated_at claim_status_code",
        *versions,
        claim_id=1,
        billed_date="2025-08-31",
        billed_amount=1,
    )
    expected = (date(2025, 9, 30), "0-30"), (date(2025, 10, 31), "61-90")
    expect("ar_month_end_snapshots", "snapshot_date ar_aging_bucket", *expected)


def test_roll_rates_track_aged_closed_and_new_claims(given, expect):
    versions = [(claim_id, days_ago(31), "DENIED") for claim_id in (1, 2, 3, 4)] + [
        (4, days_ago(0), "PAID"),
        (5, days_ago(30), "DRAFT"),
    ]
    given(
        RAW_CLAIMS,
        "claim_id updated_at claim_status_code",
        *versions,
        billed_date=days_ago(60),
        billed_amount=10,
    )
    expected = (
        ("0-30", "31-60", 30, 30, 0.75),
        ("0-30", "CLOSED", 10, 0, 0.25),
        ("ABSENT", "31-60", 0, 10, 1),
    )
    expect(
        "ar_roll_rates",
        "from_state to_state from_balance to_balance roll_rate",
        *expected,
    )


def test_reserve_ignores_undated_versions_and_payments_after_as_of_date(given, expect):
    versions = (
        ("2024-06-30 23:59", 0),
        ("2025-06-30 23:59", 25),
        ("2025-07-01 00:00", 50),
        (None, 90),
    )
    given(
        RAW_CLAIMS,
        "updated_at paid_amount",
        *versions,
        claim_id=1,
        billed_amount=100,
        **OPEN,
    )
    midyear_settings = Settings(as_of=date(2025, 6, 30))
    expect(
        "ar_reserve_estimate",
        "outstanding_balance loss_rate reserve_amount",
        (75, 0.75, 56.25),
        settings=midyear_settings,
    )


def test_rollforward_carries_balances_and_groups_unmatched_entries_under_null_payer(
    given, expect
):
    given(
        RAW_CLAIMS,
        "payer_id updated_at",
        (8, days_ago(2)),
        (7, days_ago(1)),
        claim_id=1,
    )
    given(
        RAW_CHARGES,
        "charge_id charge_date",
        (1, month(1)),
        (1, month(1)),
        (2, None),
        claim_id=1,
        charge_amount=100,
    )
    given(
        RAW_PAYMENTS,
        "claim_id payment_amount",
        (1, 30),
        (None, 1),
        (404, 2),
        posted_date="2025-03-31",
    )
    given(RAW_ADJUSTMENTS, "claim_id adjustment_amount", (1, 30), posted_date=month(3))
    expected = (
        ("7", month(1), 0, 100),
        ("7", month(3), 100, 40),
        (None, month(3), 0, -3),
    )
    expect(
        "ar_rollforward",
        "payer_id ledger_month opening_balance closing_balance",
        *expected,
    )


def test_weekly_trend_compares_with_previous_calendar_week(given, expect):
    denials = (
        (1, "2025-10-01"),
        (2, "2025-10-02"),
        (2, "2025-10-05"),
        (3, "2025-10-06"),
        (4, "2025-10-20"),
    )
    given(RAW_DENIALS, "denial_id denial_date", *denials, denied_amount=1)
    expected = (
        (date(2025, 9, 29), 1, 0, 2),
        (date(2025, 10, 6), 1, 1, 3),
        (date(2025, 10, 20), 1, 0, 4),
    )
    expect(
        "denial_weekly_trend",
        "denial_week denial_count previous_week_count cumulative_denied",
        *expected,
    )


def test_backlog_merges_rows_per_denial_and_fills_date_gaps(given, expect):
    denials = (
        (1, days_ago(3), None, 5),
        (1, days_ago(2), days_ago(1), 7),
        (2, days_ago(3), days_ago(9), 50),
        (3, days_ago(0), days_ago(-1), None),
    )
    given(
        RAW_DENIALS,
        "denial_id denial_date resolved_date denied_amount",
        *denials,
        (4, days_ago(-1), None, 1),
    )
    expected = (
        (days_ago(3), 2, 1, 1, 7),
        (days_ago(2), 0, 0, 1, 7),
        (days_ago(1), 0, 1, 0, 0),
        (days_ago(0), 1, 0, 1, 0),
    )
    expect(
        "open_denial_backlog",
        "backlog_date opened resolved backlog backlog_amount",
        *expected,
    )


def test_denial_rates_count_billed_claims_not_denials(given, expect):
    given(RAW_CLAIMS, "billed_date", *[(days_ago(0),)] * 4, (None,))
    given(
        RAW_DENIALS,
        "claim_id denial_reason_code",
        (1, "A"),
        (1, "a"),
        (1, None),
        (2, "A"),
        (3, None),
        (5, "B"),
    )
    expect(
        "denial_rates",
        "denial_reason_code denial_rate_pct any_reason_rate_pct",
        ("A", 50, 75),
        (None, 50, 75),
    )


def test_trailing_first_pass_rate_spans_three_calendar_months(given, expect):
    given(
        RAW_CLAIMS,
        "billed_date paid_amount",
        (month(1), 5),
        (month(3), CENT),
        (month(4), 0),
    )
    given(RAW_DENIALS, "claim_id", (1,), (1,))
    expected = (month(1), 1, 0, 0), (month(3), 0, 100, 50), (month(4), 0, None, 100)
    expect(
        "first_pass_rate",
        "billed_month reworked_claims first_pass_pct trailing_pct",
        *expected,
    )


def test_denial_drivers_require_minimum_claim_count_and_lift(given, expect):
    # A driver needs at least 20 claims and a lift of at least 1.5.
    # Of 100 claims, 20 are denied: 6 of 20 for A, 9 of 19 for B and 5 of 20 for C.
    codes = [("A",)] * 20 + [("B",)] * 19 + [("C",)] * 20 + [(None,)] * 41
    given(RAW_CLAIMS, "procedure_code", *codes, billed_date=days_ago(0))
    given(RAW_DENIALS, "claim_id", *zip([*range(1, 7), *range(21, 30), *range(40, 45)]))
    expect("denial_drivers", "procedure_code claim_count lift", ("A", 20, 1.5))


def test_appeal_outcomes_ignore_exact_duplicates_and_negative_durations(given, expect):
    overturned = 1, "OVERTURNED", days_ago(6)
    denials = (
        overturned,
        overturned,
        (1, "PENDING", days_ago(10)),
        (2, "UPHELD", days_ago(11)),
        (3, None, None),
    )
    given(
        RAW_DENIALS,
        "denial_id appeal_status appeal_date",
        *denials,
        denial_date=days_ago(10),
    )
    expect(
        "appeal_outcomes",
        "denial_rows appeal_rate_pct overturn_rate_pct avg_days_to_appeal",
        (4, 75, 50, 2),
    )


def test_category_mismatch_requires_both_categories_non_null(given, expect):
    given(
        DENIAL_REASONS,
        "denial_reason_code denial_category",
        ("A", "CODING"),
        ("b", "CODING"),
    )
    denials = (
        (1, "a", "clinical"),
        (1, "A", "OTHER"),
        (2, "A", None),
        (3, "A", "coding"),
        (4, "b", "OTHER"),
    )
    given(RAW_DENIALS, "denial_id denial_reason_code denial_category", *denials)
    expected = ("A", True, 3, 1), ("B", False, 1, 0)
    expect(
        "denial_reason_lookup",
        "denial_reason_code is_listed denial_count category_mismatches",
        *expected,
    )


def test_same_day_denials_are_ordered_by_id(given, expect):
    denials = (
        (10, days_ago(5), "B"),
        (9, days_ago(5), "A"),
        (9, days_ago(5), "a"),
        (2, days_ago(3), "A"),
        (1, days_ago(0), None),
    )
    given(RAW_DENIALS, "denial_id denial_date denial_reason_code", *denials, claim_id=1)
    expected = ("A", "B", 0, 0.5), ("B", "A", 2, 1), ("A", None, 3, 0.5)
    expect(
        "repeat_denials",
        "previous_reason_code next_reason_code avg_days_between share_of_previous",
        *expected,
    )


def test_claim_state_uses_latest_version_strictly_before_denial_date(given, expect):
    versions = (days_ago(5), "A"), (days_ago(5), "B"), (days_ago(4), "C"), (None, "D")
    given(RAW_CLAIMS, "updated_at claim_status_code", *versions, claim_id=1)
    given(RAW_DENIALS, "denial_date", (days_ago(4),), (days_ago(5),), claim_id=1)
    expect(
        "claim_state_at_denial",
        "denial_id claim_status_code later_versions",
        ("1", "B", 1),
        ("2", None, 3),
    )


def test_write_off_is_attributed_to_latest_denial_on_or_before_posted_date(
    given, expect
):
    denials = (
        (9, days_ago(5), "A"),
        (10, days_ago(5), None),
        (10, days_ago(5), "C"),
        (10, days_ago(5), "B"),
        (11, days_ago(4), "D"),
    )
    given(RAW_DENIALS, "denial_id denial_date denial_category", *denials, claim_id=1)
    adjustments = (
        ("bad_debt", days_ago(5), 1),
        ("BAD_DEBT", days_ago(6), 2),
        ("CONTRACTUAL", days_ago(5), 4),
    )
    given(
        RAW_ADJUSTMENTS,
        "adjustment_type posted_date adjustment_amount",
        *adjustments,
        claim_id=1,
    )
    expect(
        "write_off_analysis",
        "after_denial denial_category written_off",
        (True, "B", 1),
        (False, None, 2),
    )


def test_monthly_cash_uses_prior_calendar_month_and_resets_year_to_date(given, expect):
    given(RAW_CLAIMS, "claim_id", (1,), (1,))
    payments = (
        (1, 1, month(12, 2024), 5),
        (2, 404, month(1), 10),
        (3, None, month(1), -3),
        (4, 1, month(3), 1),
    )
    given(RAW_PAYMENTS, "payment_id claim_id posted_date payment_amount", *payments * 2)
    expected = (
        (month(12, 2024), 5, 0, 0, 0, 5),
        (month(1), 10, -3, 7, 5, 7),
        (month(3), 1, 0, 0, 0, 8),
    )
    expect(
        "cash_monthly",
        "posted_month receipts refunds unapplied_cash prior_month_cash year_to_date_cash",
        *expected,
    )


def test_scorecard_ranks_ties_equally_and_interpolates_median_days_to_pay(
    given, expect
):
    first_payer_claims = (
        (1, "b", days_ago(9), 8, 2, 1),
        (1, "a", days_ago(6), 0, 9, 1),
        (1, None, days_ago(11), 8, 6, 1),
        (1, None, None, 8, 0, 1),
    )
    other_payer_claims = (2, None, None, None, None, 4), (3, None, None, None, None, 3)
    columns = "payer_id payer_name paid_date allowed_amount paid_amount billed_amount"
    given(
        RAW_CLAIMS,
        columns,
        *first_payer_claims,
        *other_payer_claims,
        billed_date=days_ago(10),
    )
    given(RAW_DENIALS, "claim_id", (1,), (1,))
    expect(
        "payer_scorecard",
        "payer_id payer_name net_collection_pct denial_rate_pct median_days_to_pay volume_rank",
        ("1", "a", 50, 25, 2.5, 1),
        ("2", None, None, 0, None, 1),
        ("3", None, None, 0, None, 3),
    )


def test_censored_claim_stays_at_risk_through_last_observed_day(given, expect):
    claims = (
        (days_ago(20), days_ago(15)),
        (days_ago(5), None),
        (days_ago(6), days_ago(-1)),
        (days_ago(10), days_ago(0)),
        (days_ago(4), None),
        (days_ago(1), days_ago(2)),
    )
    given(RAW_CLAIMS, "billed_date paid_date", *claims)
    expect(
        "time_to_payment_curve",
        "days_since_billing at_risk unpaid_share",
        (5, 4, 0.75),
        (10, 1, 0),
    )


def test_billing_is_late_after_30_days(given, expect):
    billed_dates = [(days_ago(40 - lag),) for lag in [0] * 8 + [30, 31, -1]]
    given(
        RAW_CLAIMS,
        "billed_date",
        *billed_dates,
        (None,),
        service_date=days_ago(40),
        billed_amount=2,
    )
    expect(
        "billing_lag",
        "claim_count unbilled_amount late_claims avg_lag_days p90_lag_days",
        (12, 2, 1, 6.1, 30),
    )


def test_authorization_date_range_is_inclusive(given, expect):
    given(
        RAW_ORDERS,
        "auth_start_date auth_end_date",
        (days_ago(9), days_ago(5)),
        (None, None),
        (None, days_ago(5)),
    )
    claims = (
        (1, days_ago(10)),
        (1, days_ago(3)),
        (2, days_ago(5)),
        (404, days_ago(5)),
        (1, days_ago(9)),
        (1, days_ago(5)),
        (3, days_ago(300)),
    )
    given(RAW_CLAIMS, "order_id service_date", *claims)
    given(RAW_DENIALS, "claim_id denial_category", (1, "authorization"), (2, "CODING"))
    out_of_range = ("1", "TOO_EARLY", 1, True), ("2", "EXPIRED", 2, False)
    missing_auth = ("3", "NO_APPROVAL", None, False), ("4", "NO_ORDER", None, False)
    expect(
        "authorization_gaps",
        "claim_id gap_reason days_outside denied_for_authorization",
        *out_of_range,
        *missing_auth,
    )


def test_therapy_counts_as_billed_with_claim_on_start_or_end_date(given, expect):
    therapies = (
        (days_ago(9), days_ago(5)),
        (days_ago(5), days_ago(2)),
        (days_ago(4), None),
        (days_ago(9), days_ago(6)),
    )
    given(RAW_THERAPIES, "start_date end_date", *therapies, patient_id=1)
    given(
        RAW_CLAIMS,
        "service_date claim_status_code",
        (days_ago(5), None),
        (days_ago(1), "VOID"),
        (days_ago(-1), None),
        patient_id=1,
    )
    expect(
        "unbilled_therapy",
        "therapy_id covered_days previous_service_date",
        ("3", 5, days_ago(5)),
        ("4", 4, None),
    )


def test_reconciliation_tolerates_one_cent_difference(given, expect):
    given(RAW_CLAIMS, "billed_amount", (10 + CENT,), (10 - 2 * CENT,), (None,))
    given(
        RAW_CHARGES,
        "charge_id claim_id",
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 4),
        (4, None),
        charge_amount=10,
    )
    expected = (
        ("2", "MISMATCH", -2 * CENT),
        ("3", "NO_ENTRIES", 0),
        ("4", "NO_CLAIM", -10),
    )
    expect("ledger_reconciliation", "claim_id finding billed_difference", *expected)


def test_refunds_reduce_refund_due_but_not_below_zero(given, expect):
    given(RAW_CLAIMS, "paid_amount", (15,), (10 + CENT,), (10,), billed_amount=10)
    given(
        RAW_PAYMENTS,
        "claim_id payment_amount posted_date",
        (1, 15, days_ago(9)),
        (1, -2, days_ago(1)),
        (2, -1, days_ago(1)),
    )
    expect(
        "credit_balances",
        "claim_id credit_amount refund_due days_held",
        ("1", 5, 3, 9),
        ("2", CENT, 0, None),
    )


def test_underpayment_requires_payer_payment_and_shortfall_over_one_cent(given, expect):
    given(RAW_CLAIMS, "patient_responsibility", *[(2,)] * 4, allowed_amount=12)
    payments = (
        (1, "PAYER", 10 - CENT),
        (2, "PAYER", 10),
        (2, "PAYER", -3),
        (2, "PATIENT", 3),
        (3, "PATIENT", 1),
    )
    given(
        RAW_PAYMENTS,
        "claim_id payment_source payment_amount",
        *payments,
        (4, "payer", None),
    )
    expect(
        "underpaid_claims",
        "claim_id shortfall payer_shortfall",
        ("2", 3, 13),
        ("4", 10, 13),
    )


def test_overlapping_therapy_days_count_once(given, expect):
    therapies = (
        (days_ago(9), days_ago(6)),
        (days_ago(8), days_ago(7)),
        (days_ago(5), days_ago(5)),
        (days_ago(1), days_ago(-9)),
        (days_ago(3), days_ago(4)),
    )
    given(RAW_THERAPIES, "start_date end_date", *therapies, patient_id=1)
    expect(
        "mart_therapy_days",
        "therapy_count therapy_days longest_gap_days covered_share",
        (4, 7, 3, 0.7),
    )


def test_referral_to_start_uses_earliest_therapy_across_orders(given, expect):
    given(RAW_REFERRALS, "received_at", *[("2025-12-21 23:00",)] * 4)
    given(RAW_ORDERS, "referral_id", (1,), (1,), (2,), (3,))
    given(
        RAW_THERAPIES,
        "order_id start_date",
        (1, days_ago(2)),
        (2, days_ago(7)),
        (3, days_ago(10)),
        (4, days_ago(11)),
    )
    columns = "referral_count started_count backdated_count median_days_to_start max_days_to_start"
    expect("mart_referral_to_start", columns, (4, 2, 1, 1.5, 3))


def test_care_episodes_split_on_gaps_over_7_days_and_flag_restarts_within_30_days(
    given, expect
):
    given(
        RAW_THERAPIES,
        "start_date end_date",
        *((days_ago(days), days_ago(days)) for days in (100, 92, 83, 52, 20)),
        patient_id=1,
    )
    expected = (1, 2, None, False), (2, 1, 8, True), (3, 1, 30, True), (4, 1, 31, False)
    expect(
        "care_episodes", "episode_number therapy_count gap_days is_restart", *expected
    )


def test_funnel_counts_distinct_referrals_independently_per_stage(given, expect):
    given(
        RAW_REFERRALS, "referral_status", ("accepted",), ("DECLINED",), (None,), (None,)
    )
    given(RAW_ORDERS, "referral_id", (1,), (1,), (2,), (3,))
    given(
        RAW_THERAPIES,
        "order_id start_date",
        (1, days_ago(1)),
        (1, days_ago(2)),
        (2, days_ago(1)),
        (3, None),
    )
    given(
        RAW_CLAIMS,
        "order_id billed_date paid_amount",
        (1, None, 5),
        (3, days_ago(1), 7),
        (4, days_ago(1), None),
    )
    expect(
        "referral_funnel",
        "accepted ordered started billed paid_amount start_rate_pct",
        (1, 3, 1, 2, 12, 25),
    )


def test_renewal_chains_treat_orphan_as_root_and_flag_cycles(given, expect):
    given(RAW_ORDERS, "previous_order_id", (404,), (1,), (2,), (4,), (4,))
    given(RAW_CLAIMS, "order_id billed_amount", (1, 1), (3, 2), (4, 4))
    chain_rows = [
        (str(order_id), "1", order_id - 1, 3, False) for order_id in (1, 2, 3)
    ]
    cycle_rows = [(order_id, None, None, None, True) for order_id in "45"]
    expect(
        "order_renewal_chains",
        "order_id root_order_id renewal_number chain_billed is_looped",
        *chain_rows,
        *cycle_rows,
    )


def test_expiring_authorizations_ignore_self_referencing_and_cancelled_renewals(
    given, expect
):
    active_orders = [
        ("ACTIVE", days_ago(0), 1),
        *(("ACTIVE", days_ago(days), None) for days in (-14, -15, 3, 3)),
    ]
    given(
        RAW_ORDERS,
        "order_status auth_end_date previous_order_id",
        *active_orders,
        ("CANCELLED", None, 4),
        (None, None, 5),
    )
    given(RAW_THERAPIES, "order_id", *zip(range(1, 6)), start_date=days_ago(30))
    expect(
        "expiring_authorizations", "order_id days_left", ("1", 0), ("2", 14), ("4", -3)
    )


def test_mart_checks_fail_on_renamed_payer_and_unmatched_denial(given, expect):
    given(
        RAW_CLAIMS,
        "payer_name",
        ("Old",),
        ("New",),
        payer_id=7,
        billed_amount=1,
        **OPEN,
    )
    given(
        RAW_DENIALS,
        "denial_category",
        ("OTHER",),
        ("OTHER",),
        denial_id=3,
        denial_date=days_ago(0),
        denied_amount=1,
    )
    null_failures = ("not_null", "payer_id", 1), ("not_null", "denial_reason_code", 1)
    other_failures = ("unique", "aging_id", 1), (
        "accepted_values",
        "denial_category",
        1,
    )
    expect(
        "mart_test_suite",
        "test_name column_name failure_count",
        *null_failures,
        *other_failures,
        where="NOT passed",
    )
    duplicates = ("stg_denials", "3", None, 2), ("mart_ar_aging", None, "7", 2)
    expect("dq_unique", "model denial_id payer_id row_count", *duplicates)


def test_aging_pivot_check_fails_when_unbucketed_balance_exceeds_one_cent(
    given, expect
):
    claims = (
        (1, days_ago(0), 9, "DENIED"),
        (1, None, 2 * CENT, "DENIED"),
        (2, days_ago(-1), CENT, "PAID"),
    )
    given(RAW_CLAIMS, "payer_id billed_date billed_amount claim_status_code", *claims)
    expect(
        "ar_bucket_sum_check",
        "model payer_id variance is_failure failure_count",
        ("mart_ar_aging", "1", 0, False, 0),
        ("ar_aging_pivot", "1", 2 * CENT, True, 1),
        ("ar_aging_pivot", "2", CENT, False, 1),
        settings=Settings(min_balance=0),
    )


def test_history_checks_fail_when_stored_histories_are_stale(
    spark, source, target, given, expect
):
    claim = dict(
        claim_id=1, payer_id=1, billed_amount=10, updated_at=days_ago(0), **OPEN
    )
    given(RAW_CLAIMS, "paid_amount", (0,), **claim)
    given(
        RAW_DENIALS,
        "denial_date denied_amount",
        (month(1), 5),
        (month(2), 5),
        payer_id=1,
    )
    expect("history_test_suite", "passed", *[(True,)] * 15, target=target)
    given(RAW_CLAIMS, "paid_amount claim_status_code", (2 * CENT, "DENIED"), **claim)
    given(
        RAW_DENIALS,
        "denial_date denied_amount",
        (month(1), CENT),
        (month(2), 2 * CENT),
        (month(3), 1),
        (None, 1),
    )
    expect("mart_ar_aging", "outstanding_balance", (10 - 2 * CENT,), target=target)
    results_df = run_history_tests(Staged(spark, source.path), target)
    expected_failures = (
        ("claim_status_code", 1),
        ("outstanding_balance", 1),
        ("denied_amount", 2),
    )
    assert_same_rows(
        results_df.filter("NOT passed")
        .select("column_name", "failure_count")
        .collect(),
        expected_failures,
    )
    assert not all_passed(results_df)


def test_blank_count_includes_only_empty_and_space_only_strings(given, expect):
    given(RAW_CLAIMS, "plan_name", (None,), ("",), ("  ",), ("\t",))
    column_filter = "column_name IN ('plan_name', 'denial_id')"
    expect(
        "dq_not_null",
        "blank_count null_pct passed",
        (2, 25, False),
        (0, None, True),
        where=column_filter,
    )


def test_orphan_check_counts_rows_and_distinct_ids(given, expect):
    given(RAW_CLAIMS, "claim_id", (1,), (1,), (None,))
    given(RAW_DENIALS, "claim_id", (1,), (2,), (2,), (None,))
    columns = "row_count null_rows orphan_rows orphan_ids"
    expect(
        "dq_orphan_references",
        columns,
        (4, 1, 2, 1),
        where="child_table = 'raw_denials'",
    )


def test_diagnosis_code_requires_three_alphanumeric_characters(given, expect):
    given(ICD_CODES, "icd_code", ("E11.9",))
    given(
        RAW_CLAIMS,
        "primary_icd10_code",
        (" e11.9 ",),
        ("E 1 1",),
        ("E-1",),
        ("",),
        (None,),
    )
    expected = (
        ("LISTED", "E11.9", 1),
        ("UNLISTED", "E 1 1", 1),
        ("INVALID", None, 2),
        ("MISSING", None, 1),
    )
    expect("diagnosis_code_quality", "outcome clean_code claim_count", *expected)


@pytest.mark.usefixtures("few_state_stores")
def test_denials_six_days_apart_share_one_sliding_window(given, expect):
    given(
        RAW_DENIALS,
        "created_at",
        (days_ago(6),),
        (days_ago(6),),
        ("2025-12-31 23:59",),
        denial_id=1,
    )
    expected = ((days_ago(days), 2 if days == 6 else 1) for days in range(13))
    expect("stream_denial_counts", "period_start denial_rows", *expected)


@pytest.mark.usefixtures("few_state_stores")
def test_denial_matches_claim_updates_within_one_week_inclusive(given, expect):
    created_at = datetime(2025, 6, 8, 12)
    week = timedelta(weeks=1)
    given(
        RAW_DENIALS, "created_at", (created_at,), (created_at,), denial_id=1, claim_id=1
    )
    updates = (
        (created_at - week, "denied"),
        (created_at + week, "DENIED"),
        (created_at + week + timedelta.resolution, "DENIED"),
    )
    given(
        RAW_CLAIMS,
        "updated_at claim_status_code",
        *updates,
        (created_at, "APPEALED"),
        claim_id=1,
    )
    expect(
        "stream_denial_claim_match",
        "updated_at lag_seconds",
        (created_at - week, 604_800),
        (created_at + week, -604_800),
    )
