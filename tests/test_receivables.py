from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from claimtide import Settings
from claimtide.functions.aging import CLOSED_STATUSES
from claimtide.receivables import history, jobs
from claimtide.sources.schemas import RAW_CLAIMS, RAW_DENIALS, RAW_PATIENTS
from claimtide.sources.storage import PartitionedTable
from claimtide.staging import Staged
from tests.support import (
    Source,
    assert_same_rows,
    collect_as_dict,
    run_sql,
    stop_on_call,
)


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    source = Source(tmp_path_factory.mktemp("book"))
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, billed_date="2025-12-01"),
        dict(
            claim_id=2,
            billed_date="2025-01-01",
            paid_date="2025-01-11",
            paid_amount="49.99",
        ),
        dict(claim_id=3, billed_date="2025-11-30", payer_name="ACME"),
        dict(claim_id=4, billed_date=None, payer_id=None, payer_name=None),
        dict(claim_id=5, billed_date="2026-01-05", payer_id=None, payer_name=None),
        dict(claim_id=6, billed_date="2025-12-01", paid_amount="99.99"),
        dict(claim_id=7, billed_date="2025-12-01", claim_status_code=None),
        dict(claim_id=8, billed_date="2025-12-01", claim_status_code="void"),
        dict(claim_id=9, billed_date="2025-12-01", updated_at="2025-12-01 08:00"),
        dict(
            claim_id=9,
            billed_date="2025-12-01",
            updated_at="2025-12-20 08:00",
            paid_amount=100,
        ),
        payer_id=1,
        payer_name="Acme",
        patient_id=1,
        claim_status_code="SUBMITTED",
        billed_amount=100,
    )
    source.deliver(
        RAW_DENIALS,
        {},
        {},
        denial_id=1,
        claim_id=1,
        denial_date="2024-02-01",
        appeal_status="PENDING",
    )
    # The patient data is synthetic.
    source.deliver(
        RAW_PATIENTS,
        dict(patient_name="Old, Name"),
        dict(patient_name="New, Name"),
        patient_id=1,
    )
    return source.path


def test_aging_keeps_balances_above_one_cent_without_join_fan_out(spark, book):
    aged_df = jobs.claims_with_aging(spark, book)
    assert collect_as_dict(
        aged_df,
        "claim_id",
        "days_outstanding",
        "ar_aging_bucket",
        "is_open_ar",
        "total_denials",
    ) == {
        "1": (30, "0-30", True, 2),
        "2": (10, "0-30", True, 0),
        "3": (31, "31-60", True, 0),
        "4": (None, "90+", True, 0),
        "5": (-5, "90+", True, 0),
        "7": (30, "0-30", False, 0),
        "8": (30, "0-30", False, 0),
    }
    assert {row.patient_name for row in aged_df.collect()} == {"New, Name"}


def test_aging_mart_totals_across_payer_name_variants_and_rounds_half_up(
    spark, book, target
):
    jobs.mart_ar_aging(spark, book, target)
    columns = (
        "payer_name",
        "avg_balance_per_claim",
        "payer_total_ar",
        "pct_of_total_ar",
        "open_denial_rate_pct",
    )
    assert collect_as_dict(
        spark.table("mart_rcm.mart_ar_aging"), "ar_aging_bucket", *columns
    ) == {
        "0-30": ("Acme", Decimal("75.01"), Decimal("250.01"), Decimal("33.33"), 50),
        "31-60": ("ACME", 100, Decimal("250.01"), Decimal("22.22"), 0),
        "90+": (None, 100, 200, Decimal("44.44"), 0),
    }


def test_aging_mart_applies_custom_settings(spark, book, target):
    settings = Settings(
        as_of=date(2026, 1, 10), bucket_bounds=(7, 40), min_balance=Decimal(60)
    )
    mart_df = jobs.mart_ar_aging(spark, book, target, settings)
    rows = mart_df.select(
        "payer_name", "ar_aging_bucket", "ar_aging_bucket_order", "claim_count"
    ).collect()
    assert_same_rows(
        rows,
        [
            (None, "0-7", 1, 1),
            ("Acme", "8-40", 2, 1),
            ("ACME", "40+", 3, 1),
            (None, "40+", 3, 1),
        ],
    )


def test_aging_pivot_includes_all_statuses_but_excludes_invalid_ages_from_buckets(
    spark, book
):
    pivot = collect_as_dict(
        jobs.ar_aging_pivot(spark, book),
        "payer_name",
        "bucket_0_30",
        "bucket_90_plus",
        "total_ar",
    )
    assert pivot == {
        "Acme": (Decimal("350.01"), 0, Decimal("350.01")),
        "ACME": (0, 0, 100),
        None: (0, 0, 200),
    }


def test_backfill_resumes_and_restates_only_requested_snapshots(
    spark, source, target, monkeypatch
):
    def backfill(**options):
        versions_df = Staged(spark, source.path).claim_versions
        snapshots_df = history.backfill_snapshots(
            versions_df, target, snapshot_dates, days_per_write=2, **options
        )
        return collect_as_dict(snapshots_df, "snapshot_date", "outstanding_balance")

    snapshot_dates = _, october, november, december = Settings().month_ends(4)
    claim = dict(claim_id=1, claim_status_code="SUBMITTED", billed_amount=100)
    source.deliver(RAW_CLAIMS, dict(updated_at="2025-10-31 23:59:59"), **claim)
    with stop_on_call(monkeypatch, PartitionedTable, "replace", 2):
        backfill()
    source.deliver(
        RAW_CLAIMS, dict(updated_at="2025-10-31 23:59:59", paid_amount=40), **claim
    )
    assert backfill() == {october: 100, november: 60, december: 60}
    source.deliver(
        RAW_CLAIMS, dict(updated_at="2025-11-01 00:00:00", paid_amount=100), **claim
    )
    assert backfill(restate=[october, november]) == {october: 60, december: 60}


def test_expected_outcomes_match_iterated_markov_chain(spark, messy):
    query = """
        SELECT claim_id, payer_id::VARCHAR, claim_status_code FROM {dated_claim_versions} ORDER BY 1, updated_at
    """
    versions = [row for row in run_sql(messy, query)[1] if row[2] is not None]
    transitions = defaultdict(Counter)
    for (claim_id, payer_id, status), (next_claim_id, _, next_status) in pairwise(
        versions
    ):
        if (
            claim_id == next_claim_id
            and status != next_status
            and status not in CLOSED_STATUSES
        ):
            transitions[payer_id, status][next_status] += 1
    expected = []
    for (payer_id, start_status), start_counts in transitions.items():
        distribution = {start_status: 1.0}
        for _ in range(1000):
            next_distribution = Counter()
            for status, probability in distribution.items():
                outgoing = transitions.get((payer_id, status), Counter([status]))
                next_distribution.update(
                    {
                        to_status: probability * count / outgoing.total()
                        for to_status, count in outgoing.items()
                    }
                )
            distribution = next_distribution
        expected.append(
            (
                payer_id,
                start_status,
                start_counts.total(),
                *(float(distribution[outcome]) for outcome in CLOSED_STATUSES),
            )
        )
    assert_same_rows(jobs.ar_expected_outcome(spark, messy).collect(), expected)


def deliver_status_histories(source, *status_histories):
    for claim_id, statuses in enumerate(status_histories):
        rows = (
            dict(claim_status_code=status, updated_at=f"2025-01-0{n + 1}")
            for n, status in enumerate(statuses)
        )
        source.deliver(RAW_CLAIMS, *rows, claim_id=claim_id)


def test_status_cycle_without_exit_has_zero_closing_probability(spark, source):
    deliver_status_histories(
        source, ["SUBMITTED", "PAID"], ["SUBMITTED", "DENIED", "APPEALED", "DENIED"]
    )
    probabilities = collect_as_dict(
        jobs.ar_expected_outcome(spark, source.path),
        "claim_status_code",
        "p_paid",
        "p_void",
    )
    assert probabilities == {
        "SUBMITTED": (0.5, 0),
        "DENIED": (0, 0),
        "APPEALED": (0, 0),
    }


def test_transitions_to_all_sink_statuses_are_counted(spark, source):
    deliver_status_histories(
        source,
        *(["SUBMITTED", status] for status in ("PAID", "ON_HOLD", "DENIED", "DENIED")),
    )
    outcomes = collect_as_dict(
        jobs.ar_expected_outcome(spark, source.path),
        "claim_status_code",
        "move_count",
        "p_paid",
    )
    assert outcomes == {"SUBMITTED": (4, 0.25)}
