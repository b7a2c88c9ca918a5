from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from claimtide import Settings
from claimtide.denials import jobs, monthly
from claimtide.sources.schemas import DENIAL_REASONS, RAW_CLAIMS, RAW_DENIALS
from claimtide.sources.storage import PartitionedTable
from claimtide.staging import Staged
from tests.support import assert_same_rows, collect_as_dict, run_sql, stop_on_call


def test_denial_summary_uses_claim_payer_and_includes_duplicates_in_amounts_not_denial_count(
    spark, source, target
):
    source.deliver(RAW_CLAIMS, dict(claim_id=1, payer_id=1))
    overturned_denial = dict(
        denial_id=1,
        denial_reason_code="won",
        appeal_status="OVERTURNED",
        recovered_amount=1,
    )
    source.deliver(
        RAW_DENIALS,
        overturned_denial,
        overturned_denial,
        dict(
            denial_id=2,
            denial_reason_code="future",
            denial_date="2026-03-01",
            denied_amount=0,
            recovered_amount=5,
        ),
        dict(
            denial_id=3, denial_reason_code="orphan", claim_id=404, denied_amount=None
        ),
        dict(denial_id=4, denial_reason_code="too old", denial_date="2025-10-01"),
        dict(denial_id=5, denial_reason_code="undated", denial_date=None),
        claim_id=1,
        payer_id=2,
        denial_date="2025-10-02",
        denied_amount=3,
    )
    columns = (
        "payer_id",
        "denial_count",
        "recovery_rate_pct",
        "recovery_dollar_rate_pct",
        "cumulative_denied_by_payer",
    )
    assert collect_as_dict(
        jobs.mart_denial_summary(spark, source.path, target),
        "denial_reason_code",
        *columns,
    ) == {
        "WON": ("1", 1, 200, Decimal("33.33"), 6),
        "FUTURE": ("1", 1, 0, None, 6),
        "ORPHAN": (None, 1, 0, None, None),
    }
    extended_df = jobs.mart_denial_summary(
        spark, source.path, target, Settings(denial_lookback_days=91)
    )
    assert set(collect_as_dict(extended_df, "denial_reason_code", "denial_count")) == {
        "WON",
        "FUTURE",
        "ORPHAN",
        "TOO OLD",
    }


def test_count_equal_to_threshold_is_not_a_spike(spark, source):
    # Eight weeks alternating between 0 and 2 have mean 1 and standard deviation 1, so the threshold is 4.
    for payer, last_week_count in ((1, 4), (2, 5)):
        counts = [0, 2] * 4 + [last_week_count]
        days = [
            date(2025, 9, 1) + timedelta(weeks=week)
            for week, count in enumerate(counts)
            for _ in range(count)
        ]
        source.deliver(
            RAW_DENIALS,
            *(dict(denial_id=n, denial_date=day) for n, day in enumerate(days)),
            payer_id=payer,
        )
    alerts_df = jobs.denial_spike_alerts(spark, source.path).filter(
        "denial_week = '2025-10-27'"
    )
    assert collect_as_dict(
        alerts_df, "payer_id", "baseline_mean", "baseline_stddev", "is_spike"
    ) == {
        "1": (1, 1, False),
        "2": (1, 1, True),
    }


def test_appeals_are_ordered_by_deadline_then_balance_then_id(spark, source):
    balances = {9: 50, 10: 50, 11: 80, 12: 1, 13: 500}
    source.deliver(
        RAW_CLAIMS,
        *(
            dict(claim_id=claim, billed_amount=amount)
            for claim, amount in balances.items()
        ),
    )
    source.deliver(
        DENIAL_REASONS, dict(denial_reason_code="SHORT", appeal_window_days=30)
    )
    source.deliver(
        RAW_DENIALS,
        *(dict(claim_id=claim) for claim in (9, 10, 11)),
        dict(claim_id=12, denial_reason_code="short"),
        dict(claim_id=13, denial_reason_code="short", denial_date="2025-11-30"),
        denial_id=1,
        denial_date="2025-12-01",
        appeal_status="NOT_APPEALED",
    )
    worklist = collect_as_dict(
        jobs.appeal_worklist(spark, source.path), "priority", "claim_id", "days_left"
    )
    assert worklist == {1: ("12", 0), 2: ("11", 60), 3: ("9", 60), 4: ("10", 60)}


@pytest.mark.parametrize("stop_before_write", [1, 2])
def test_refresh_rewrites_only_affected_partitions_and_is_idempotent_after_failure(
    spark, source, target, monkeypatch, stop_before_write
):
    def refresh():
        monthly_df = jobs.denial_months_refresh(spark, source.path, target)
        return collect_as_dict(
            monthly_df, "denial_month", "denial_count", "denied_amount", "last_delivery"
        )

    history = monthly.get_history_table(spark, f"{target}/mart_rcm/denial_months")
    february_denial = dict(denial_id=2, denial_date="2025-02-10", denied_amount=10)
    source.deliver(
        RAW_DENIALS,
        dict(february_denial, denial_id=1, denial_date="2025-01-10"),
        february_denial,
    )
    refresh()
    january_partition = history.partitions()["2025-01-01"]
    source.deliver(RAW_DENIALS, february_denial, created_at="2025-12-01")
    with stop_on_call(monkeypatch, PartitionedTable, "replace", stop_before_write):
        refresh()
    assert refresh() == {date(2025, 1, 1): (1, 10, 1), date(2025, 2, 1): (1, 20, 2)}
    source.deliver(
        RAW_DENIALS,
        dict(february_denial, denial_id=3, denied_amount=5),
        created_at=None,
    )
    assert refresh()[date(2025, 2, 1)] == (2, 25, 2)
    assert history.partitions()["2025-01-01"] == january_partition


def test_incremental_refresh_matches_full_build(spark, sample_data, source, target):
    sample_dir = str(sample_data / "sf0.01")
    history = monthly.get_history_table(spark, f"{target}/mart_rcm/denial_months")
    expected = [
        row[:-1] for row in run_sql(sample_dir, "FROM {denial_months_refresh}")[1]
    ]
    denials = [
        row.asDict() for row in Staged(spark, sample_dir).raw(RAW_DENIALS).collect()
    ]

    def refresh(as_of):
        return jobs.denial_months_refresh(
            spark, source.path, target, Settings(as_of=as_of)
        ).drop("last_delivery")

    first_batch = [
        row
        for row in denials
        if (row["created_at"] or datetime.min) < datetime(2025, 11, 21)
    ]
    source.deliver(RAW_DENIALS, *first_batch)
    refresh(date(2025, 11, 20))
    initial_partitions = history.partitions()
    source.deliver(RAW_DENIALS, *(row for row in denials if row not in first_batch))
    assert_same_rows(refresh(date(2025, 12, 31)).collect(), expected)
    for as_of in (date(2026, 1, 31), date(2025, 10, 31)):
        assert_same_rows(refresh(as_of).collect(), expected)
    affected_months = {
        f"{row['denial_date']:%Y-%m}-01"
        for row in denials
        if row not in first_batch and row["denial_date"]
    }
    rewritten_months = {
        month
        for month, path in history.partitions().items()
        if initial_partitions.get(month) != path
    }
    assert (
        rewritten_months <= affected_months
        and len(affected_months) < len(initial_partitions) / 2
    )
