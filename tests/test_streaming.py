"""Tests that each streaming job matches its reference SQL regardless of batch boundaries or restarts."""

import os
from datetime import date

import pytest

from claimtide import Settings
from claimtide.cli import discover_jobs
from claimtide.ingest import merge
from claimtide.sources.schemas import CLAIM_EXPORT_LINES, RAW_CLAIMS, RAW_PAYMENTS
from claimtide.sources.storage import GrowingTable, StoredTable
from claimtide.sources.tables import stream_table
from claimtide.streaming import jobs
from claimtide.streaming.copies import deduplicate
from tests.messy import generate_messy_deliveries
from tests.support import (
    assert_documented,
    assert_matches_sql,
    collect_as_dict,
    stop_on_call,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")

PUBLISHED_TABLE_NAMES = {
    "stream_export_upsert": "branch_claims",
    "stream_denial_claim_match": "denial_matches",
}


@pytest.mark.parametrize("name", discover_jobs("streaming"))
def test_restart_after_write_does_not_lose_or_duplicate_rows(
    spark, source, target, monkeypatch, name
):
    def deliver_and_run(delivery):
        for table, rows in delivery:
            source.deliver(table, *rows)
        return discover_jobs("streaming")[name](spark, source.path, target)

    # Use tiny blocks so that the interrupted batch triggers block splits.
    monkeypatch.setattr(merge, "_LEAST_BLOCK_CLAIMS", 1)
    monkeypatch.setattr(merge, "_CLAIMS_PER_BLOCK_PER_BLOCK", 1)
    first, second, third = generate_messy_deliveries(3, seed=1)
    deliver_and_run(first)
    with stop_on_call(monkeypatch, StoredTable, "_write", 1, after=True):
        deliver_and_run(second)
    assert_matches_sql(deliver_and_run(third), source.path, name)
    published_table = (
        f"live.{PUBLISHED_TABLE_NAMES.get(name, name.removeprefix('stream_'))}"
    )
    assert_matches_sql(spark.table(published_table), source.path, name)
    assert_documented(spark, published_table)


def test_aging_updates_when_payer_or_as_of_date_changes(spark, source, target):
    def run_aging(settings=Settings()):
        return collect_as_dict(
            jobs.stream_ar_aging(spark, source.path, target, settings),
            "payer_id",
            "ar_aging_bucket",
        )

    claim = dict(
        claim_id=1,
        claim_status_code="SUBMITTED",
        billed_amount=10,
        billed_date="2025-12-01",
    )
    source.deliver(RAW_CLAIMS, dict(payer_id=1, updated_at="2025-12-01"), **claim)
    assert run_aging() == {"1": "0-30"}
    source.deliver(RAW_CLAIMS, dict(payer_id=2, updated_at="2025-12-02"), **claim)
    assert run_aging() == {"2": "0-30"}
    assert run_aging(Settings(as_of=date(2026, 1, 1))) == {"2": "31-60"}


def test_follow_up_is_emitted_when_due_and_retracted_by_late_arriving_timely_response(
    spark, source, target
):
    def count_follow_ups(as_of):
        return jobs.stream_unanswered_claims(
            spark, source.path, target, Settings(as_of=as_of)
        ).count()

    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, claim_status_code="SUBMITTED", updated_at="2025-01-01 00:00"),
    )
    assert (
        count_follow_ups(date(2025, 2, 14)),
        count_follow_ups(date(2025, 2, 15)),
    ) == (0, 1)
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, claim_status_code="DENIED", updated_at="2025-02-15 00:00"),
    )
    assert count_follow_ups(date(2025, 2, 15)) == 0


def test_processes_new_file_with_old_modification_time(spark, source, target):
    source.deliver(RAW_PAYMENTS, dict(payment_id=1))
    jobs.stream_cash_postings(spark, source.path, target)
    os.utime(source.deliver(RAW_PAYMENTS, dict(payment_id=2)), (10**9, 10**9))
    assert (
        jobs.stream_cash_postings(spark, source.path, target).first().payment_count == 2
    )


def test_deduplicate_drops_duplicates_before_shuffle(spark, source, target):
    source.deliver(RAW_PAYMENTS, *[dict(payment_id=1)] * 3000, dict(payment_id=2))
    payments_df = stream_table(spark, source.path, RAW_PAYMENTS)
    writer = (
        deduplicate(payments_df, ["payment_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=target)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (
        state_metrics["numRowsUpdated"],
        state_metrics["customMetrics"]["numDroppedDuplicateRows"],
    ) == (2, 0)


def test_malformed_line_is_quarantined_once_on_batch_replay(
    spark, source, target, monkeypatch
):
    # The truncated line is synthetic test data.
    source.deliver(
        CLAIM_EXPORT_LINES, dict(line_id=1, file_name="a", line_text="7|cut")
    )
    with stop_on_call(monkeypatch, StoredTable, "_write", 1, after=True):
        jobs.stream_export_upsert(spark, source.path, target)
    assert jobs.stream_export_upsert(spark, source.path, target).isEmpty()
    quarantine_df = GrowingTable(
        spark, f"{target}/live/branch_claims/quarantine"
    ).read()
    assert collect_as_dict(quarantine_df, "line_text", "reject_reason") == {
        "7|cut": "FIELD_COUNT"
    }
