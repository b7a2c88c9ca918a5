"""Tests for the physical plan properties that determine performance on a large cluster."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from claimtide.cash import jobs as cash
from claimtide.denials import jobs as denials
from claimtide.integrity import jobs as integrity
from claimtide.quality import jobs as quality
from claimtide.receivables import aging, history
from claimtide.receivables import jobs as receivables
from claimtide.sources.schemas import RAW_CLAIMS, RAW_DENIALS
from claimtide.staging import Staged
from claimtide.streaming.matching import match_denials_to_updates
from tests.support import assert_matches_sql, assert_same_rows, session_conf


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def test_aging_prunes_columns_and_joins_denials_without_reshuffling_claims(
    spark, messy, plan_of
):
    staged = Staged(spark, messy)
    plan = plan_of(aging.aggregate_aging(staged.claims, staged.denials))
    assert shuffle_keys(plan).count(["claim_id"]) == 2
    assert "row_number(), 1, Partial" in plan
    for unexpected in (
        "plan_name",
        "procedure_code",
        "denial_reason_description",
        "SinglePartition",
        "Python",
    ):
        assert unexpected not in plan


def test_lookback_filter_is_pushed_down(spark, messy, plan_of):
    assert "GreaterThanOrEqual(denial_date,2025-10-02)" in plan_of(
        denials.denial_weekly_trend(spark, messy)
    )


def test_ledger_filters_are_pushed_down_before_deduplication(spark, messy, plan_of):
    assert "LessThan(payment_amount,0.00)" in plan_of(
        integrity.credit_balances(spark, messy)
    )


def test_timeline_windows_share_one_shuffle(spark, messy, plan_of):
    status_history_df = history.build_status_history(
        Staged(spark, messy).claim_versions
    )
    for df in (
        status_history_df,
        cash.payment_allocation(spark, messy),
        denials.claim_state_at_denial(spark, messy),
    ):
        assert shuffle_keys(plan_of(df)) == [["claim_id"]]


@pytest.mark.parametrize(
    "job",
    [denials.denial_rates, cash.collection_curves, integrity.ledger_reconciliation],
)
def test_totals_and_details_share_one_claims_scan(spark, messy, plan_of, job):
    assert len(re.findall(r"ReadSchema: .*load_seq", plan_of(job(spark, messy)))) == 1


@pytest.mark.parametrize(
    "job, entry",
    [(receivables.ar_rollforward, "entry_id"), (cash.cash_monthly, "payment_id")],
)
def test_ledger_and_claims_are_each_shuffled_once(spark, messy, plan_of, job, entry):
    plan = plan_of(job(spark, messy))
    claim_shuffles = [
        keys for keys in shuffle_keys(plan) if "claim_id" in keys and entry not in keys
    ]
    assert claim_shuffles == [["claim_id"], ["claim_id"]]
    # Only ledger entries with a null claim_id are shuffled by their own ID.
    assert (
        sum(entry in keys for keys in shuffle_keys(plan)) == 1
        and "IsNull(claim_id)" in plan
    )


def test_bucket_check_scans_claims_once_and_no_other_table(
    spark, messy, tmp_path, plan_of
):
    (tmp_path / "raw_claims.parquet").symlink_to(f"{messy}/raw_claims.parquet")
    result_df = quality.ar_bucket_sum_check(spark, str(tmp_path))
    assert plan_of(result_df).count("ReadSchema") == 1
    assert_matches_sql(result_df, messy, "ar_bucket_sum_check")


def test_denial_matching_distributes_hot_key_across_tasks(spark, source):
    source.deliver(
        RAW_DENIALS,
        *(dict(denial_id=n) for n in range(200)),
        claim_id=1,
        created_at="2025-06-01",
    )
    source.deliver(
        RAW_CLAIMS,
        *[dict(claim_id=1)] * 100,
        claim_status_code="DENIED",
        updated_at="2025-06-02",
    )
    staged = Staged(spark, source.path)
    # Disable broadcast joins and adaptive query execution to mimic a streaming join.
    streaming_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, {**streaming_conf, "spark.sql.shuffle.partitions": "32"}):
        matches_df = match_denials_to_updates(staged.denials, staged.claim_versions)
        rows_per_task = [
            row["count"]
            for row in matches_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(rows_per_task) == 200 * 100 and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_claim_lookup_above_broadcast_limit_partially_deduplicates_before_single_shuffle(
    spark, messy, plan_of
):
    staged = Staged(spark, messy)
    referenced_df = staged.claims_named_by(staged.denials, broadcast_rows=0)
    assert (
        "row_number(), 1, Partial" in plan_of(referenced_df)
        and shuffle_keys(plan_of(referenced_df)) == [["claim_id"]] * 2
    )
    assert_same_rows(
        referenced_df.collect(), staged.claims_named_by(staged.denials).collect()
    )
