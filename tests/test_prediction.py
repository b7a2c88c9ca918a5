"""Evaluate each model on holdout data and check that holdout labels do not leak into its predictions."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from claimtide.prediction import (
    appeal_success,
    cash,
    denial_risk,
    jobs,
    linear,
    payment_delay,
    segments,
    store,
)
from claimtide.sources.schemas import RAW_PAYMENTS, SOURCE_TABLES
from claimtide.staging import Staged
from tests.support import assert_same_rows, collect_as_dict, run_sql


def area_under_roc(labels, scores):
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def copy_source_with_overrides(source_dir, output_dir, **overrides):
    """Copy the source tables to ``output_dir``, replacing each table in ``overrides`` with its query's result."""
    for table in SOURCE_TABLES:
        query = overrides.get(table.name, f"FROM {table.name}")
        run_sql(
            source_dir, f"COPY ({query}) TO '{Path(output_dir) / table.name}.parquet'"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def matured(large):
    """Return the IDs of holdout claims that are old enough for their outcome to be known."""
    query = "SELECT claim_id::VARCHAR FROM {current_claims} WHERE billed_date BETWEEN '2025-07-01' AND '2025-09-30'"
    return [claim_id for (claim_id,) in run_sql(large, query)[1]]


@pytest.fixture
def converged(monkeypatch):
    """Assert that the test fits exactly one model and that its loss has converged by the final iterations."""
    original_fit, loss_histories = linear._fit, []

    def fit_and_record_loss(*args, **kwargs):
        model = original_fit(*args, **kwargs)
        loss_histories.append(model.stages[-1].summary.objectiveHistory)
        return model

    monkeypatch.setattr(linear, "_fit", fit_and_record_loss)
    yield
    (losses,) = loss_histories
    assert losses[-5] - losses[-1] < 1e-6 * losses[0]


def test_unconverged_fit_raises_and_publishes_nothing(
    spark, sample_data, target, monkeypatch
):
    monkeypatch.setattr(linear, "_RUNAWAY_PASSES", 2)
    for job in (jobs.appeal_success_model, jobs.days_to_pay_model):
        with pytest.raises(RuntimeError, match="did not converge"):
            job(spark, str(sample_data / "sf0.01"), target)
    assert not Path(target).exists()


@pytest.mark.usefixtures("converged")
def test_denial_risk_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, large, matured, target
):
    scores = collect_as_dict(
        jobs.denial_risk_model(spark, large, target),
        "claim_id",
        "was_denied",
        "denial_probability",
    )
    query = "SELECT claim_id::VARCHAR, denied FROM {billed_claims} WHERE billed_date >= '2025-07-01'"
    assert {claim_id: denied for claim_id, (denied, _) in scores.items()} == dict(
        run_sql(large, query)[1]
    )
    assert area_under_roc(*zip(*(scores[claim_id] for claim_id in matured))) >= 0.7
    metrics = store.read_metrics(spark, target, "denial_risk").first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(*zip(*scores.values())), abs=1e-3
    )

    staged = Staged(spark, large)
    features_df = denial_risk.with_features(
        staged.claims, staged.orders, staged.icd_codes
    )
    scored_df = denial_risk.score(
        store.load_model(spark, target, "denial_risk"), features_df
    )
    reloaded_scores = collect_as_dict(scored_df, "claim_id", "denial_probability")
    assert all(
        reloaded_scores[int(claim_id)] == probability
        for claim_id, (_, probability) in scores.items()
    )


@pytest.mark.usefixtures("converged")
def test_appeal_success_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, large, target
):
    rows = jobs.appeal_success_model(spark, large, target).collect()
    query = """
        SELECT
            denial_id::VARCHAR, ifnull(max(denied_amount), 0),
            CASE WHEN bool_or(is_recovered) THEN true WHEN bool_or(appeal_status = 'UPHELD') THEN false END
        FROM {denial_rows} WHERE denial_date IS NOT NULL GROUP BY 1 HAVING min(denial_date) >= '2025-07-01'
    """
    assert_same_rows([row[:3] for row in rows], run_sql(large, query)[1])
    labeled_scores = [
        (row.was_overturned, row.overturn_probability)
        for row in rows
        if row.was_overturned is not None
    ]
    assert area_under_roc(*zip(*labeled_scores)) >= 0.7
    assert all(
        row.expected_recovery == row.overturn_probability * float(row.denied_amount)
        for row in rows
    )

    features_df = appeal_success.with_features(Staged(spark, large).denials)
    scored_df = appeal_success.score(
        store.load_model(spark, target, "appeal_success"), features_df
    )
    reloaded_scores = collect_as_dict(scored_df, "denial_id", "overturn_probability")
    assert all(
        reloaded_scores[int(row.denial_id)] == row.overturn_probability for row in rows
    )


@pytest.mark.usefixtures("converged")
def test_days_to_pay_beats_median_baseline_and_saved_model_reproduces_scores(
    spark, large, matured, target
):
    scores = collect_as_dict(
        jobs.days_to_pay_model(spark, large, target),
        "claim_id",
        "actual_days",
        "predicted_days",
    )
    query = """
        SELECT claim_id::VARCHAR, min(p.paid_date) < '2025-07-01', min(p.paid_date) - billed_date AS waited
        FROM {current_claims} JOIN {distinct_payments} p USING (claim_id)
        WHERE payment_source = 'PAYER' AND amount > 0 GROUP BY claim_id, billed_date HAVING waited >= 0
    """
    payment_delays = run_sql(large, query)[1]
    labels = {claim_id: days for claim_id, _, days in payment_delays}
    assert all(
        actual == labels.get(claim_id) and predicted >= 0
        for claim_id, (actual, predicted) in scores.items()
    )
    median = np.median([days for _, is_training, days in payment_delays if is_training])
    actual, predicted = np.array(
        [scores[claim_id] for claim_id in matured if claim_id in labels]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()

    scored_df = payment_delay.score(
        store.load_model(spark, target, "days_to_pay"), Staged(spark, large).claims
    )
    reloaded_scores = collect_as_dict(scored_df, "claim_id", "predicted_days")
    assert all(
        reloaded_scores[int(claim_id)] == days for claim_id, (_, days) in scores.items()
    )


PAST_CLAIMS_JOIN = "SEMI JOIN (FROM {current_claims} WHERE billed_date < '2025-07-01') USING (claim_id)"
ALL_APPEALS_LOST_SQL = """
    SELECT * REPLACE (
        if(min(denial_date) OVER (PARTITION BY denial_id) >= '2025-07-01', 'UPHELD', appeal_status) AS appeal_status
    )
    FROM raw_denials
"""


@pytest.mark.parametrize(
    ("job", "key", "score", "other_outcomes"),
    [
        (
            jobs.denial_risk_model,
            "claim_id",
            "denial_probability",
            {"raw_denials": f"FROM raw_denials {PAST_CLAIMS_JOIN}"},
        ),
        (
            jobs.days_to_pay_model,
            "claim_id",
            "predicted_days",
            {"raw_payments": f"FROM raw_payments {PAST_CLAIMS_JOIN}"},
        ),
        (
            jobs.appeal_success_model,
            "denial_id",
            "overturn_probability",
            {"raw_denials": ALL_APPEALS_LOST_SQL},
        ),
    ],
    ids=["denial risk", "days to pay", "appeal success"],
)
def test_scores_on_messy_data_have_no_label_leakage(
    spark, messy, tmp_path, job, key, score, other_outcomes
):
    scores = collect_as_dict(job(spark, messy), key, score)
    assert len(set(scores.values())) > 1 and np.isfinite(list(scores.values())).all()
    assert (
        collect_as_dict(
            job(spark, copy_source_with_overrides(messy, tmp_path, **other_outcomes)),
            key,
            score,
        )
        == scores
    )


def test_cash_forecast_beats_last_week_baseline(spark, large, target):
    rows = jobs.cash_forecast(spark, large, target).collect()
    query = """
        SELECT
            payer_id::VARCHAR, monday, sum(if(posted_date - monday BETWEEN 0 AND 6, amount, 0)),
            sum(if(posted_date BETWEEN '2025-11-24' AND '2025-11-30', amount, 0))
        FROM (SELECT *, DATE '2025-12-01' + unnest([0, 7, 14, 21]) AS monday FROM {distinct_payments})
        WHERE payer_id IS NOT NULL GROUP BY ALL HAVING min(posted_date) < '2025-12-01'
    """
    assert_same_rows([row[:4] for row in rows], run_sql(large, query)[1])
    actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
    errors = np.abs(actual - forecast).mean(), np.abs(actual - baseline).mean()
    assert errors[0] <= 0.85 * errors[1]
    metrics = store.read_metrics(spark, target, "cash_forecast").first()
    assert (metrics.mean_absolute_error, metrics.baseline_error) == pytest.approx(
        errors
    )


def test_cash_forecast_weights_every_week_since_first_payment(spark, source):
    first_week = date(2025, 12, 1)
    postings = [
        (1, -4, 40),
        (1, -3, 10),
        (1, -1, 30),
        (1, 0, 9999),
        (2, -20, 2**22),
        (3, 1, 70),
        (None, -1, 5),
    ]
    rows = (
        dict(
            payment_id=n,
            payer_id=payer_id,
            posted_date=first_week + timedelta(weeks=offset),
            payment_amount=amount,
        )
        for n, (payer_id, offset, amount) in enumerate(postings)
    )
    source.deliver(RAW_PAYMENTS, *rows)
    forecast_df = cash.forecast_weekly_cash(
        Staged(spark, source.path).delivered_payments, first_week, 1, half_life_weeks=1
    )
    # Payer 1's weekly totals of 40, 10, 0 and 30 have weights 1, 2, 4 and 8: weighted median 30, weighted mean 20.
    # Payer 2's only payment has about 1 / 2 ** 20 of the total weight: weighted median 0, weighted mean 4.
    assert collect_as_dict(forecast_df, "payer_id", "forecast_cash", "actual_cash") == {
        1: (27.5, 9999),
        2: (1, 0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_payer_segments_explain_most_feature_variance(spark, sample_data, scale):
    source_dir = str(sample_data / scale)
    rows = jobs.payer_segments(spark, source_dir).collect()
    query = """
        SELECT
            payer_id::VARCHAR, count(*), mean(denied::INT), mean(paid_date - billed_date),
            sum(paid_amount) / sum(billed_amount)
        FROM {billed_claims}
        WHERE COLUMNS('^(payer_id|paid_date|paid_amount)$') IS NOT NULL AND billed_amount > 0
        GROUP BY ALL HAVING count(*) >= 20
    """
    assert_same_rows([row[:5] for row in rows], run_sql(source_dir, query)[1])
    features = pd.DataFrame([row[2:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    standardized = (features - features.mean()) / features.std(ddof=0)
    assert set(labels) == {1, 2, 3, 4}
    assert (
        (standardized - standardized.groupby(labels).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.5


def test_identical_payers_share_a_segment_even_if_segments_stay_unused(spark):
    rows = [(1, 0.5, 30.0, 0.7), (2, 0.1, 30.0, 0.7), (3, 0.5, 30.0, 0.7)]
    payers_df = spark.createDataFrame(rows, ["payer_id", *segments.FEATURES])
    assert collect_as_dict(segments.with_segment(payers_df), "payer_id", "segment") == {
        1: 2,
        2: 1,
        3: 2,
    }


def test_single_payer_forms_one_segment(spark):
    payers_df = spark.createDataFrame(
        [(1, 0.5, 30.0, 0.7)], ["payer_id", *segments.FEATURES]
    )
    assert collect_as_dict(segments.with_segment(payers_df), "payer_id", "segment") == {
        1: 1
    }
