from decimal import Decimal
from itertools import product

import pytest

from claimtide.functions.codes import cast_ids_to_string
from claimtide.sources.schemas import RAW_CLAIMS, RAW_DENIALS
from claimtide.staging import Staged, jobs, models
from claimtide.staging.views import publish_staging
from tests.support import assert_same_rows, collect_as_dict


def test_deduplication_prefers_null_then_latest_timestamp_then_last_arrival(
    spark, source
):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, updated_at=None, plan_name="undated"),
        dict(claim_id=1, updated_at="2025-12-31 10:00", plan_name="dated"),
        dict(claim_id=2, updated_at="2025-06-02 10:00", plan_name="latest"),
        dict(claim_id=2, updated_at="2025-06-01 10:00", plan_name="arrived late"),
        dict(claim_id=3, updated_at="2025-06-01 10:00", plan_name="arrived first"),
        dict(claim_id=3, updated_at="2025-06-01 10:00", plan_name=None),
        dict(claim_id=None, plan_name="no key"),
    )
    plans = collect_as_dict(
        jobs.stg_claims(spark, source.path), "claim_id", "plan_name"
    )
    assert plans == {"1": "undated", "2": "latest", "3": None}


def test_cleaning_trims_only_spaces_and_balance_treats_null_as_zero(spark, source):
    source.deliver(
        RAW_CLAIMS,
        dict(
            claim_id=1,
            payer_type=" medicare\t",
            payer_name="  Élan  Care ",
            billed_amount=10,
            paid_amount="10.01",
        ),
        dict(claim_id=2, payer_type="straße", payer_name="  "),
    )
    cleaned = collect_as_dict(
        Staged(spark, source.path).claims,
        "claim_id",
        "payer_type",
        "payer_name",
        "outstanding_balance",
    )
    assert cleaned == {
        1: ("MEDICARE\t", "Élan  Care", Decimal("-0.01")),
        2: ("STRASSE", "", 0),
    }


def test_denial_is_open_only_when_unresolved_with_non_null_undecided_status(
    spark, source
):
    statuses = "not_appealed", " PENDING", "UPHELD", "overturned ", "WITHDRAWN", None
    cases = list(product(statuses, [None, "2025-01-01"]))
    rows = (
        dict(denial_id=i, appeal_status=status, resolved_date=resolved_date)
        for i, (status, resolved_date) in enumerate(cases)
    )
    source.deliver(RAW_DENIALS, *rows)
    flags = collect_as_dict(
        Staged(spark, source.path).denials, "denial_id", "is_open", "is_recovered"
    )
    assert flags == {
        i: (
            resolved_date is None
            and status in ("not_appealed", " PENDING", "WITHDRAWN"),
            status == "overturned ",
        )
        for i, (status, resolved_date) in enumerate(cases)
    }


@pytest.mark.parametrize("model", models.ALL_MODELS, ids=lambda model: model.name)
def test_view_matches_staged_dataframe(spark, messy, target, model):
    (view_df,) = publish_staging(spark, messy, [model], target)
    staged_df = cast_ids_to_string(model.stage(Staged(spark, messy).raw(model.table)))
    assert_same_rows(view_df.collect(), staged_df.select(model.view_columns).collect())


def test_view_includes_load_timestamp_and_reflects_new_source_rows(
    spark, source, target
):
    jobs.stg_denials(spark, source.path, target)
    source.deliver(RAW_DENIALS, dict(denial_id=1))
    (row,) = spark.table("staging.stg_denials").collect()
    assert row.denial_id == "1" and row[models.LOADED_AT] is not None
