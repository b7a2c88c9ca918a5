"""Tests for the de-identified extract. All patients and secrets are synthetic."""

import hashlib
import hmac

import pytest

from claimtide.sharing import jobs
from claimtide.sharing.deidentify import deidentify
from claimtide.sources.schemas import RAW_CLAIMS, RAW_PATIENTS
from claimtide.staging import Staged
from tests.support import (
    assert_documented,
    assert_same_rows,
    collect_as_dict,
    run_sql,
    session_conf,
)


def expected_token(secret, column, value):
    key = hashlib.sha256(secret.encode()).digest()
    return (
        None
        if value is None
        else hmac.new(key, f"{column}:{value}".encode(), "sha256").hexdigest()
    )


@pytest.mark.parametrize("secret", ["sample secret", "messy secret"])
def test_extract_matches_reference_sql_with_hmac_tokenized_ids(
    spark, sample_data, messy, target, secret
):
    source_dir = messy if secret == "messy secret" else str(sample_data / "sf0.01")
    expected = [
        (
            expected_token(secret, "claim_id", claim_id),
            expected_token(secret, "patient_id", patient_id),
            *rest,
        )
        for claim_id, patient_id, *rest in run_sql(
            source_dir, "FROM {suppressed_claims}"
        )[1]
    ]
    with session_conf(spark, {jobs.TOKEN_SECRET_CONF: secret}):
        assert_same_rows(
            jobs.deidentified_claims_export(spark, source_dir, target).collect(),
            expected,
        )
    assert_documented(spark, "extracts.deidentified_claims")


def test_suppression_regroups_only_groups_below_min_patients(spark, source, target):
    birth_dates = {
        1: "2007-12-31",
        2: "1981-01-01",
        3: "2008-01-01",
        4: "2025-01-01",
        5: "1900-01-01",
        6: "2026-01-01",
    }
    source.deliver(
        RAW_PATIENTS,
        *(
            dict(patient_id=patient_id, date_of_birth=dob)
            for patient_id, dob in birth_dates.items()
        ),
    )
    claims = [
        (1, "A"),
        (2, "A"),
        (1, "B"),
        (1, "B"),
        (3, "B"),
        (4, "C"),
        (5, "A"),
        (6, "A"),
        (None, "D"),
    ]
    rows = (
        dict(claim_id=n, billed_amount=n, patient_id=p, primary_icd10_code=d)
        for n, (p, d) in enumerate(claims)
    )
    source.deliver(RAW_CLAIMS, *rows, service_date="2025-01-01")
    extract_df = jobs.deidentified_claims_export(
        spark, source.path, target, "secret", min_patients=2
    )
    actual = collect_as_dict(
        extract_df,
        "billed_amount",
        "service_year",
        "age_band",
        "primary_diagnosis_code",
        "suppression_level",
    )
    assert [actual[index] for index in range(len(claims))] == [
        *[(2025, "18-44", "A", 0)] * 2,
        *[(None, None, None, 2)] * 2,
        *[(2025, "0-17", None, 1)] * 2,
        *[(2025, None, "A", 0)] * 2,
        (None, None, None, 2),
    ]


def test_rerun_without_secret_keeps_tokens_stable_in_session_and_overwrites_extract(
    spark, source, target, caplog
):
    source.deliver(RAW_CLAIMS, dict(claim_id=1, patient_id=1))
    with session_conf(spark, {jobs.TOKEN_SECRET_CONF: ""}):
        first_run, second_run = (
            jobs.deidentified_claims_export(spark, source.path, target).collect()
            for _ in range(2)
        )
    assert (
        first_run == second_run
        and first_run[0].claim_token != first_run[0].patient_token
    )
    assert spark.table("extracts.deidentified_claims").count() == 1
    assert caplog.text.count("is not set") == 1


def test_hmac_key_does_not_leak_into_query_plan(spark, source, capsys):
    staged = Staged(spark, source.path)
    deidentify(staged.claims, staged.patients, "secret").explain("extended")
    plans = capsys.readouterr().out
    assert "sha2" in plans and "secret" not in plans
    for pad in (0, 0x36, 0x5C):
        assert (
            bytes(byte ^ pad for byte in hashlib.sha256(b"secret").digest()[:6]).hex()
            not in plans.lower()
        )
