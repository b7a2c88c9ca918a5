"""Tests for validating claims against payer contracts and insurance records, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from claimtide import Settings
from claimtide.integrity import jobs
from claimtide.sources.schemas import (
    PAYER_CONTRACTS,
    RAW_CHARGES,
    RAW_CLAIMS,
    RAW_PATIENTS,
)
from tests.support import collect_as_dict


def test_latest_effective_contract_applies_even_without_filing_days(spark, source):
    source.deliver(
        PAYER_CONTRACTS,
        dict(contract_id=50, effective_from="2025-01-01", filing_days=90),
        dict(
            contract_id=9,
            effective_from="2025-06-01",
            effective_to="2025-06-30",
            filing_days=90,
        ),
        dict(contract_id=10, effective_from="2025-06-01", effective_to="2025-06-30"),
        dict(contract_id=60, effective_from=None),
        dict(contract_id=70, effective_from="2025-01-01", payer_id=None),
        payer_id=1,
    )
    service_dates = (
        "2024-12-31",
        "2025-01-01",
        "2025-06-01",
        "2025-06-30",
        "2025-07-01",
        None,
    )
    claims = [
        dict(claim_id=claim_id, service_date=day)
        for claim_id, day in enumerate(service_dates)
    ]
    source.deliver(
        RAW_CLAIMS,
        *claims,
        dict(claim_id=6, service_date="2025-07-01", payer_id=None),
        payer_id=1
    )
    assert collect_as_dict(
        jobs.timely_filing_risk(spark, source.path),
        "claim_id",
        "contract_id",
        "filing_deadline",
    ) == {
        "0": (None, None),
        "1": ("50", date(2025, 4, 1)),
        "2": ("10", None),
        "3": ("10", None),
        "4": ("50", date(2025, 9, 29)),
        "5": (None, None),
        "6": (None, None),
    }


def test_filing_priority_is_ordered_by_days_left_then_amount_then_id(spark, source):
    source.deliver(
        PAYER_CONTRACTS,
        dict(contract_id=1, payer_id=1, effective_from="2025-01-01", filing_days=30),
    )
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, service_date="2025-11-30"),
        dict(claim_id=2, service_date="2025-12-01", claim_status_code="on_hold"),
        dict(claim_id=3, billed_amount=None),
        dict(claim_id=10, claim_status_code="DRAFT"),
        dict(claim_id=9),
        dict(claim_id=4, service_date="2026-01-01"),
        dict(claim_id=5, payer_id=2),
        dict(claim_id=6, claim_status_code="SUBMITTED"),
        dict(claim_id=7, billed_date="2025-12-31"),
        payer_id=1,
        service_date="2025-12-31",
        billed_amount=5,
    )
    assert collect_as_dict(
        jobs.timely_filing_risk(spark, source.path),
        "claim_id",
        "days_left",
        "risk",
        "priority",
    ) == {
        "1": (-1, "EXPIRED", None),
        "2": (0, "DUE_SOON", 1),
        "9": (30, "DUE_SOON", 2),
        "10": (30, "DUE_SOON", 3),
        "3": (30, "DUE_SOON", 4),
        "4": (31, "NOT_DUE", 5),
        "5": (None, "UNKNOWN", None),
    }
    shorter_warning_df = jobs.timely_filing_risk(
        spark, source.path, Settings(filing_warning_days=29)
    )
    assert shorter_warning_df.filter("risk = 'DUE_SOON'").count() == 1


def test_repricing_uses_last_non_null_price_and_allows_exactly_ten_percent_variance(
    spark, source
):
    prices = [
        ("XA1", Decimal(1)),
        (" xa1 ", Decimal(50)),
        ("XA1", None),
        (None, Decimal(7)),
    ]
    source.deliver(
        PAYER_CONTRACTS,
        dict(contract_id=1, payer_id=1, effective_from="2025-01-01", prices=prices),
    )
    allowed_amounts = {
        1: 110,
        2: "110.01",
        3: 90,
        4: "89.99",
        5: 100,
        6: 100,
        7: 100,
        8: None,
    }
    claims = [
        dict(claim_id=claim, allowed_amount=amount)
        for claim, amount in allowed_amounts.items()
    ]
    ineligible_claims = dict(claim_id=9, payer_id=2), dict(
        claim_id=10, claim_status_code="VOID"
    )
    source.deliver(
        RAW_CLAIMS,
        *claims,
        *ineligible_claims,
        payer_id=1,
        service_date="2025-02-01",
        allowed_amount=1
    )
    charges = [
        dict(charge_id=claim, claim_id=claim, quantity=3) for claim in range(1, 7)
    ]
    credits = [
        dict(charge_id=10 + claim, claim_id=claim, quantity=1, charge_amount=-1)
        for claim in range(1, 5)
    ]
    unpriced_charges = dict(charge_id=20, claim_id=5), dict(
        charge_id=21, claim_id=6, quantity=1, procedure_code=None
    )
    source.deliver(
        RAW_CHARGES, *charges * 2, *credits, *unpriced_charges, procedure_code="xa1"
    )
    columns = "charge_lines", "unpriced_lines", "contract_amount", "finding"
    assert collect_as_dict(
        jobs.contract_repricing(spark, source.path), "claim_id", *columns
    ) == {
        "1": (2, 0, 100, "OK"),
        "2": (2, 0, 100, "OVER"),
        "3": (2, 0, 100, "OK"),
        "4": (2, 0, 100, "UNDER"),
        "5": (2, 1, None, "UNPRICED"),
        "6": (2, 1, None, "UNPRICED"),
        "7": (0, 0, None, "UNPRICED"),
        "9": (0, 0, None, "NO_CONTRACT"),
    }
    lenient_df = jobs.contract_repricing(
        spark, source.path, Settings(contract_variance_pct=11)
    )
    assert lenient_df.filter("finding = 'OK'").count() == 4


def test_coverage_uses_patient_record_as_of_end_of_service_date(spark, source):
    source.deliver(
        RAW_PATIENTS,
        dict(updated_at=None, primary_insurance_id=4),
        dict(updated_at="2025-02-01 23:59:59", primary_insurance_id=3),
        dict(updated_at="2025-02-01 23:59:59", secondary_insurance_id=2),
        dict(updated_at="2025-03-01 00:00:00"),
        patient_id=1,
    )
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, payer_id=3, service_date="2025-01-31"),
        dict(claim_id=2, payer_id=2, service_date="2025-02-01"),
        dict(claim_id=3, payer_id=3, service_date="2025-02-01"),
        dict(claim_id=4, payer_id=4, service_date="2025-03-01"),
        dict(
            claim_id=5, payer_id=4, service_date="2025-03-01", claim_status_code="VOID"
        ),
        dict(claim_id=6, payer_id=None, service_date="2025-03-01"),
        patient_id=1,
    )
    mismatches_df = jobs.coverage_mismatches(spark, source.path)
    assert collect_as_dict(
        mismatches_df, "claim_id", "finding", "secondary_insurance_id", "listed_later"
    ) == {
        "1": ("NO_RECORD", None, True),
        "3": ("OTHER_PAYER", "2", False),
        "4": ("NO_INSURER", None, False),
    }
