from claimtide import Settings
from claimtide.cash import jobs
from claimtide.cash.statements import build_statements
from claimtide.sources.schemas import RAW_CHARGES, RAW_CLAIMS, RAW_PAYMENTS
from claimtide.staging import Staged
from tests.support import assert_documented, assert_same_rows, collect_as_dict, run_sql


def test_cash_variance_is_flagged_only_above_threshold(spark, source, target):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, payer_id=1, paid_amount=90),
        dict(claim_id=2, payer_id=2, paid_amount="89.99"),
        dict(claim_id=3, payer_id=3, paid_amount=1, patient_responsibility=120),
        posted_date="2025-12-01",
        allowed_amount=120,
        patient_responsibility=20,
    )
    default_df = jobs.mart_cash_collections(spark, source.path, target)
    lenient_df = jobs.mart_cash_collections(
        spark, source.path, target, Settings(cash_variance_pct=25)
    )
    assert collect_as_dict(default_df, "payer_id", "is_flagged") == {
        "1": False,
        "2": True,
        "3": True,
    }
    assert collect_as_dict(lenient_df, "payer_id", "is_flagged") == {
        "1": False,
        "2": False,
        "3": True,
    }


def test_payments_are_allocated_to_oldest_charge_first(spark, source):
    charges = (
        (1, None, 30),
        (10, "2025-01-01", 20),
        (9, "2025-01-01", 50),
        (2, "2024-01-01", -5),
    )
    payments = (1, 1, 50), (1, 1, 50), (2, 1, 35), (3, 1, 25), (4, 1, -10), (5, 2, 7)
    source.deliver(
        RAW_CHARGES,
        *(dict(charge_id=n, charge_date=d, charge_amount=a) for n, d, a in charges),
        claim_id=1
    )
    source.deliver(
        RAW_PAYMENTS,
        *(dict(payment_id=n, claim_id=c, payment_amount=a) for n, c, a in payments)
    )
    assert_same_rows(
        jobs.payment_allocation(spark, source.path).drop("claim_id").collect(),
        [
            ("1", "9", 50),
            ("2", "10", 20),
            ("2", "1", 15),
            ("3", "1", 15),
            ("3", None, 10),
            ("5", None, 7),
        ],
    )


def test_unapplied_receipts_match_distinct_claims_billed_by_posted_date(spark, source):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=10, billed_date="2025-03-01"),
        dict(claim_id=9, billed_date="2025-03-01", paid_amount=20),
        dict(
            claim_id=3,
            billed_date="2025-03-05",
            paid_amount=100,
            posted_date="2025-05-01",
        ),
        dict(claim_id=4, billed_date="2025-01-01", claim_status_code="VOID"),
        dict(claim_id=5, billed_date="2025-01-01", payer_id=2),
        dict(claim_id=6, billed_date="2025-01-01"),
        dict(claim_id=7, billed_date="2025-06-01"),
        payer_id=1,
        allowed_amount=120,
        patient_responsibility=20,
    )
    posted_dates = (
        "2025-02-28",
        "2025-03-01",
        "2025-04-01",
        "2025-04-01",
        "2025-05-01",
        "2025-06-01",
        None,
    )
    receipts = [
        dict(payment_id=payment_id, posted_date=day)
        for payment_id, day in enumerate(posted_dates, 1)
    ]
    applied_receipt = dict(payment_id=8, claim_id=6)
    source.deliver(
        RAW_PAYMENTS,
        *receipts * 2,
        applied_receipt,
        payer_id=1,
        payment_source="PAYER",
        payment_amount=100
    )
    matches_df = jobs.unapplied_cash_matches(spark, source.path)
    assert collect_as_dict(
        matches_df, "payment_id", "suggested_claim_id", "candidate_count", "match_kind"
    ) == {
        "1": (None, 0, None),
        "2": ("9", 2, "STILL_OWED"),
        "3": ("10", 1, "STILL_OWED"),
        "4": (None, 0, None),
        "5": ("3", 1, "ALREADY_COUNTED"),
        "6": ("7", 1, "STILL_OWED"),
        "7": (None, 0, None),
    }


def test_statement_nets_credits_and_is_overwritten_on_rerun(spark, source, target):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, service_date=None),
        dict(claim_id=10),
        dict(claim_id=9),
        dict(claim_id=2),
        dict(claim_id=3, claim_status_code="WRITTEN_OFF"),
        dict(claim_id=4, patient_responsibility=None),
        dict(claim_id=5, patient_id=2, patient_responsibility="0.01"),
        patient_id=1,
        service_date="2025-01-01",
        patient_responsibility=20,
    )
    payments = (1, 10, 30), (1, 10, 30), (2, 10, -5), (3, 2, 20), (4, 4, 20)
    patient_payments = (
        dict(payment_id=n, claim_id=c, payment_amount=a, payment_source="patient ")
        for n, c, a in payments
    )
    source.deliver(
        RAW_PAYMENTS,
        *patient_payments,
        dict(payment_id=5, claim_id=9, payment_amount=20, payment_source="PAYER")
    )
    for _ in range(2):
        lines_df = jobs.patient_statements(spark, source.path, target)
    expected = {"9": (1, 20, 35), "10": (2, -5, 35), "1": (3, 20, 35)}
    assert (
        collect_as_dict(
            lines_df, "claim_id", "line_number", "amount_due", "statement_total"
        )
        == expected
    )
    assert collect_as_dict(
        spark.table("mart_rcm.patient_statements"), "patient_id", "lines.claim_id"
    ) == {"1": list(expected)}
    assert_documented(spark, "mart_rcm.patient_statements")
    staged = Staged(spark, source.path)
    parts_df = build_statements(
        staged.claims, staged.delivered_payments, staged.patients, lines_per_part=2
    )
    assert collect_as_dict(parts_df, "part_number", "lines.line_number") == {
        1: [1, 2],
        2: [3],
    }


def test_collection_curve_starts_in_billing_month_even_without_payments(spark, source):
    source.deliver(
        RAW_CLAIMS, dict(claim_id=1, billed_date="2025-09-30", billed_amount=200)
    )
    source.deliver(
        RAW_PAYMENTS,
        dict(payment_id=1, claim_id=1, posted_date="2025-11-01", payment_amount=50),
    )
    curve = collect_as_dict(
        jobs.collection_curves(spark, source.path),
        "months_since_billing",
        "collected",
        "collected_pct",
    )
    assert curve == {0: (0, 0), 1: (0, 0), 2: (50, 25), 3: (0, 25)}


def test_payer_directory_uses_latest_payer_name(spark, source, target):
    old_claims = [
        dict(claim_id=claim, payer_name="Old Mutual Aid", billed_date="2025-01-01")
        for claim in range(3)
    ]
    source.deliver(
        RAW_CLAIMS,
        *old_claims,
        dict(claim_id=9, payer_name="New Aid", billed_date="2025-12-01"),
        payer_id=1
    )
    assert collect_as_dict(
        jobs.payer_directory(spark, source.path, target), "payer_name", "names_used"
    ) == {"New Aid": 2}
    assert_documented(spark, "lookup.payers")


def test_days_to_pay_percentiles_are_within_one_percent_rank_error(spark, sample_data):
    source_dir = str(sample_data / "sf0.1")
    query = """
        SELECT payer_id::VARCHAR, year(paid_date), list(paid_date - billed_date)
        FROM {current_claims} WHERE paid_date >= billed_date GROUP BY ALL
    """
    days_by_payer_year = {
        (payer, year): days for payer, year, days in run_sql(source_dir, query)[1]
    }
    rows = jobs.approx_days_to_pay(spark, source_dir).collect()
    assert len(rows) == len(days_by_payer_year)
    for payer, year, claim_count, *percentiles, max_days in rows:
        days = days_by_payer_year[payer, year]
        assert (claim_count, max_days) == (len(days), max(days))
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in days
            assert sum(day < value for day in days) <= (quantile + 0.01) * claim_count
            assert sum(day <= value for day in days) >= (quantile - 0.01) * claim_count
