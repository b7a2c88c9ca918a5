"""Data dictionary with the grain and column descriptions of each published relation.

Descriptions are shared by column name across relations, unless a relation overrides them.
"""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RelationDoc:
    """A relation's ``grain`` description, ``key`` columns, and description overrides in ``columns``."""

    grain: str
    key: tuple[str, ...] = ()
    columns: dict[str, str] = field(default_factory=dict)


_OPEN_BALANCE = {"outstanding_balance": "Sum of the balances of the open claims"}
_PAYER_KEY_COLUMNS = ("payer_id", "payer_name", "payer_type")

RELATIONS = {
    "lookup.icd_codes": RelationDoc("One row per diagnosis code", ("icd_code",)),
    "lookup.denial_reasons": RelationDoc(
        "One row per standard denial reason", ("denial_reason_code",)
    ),
    "lookup.payers": RelationDoc(
        "One row per payer, under its standard name and type", ("payer_id",)
    ),
    "staging.stg_claims": RelationDoc(
        "One row per claim, in its current version", ("claim_id",)
    ),
    "staging.stg_denials": RelationDoc(
        "One row per delivered denial row; a denial may be delivered more than once"
    ),
    "staging.stg_patients": RelationDoc(
        "One row per patient, in the current version", ("patient_id",)
    ),
    "staging.stg_charges": RelationDoc(
        "One row per charge line of a claim", ("charge_id",)
    ),
    "staging.stg_payments": RelationDoc(
        "One row per cash posting",
        ("payment_id",),
        {
            "paid_date": "Day the payment was made",
            "payer_id": "The payer who paid; null for a patient",
        },
    ),
    "staging.stg_adjustments": RelationDoc(
        "One row per non-cash change of a balance",
        ("adjustment_id",),
        {"posted_date": "Day it was posted"},
    ),
    "staging.stg_referrals": RelationDoc("One row per referral", ("referral_id",)),
    "staging.stg_orders": RelationDoc("One row per prescription order", ("order_id",)),
    "staging.stg_therapies": RelationDoc(
        "One row per stretch of treatment under an order", ("therapy_id",)
    ),
    "mart_rcm.mart_ar_aging": RelationDoc(
        "One row per payer, spelling of its name and type, and aging bucket",
        (*_PAYER_KEY_COLUMNS, "ar_aging_bucket"),
        _OPEN_BALANCE,
    ),
    "mart_rcm.mart_denial_summary": RelationDoc(
        "One row per month of the lookback, payer of the claim and reason, for each wording of payer and reason",
        (
            "denial_month",
            *_PAYER_KEY_COLUMNS,
            "denial_reason_code",
            "denial_reason_description",
            "denial_category",
        ),
    ),
    "mart_rcm.mart_cash_collections": RelationDoc(
        "One row per posting day and payer", ("posted_date", "payer_id")
    ),
    "mart_rcm.ar_month_end_snapshots": RelationDoc(
        "One row per month end, payer and aging bucket",
        ("snapshot_date", "payer_id", "ar_aging_bucket"),
        _OPEN_BALANCE,
    ),
    "mart_rcm.claim_status_history": RelationDoc(
        "One row per claim and unbroken period in one status",
        ("claim_id", "period_number"),
    ),
    "mart_rcm.denial_months": RelationDoc(
        "One row per month, payer named on the denial and category",
        ("denial_month", "payer_id", "denial_category"),
        {
            "denied_amount": "Sum of the money denied",
            "recovered_amount": "Sum of the money won back",
        },
    ),
    "mart_rcm.current_claims": RelationDoc(
        "One row per claim, as of the deliveries merged so far", ("claim_id",)
    ),
    "mart_rcm.patient_statements": RelationDoc(
        "One row per patient who owes money; only a statement of very many lines goes on in further parts",
        ("patient_id", "part_number"),
    ),
    "mart_clinical.mart_patient_census": RelationDoc(
        "One row per day and service line", ("census_date", "service_line")
    ),
    "mart_clinical.mart_referral_to_start": RelationDoc(
        "One row per month of referral and service line",
        ("referral_month", "service_line"),
    ),
    "mart_clinical.mart_therapy_days": RelationDoc(
        "One row per patient and service line", ("patient_id", "service_line")
    ),
    "loaded.branch_claims": RelationDoc(
        "One row per accepted line of the branches' claim files", ("line_id",)
    ),
    "loaded.branch_quarantine": RelationDoc(
        "One row per rejected line of the branches' claim files", ("line_id",)
    ),
    "live.ar_aging": RelationDoc(
        "One row per payer and aging bucket",
        ("payer_id", "ar_aging_bucket"),
        _OPEN_BALANCE,
    ),
    "live.unanswered_claims": RelationDoc(
        "One row per claim that got no answer in time", ("claim_id",)
    ),
    "live.branch_claims": RelationDoc(
        "One row per claim of the branches, in its current version", ("claim_id",)
    ),
    "live.branch_quarantine": RelationDoc(
        "One row per rejected line of the branches' claim files", ("line_id",)
    ),
    "live.cash_postings": RelationDoc(
        "One row per posting day and source of cash", ("posted_date", "payment_source")
    ),
    "live.denial_counts": RelationDoc(
        "One row per seven-day period and denial category",
        ("period_start", "denial_category"),
        {"denied_amount": "Sum of the money denied"},
    ),
    "live.denial_matches": RelationDoc(
        "One row per denial and nearby update of its claim to DENIED",
        ("denial_id", "created_at", "load_seq"),
        {"created_at": "When the denial was entered"},
    ),
    "extracts.deidentified_claims": RelationDoc(
        "One row per claim, without anything that identifies a patient"
    ),
    "audit.test_results": RelationDoc(
        "One row per data test of the last build", ("model", "test_name", "column_name")
    ),
}

_CLAIM_COLUMNS = {
    "claim_id": "The claim",
    "patient_id": "The patient account",
    "payer_id": "The insurer or other payer",
    "order_id": "The prescription order",
    "service_date": "Day of the service",
    "billed_date": "Day the claim was billed; null until then",
    "paid_date": "Day of the latest payment",
    "posted_date": "Day the cash was posted; on a claim, that of its latest payment",
    "billed_amount": "Money billed",
    "allowed_amount": "Price under the payer's contract",
    "paid_amount": "Money paid so far",
    "adjustment_amount": "Non-cash reduction of the balance; on a claim, the total so far",
    "patient_responsibility": "The patient's share, known once the payer has paid",
    "outstanding_balance": "Billed minus paid minus adjusted, with nulls as zero",
    "claim_status_code": "Status of the claim; PAID, WRITTEN_OFF and VOID are closed",
    "primary_diagnosis_code": "Main ICD-10 diagnosis",
    "procedure_code": "The procedure, drug or supply",
    "revenue_code": "Revenue centre that the claim is billed under",
    "place_of_service_code": "Where the service was given",
    "payer_name": "The payer's name",
    "payer_type": "Kind of payer, such as COMMERCIAL or MEDICARE",
    "plan_name": "The insurance plan",
    "created_at": "When the record was first entered",
    "updated_at": "When this version was saved",
    "load_seq": "The version's place in the order of arrival",
    "first_load_date": "Day the first version of the claim arrived",
    "period_number": "The period's place among those of its claim, from 1",
    "valid_from": "When the claim took this status",
    "valid_to": "When the claim took another status; null while it has not",
    "is_current": "Whether this is the claim's last period",
    "version_count": "Versions saved in the period",
    "opening_balance": "The claim's balance when the period began",
    "submitted_at": "When the claim was first submitted",
    "due_at": "When the wait for an answer ran out",
    "answered_at": "When the late answer came; null while there is none",
    "line_id": "The line, rising with its place in its file",
    "file_name": "The file that the line came from",
    "line_text": "The line as it was delivered",
    "reject_reason": "The first fault found in the line",
    "claim_token": "Stands for the claim; cannot be computed without the secret",
    "patient_token": "Stands for the patient; cannot be computed without the secret",
    "service_year": "Year of the service",
    "age_band": "The patient's age group in the year of the service",
    "suppression_level": "0: nothing withheld, 1: the diagnosis, 2: also year, age group and payer type",
}

_RECEIVABLES_COLUMNS = {
    "aging_id": "Digest of payer and bucket; repeats where a payer has several spellings",
    "ar_aging_bucket": "Range of days since billing; unknown and negative ages are in the oldest",
    "ar_aging_bucket_order": "The bucket's place from youngest to oldest, from 1",
    "snapshot_date": "The month end at which receivables are shown",
    "claim_count": "Number of claims",
    "patient_count": "Number of different patients",
    "avg_balance_per_claim": "Balance divided by the number of claims",
    "total_billed": "Sum of the money billed",
    "payer_total_ar": "Open balance of the payer in all buckets",
    "grand_total_ar": "Open balance of all payers",
    "pct_of_payer_ar": "The row's percentage of its payer's open balance",
    "pct_of_total_ar": "The row's percentage of all open balances",
    "claims_with_open_denial": "Claims with an unresolved denial",
    "balance_with_open_denial": "Balance of the claims with an unresolved denial",
    "open_denial_rate_pct": "Percentage of the claims that have an unresolved denial",
}

_DENIAL_COLUMNS = {
    "denial_id": "The denial",
    "denial_date": "Day of the denial",
    "appeal_date": "Day of the appeal",
    "resolved_date": "Day the denial was resolved",
    "denial_reason_code": "Code of the reason for the denial",
    "denial_reason_description": "The reason in the payer's words",
    "denial_category": "Kind of reason, such as CLINICAL or CODING",
    "appeal_status": "NOT_APPEALED, PENDING, UPHELD (lost) or OVERTURNED (won)",
    "appeal_amount": "Money appealed for",
    "appeal_window_days": "Days allowed for an appeal",
    "recovered_amount": "Money won back",
    "denied_amount": "Money denied",
    "is_recovered": "Whether the appeal was won",
    "is_open": "Whether the denial is unresolved and has a known status that is no decision",
    "denial_summary_id": "Digest of month, payer and reason code; repeats where wordings differ",
    "denial_month": "First day of the month of the denials",
    "denial_count": "Number of different denials",
    "denial_rows": "Number of denial rows, counting identical ones once",
    "affected_claims": "Number of different claims denied",
    "affected_patients": "Number of different patients with a denial",
    "total_denied_amount": "Sum of the money denied",
    "avg_denied_amount": "Mean of the known denied amounts",
    "total_recovered_amount": "Sum of the money won back",
    "recovered_count": "Denial rows whose appeal was won",
    "open_count": "Denial rows that are still open",
    "recovery_rate_pct": "Rows won per hundred different denials",
    "recovery_dollar_rate_pct": "Percentage of the denied money that was won back",
    "avg_days_to_resolve": "Mean days from denial to resolution",
    "cumulative_denied_by_payer": "Running total of the payer's denied money, month by month",
    "last_delivery": "Number of the last delivery with a denial in this month",
    "period_start": "First day of the period in which the denials were entered",
    "period_end": "Last day of that period",
    "lag_seconds": "Seconds from the claim's update to the entry of the denial",
}

_CASH_COLUMNS = {
    "charge_id": "The charge line",
    "charge_date": "Day of the charge",
    "charge_type": "DRUG, SUPPLY, NURSING or EQUIPMENT",
    "quantity": "Units charged",
    "charge_amount": "The line's total; negative for a credit",
    "payment_id": "The cash posting",
    "payment_source": "PAYER or PATIENT",
    "payment_method": "EFT, CHECK or CARD",
    "payment_amount": "Money received; negative for a refund",
    "adjustment_id": "The adjustment",
    "adjustment_type": "Why the balance was reduced, such as CONTRACTUAL or BAD_DEBT",
    "cash_posted": "Paid amounts of the claims last posted on the day",
    "expected_cash": "Their allowed amounts less the patients' shares",
    "variance": "Posted minus expected cash",
    "variance_pct": "The variance as a percentage of expected cash",
    "is_flagged": "Whether the variance is beyond the threshold",
    "payment_count": "Number of payments",
    "net_cash": "Receipts less refunds",
    "unapplied_cash": "Net cash that names no claim",
    "late_count": "Payments entered over a week after their posting day",
    "names_used": "Number of different names on the payer's claims",
    "types_used": "Number of different types on the payer's claims",
    "recent_claims": "Number of the payer's claims that were billed lately",
    "statement_total": "What the patient owes over all lines, credits set off",
    "part_number": "The part of the statement, from 1",
    "lines": "The claims in order, each with the patient's share, payments and amount due",
}

_CLINICAL_COLUMNS = {
    "patient_name": "Family name, comma, given name",
    "date_of_birth": "Day of birth; 1900-01-01 stands for unknown",
    "primary_insurance_id": "The payer to bill first",
    "secondary_insurance_id": "The payer to bill next",
    "icd_code": "The ICD-10 diagnosis code",
    "parent_code": "The code one level up; null for a chapter",
    "description": "The standard wording",
    "is_billable": "Whether the code is specific enough for a claim",
    "referral_id": "The referral",
    "source_id": "The referrer",
    "source_type": "Kind of referrer, such as HOSPITAL or CLINIC",
    "service_line": "Kind of therapy",
    "referral_status": "ACCEPTED, DECLINED, CANCELLED or PENDING",
    "received_at": "When the referral came in",
    "intake_note": "Free text from intake",
    "previous_order_id": "The order that this one renews",
    "order_date": "Day of the order",
    "order_status": "ACTIVE, COMPLETED or CANCELLED",
    "auth_start_date": "First day that the payer approved",
    "auth_end_date": "Last day that the payer approved",
    "therapy_id": "The stretch of treatment",
    "start_date": "First day of treatment",
    "end_date": "Last day of treatment; null while it runs",
    "end_reason": "Why the treatment ended",
    "census_date": "The day counted",
    "active_patients": "Patients on therapy in the service line",
    "active_therapies": "Therapies running in the service line",
    "therapies_started": "Therapies that began on the day",
    "all_lines_patients": "Patients on therapy in any service line",
    "referral_month": "First day of the month in which the referrals came in",
    "referral_count": "Number of referrals",
    "started_count": "Referrals whose first therapy began on or after their day",
    "backdated_count": "Referrals entered after their therapy began",
    "avg_days_to_start": "Mean days from referral to first therapy",
    "median_days_to_start": "Median days from referral to first therapy",
    "max_days_to_start": "Most days from referral to first therapy",
    "therapy_count": "Number of therapies",
    "therapy_days": "Days on therapy, overlaps counted once",
    "first_day": "First day on therapy",
    "last_day": "Last day on therapy, up to the as-of date",
    "longest_gap_days": "Longest run of days without therapy in between",
    "covered_share": "Share of the days from first to last that were on therapy",
}

_BUILD_COLUMNS = {
    "model": "The table tested",
    "test_name": "Kind of test",
    "column_name": "The column tested",
    "failure_count": "Rows or groups that fail",
    "passed": "Whether nothing fails",
    "_built_at": "When the table was built",
    "_loaded_at": "When the view was read",
}

_COLUMNS = (
    _CLAIM_COLUMNS
    | _RECEIVABLES_COLUMNS
    | _DENIAL_COLUMNS
    | _CASH_COLUMNS
    | _CLINICAL_COLUMNS
    | _BUILD_COLUMNS
)


def get_grain(relation: str) -> str | None:
    """Return the grain of ``namespace.name``, or None if the relation is undocumented."""
    return RELATIONS[relation].grain if relation in RELATIONS else None


def get_column_description(relation: str, column: str) -> str | None:
    """Return the description of a column in ``namespace.name``, or None if the relation or column is undocumented."""
    return (
        RELATIONS[relation].columns.get(column, _COLUMNS.get(column))
        if relation in RELATIONS
        else None
    )
