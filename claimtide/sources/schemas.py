"""Source table schemas and the accepted values of their code columns."""

from dataclasses import dataclass
from enum import Enum, auto


class Kind(Enum):
    """Logical column type, which determines the SQL type and the staging cleaning rule."""

    ID = auto()
    CODE = auto()
    TEXT = auto()
    DATE = auto()
    TIME = auto()
    MONEY = auto()
    COUNT = auto()
    SEQUENCE = auto()
    FLAG = auto()
    PRICES = auto()


SQL_TYPES = {
    Kind.ID: "bigint",
    Kind.CODE: "string",
    Kind.TEXT: "string",
    Kind.DATE: "date",
    Kind.TIME: "timestamp_ntz",
    Kind.MONEY: "decimal(12,2)",
    Kind.COUNT: "int",
    Kind.SEQUENCE: "bigint",
    Kind.FLAG: "boolean",
    Kind.PRICES: "array<struct<procedure_code: string, unit_price: decimal(12,2)>>",
}


@dataclass(frozen=True)
class Table:
    """A source table definition: its name and ordered columns."""

    name: str
    columns: dict[str, Kind]

    @property
    def key(self) -> str:
        """The key column, which is always declared first."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {SQL_TYPES[kind]}" for name, kind in self.columns.items()
        )


def _all(kind: Kind, *names: str) -> dict[str, Kind]:
    return dict.fromkeys(names, kind)


# The fields of a claim version, in the order they appear in branch export files.
CLAIM_FIELDS = {
    **_all(Kind.ID, "claim_id", "patient_id", "payer_id", "order_id"),
    **_all(Kind.DATE, "service_date", "billed_date", "paid_date", "posted_date"),
    **_all(
        Kind.MONEY,
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "adjustment_amount",
        "patient_responsibility",
    ),
    **_all(
        Kind.CODE,
        "claim_status_code",
        "primary_icd10_code",
        "procedure_code",
        "revenue_code",
        "place_of_service_code",
    ),
    "payer_name": Kind.TEXT,
    "payer_type": Kind.CODE,
    "plan_name": Kind.TEXT,
    **_all(Kind.TIME, "created_at", "updated_at"),
}

RAW_CLAIMS = Table(
    "raw_claims", {**CLAIM_FIELDS, "load_date": Kind.DATE, "load_seq": Kind.SEQUENCE}
)

RAW_DENIALS = Table(
    "raw_denials",
    {
        **_all(Kind.ID, "denial_id", "claim_id", "patient_id", "payer_id"),
        **_all(Kind.DATE, "denial_date", "appeal_date", "resolved_date"),
        "denial_reason_code": Kind.CODE,
        "denial_reason_description": Kind.TEXT,
        **_all(Kind.CODE, "denial_category", "appeal_status"),
        **_all(Kind.MONEY, "appeal_amount", "recovered_amount", "denied_amount"),
        "created_at": Kind.TIME,
    },
)

RAW_PATIENTS = Table(
    "raw_patients",
    {
        "patient_id": Kind.ID,
        "patient_name": Kind.TEXT,
        "date_of_birth": Kind.DATE,
        **_all(Kind.ID, "primary_insurance_id", "secondary_insurance_id"),
        "member_number": Kind.TEXT,
        "updated_at": Kind.TIME,
        "load_seq": Kind.SEQUENCE,
    },
)

RAW_CHARGES = Table(
    "raw_charges",
    {
        **_all(Kind.ID, "charge_id", "claim_id"),
        "charge_date": Kind.DATE,
        **_all(Kind.CODE, "charge_type", "procedure_code"),
        "quantity": Kind.COUNT,
        "charge_amount": Kind.MONEY,
        "created_at": Kind.TIME,
    },
)

RAW_PAYMENTS = Table(
    "raw_payments",
    {
        **_all(Kind.ID, "payment_id", "claim_id", "payer_id"),
        **_all(Kind.CODE, "payment_source", "payment_method"),
        **_all(Kind.DATE, "paid_date", "posted_date"),
        "payment_amount": Kind.MONEY,
        "created_at": Kind.TIME,
    },
)

RAW_ADJUSTMENTS = Table(
    "raw_adjustments",
    {
        **_all(Kind.ID, "adjustment_id", "claim_id"),
        "adjustment_type": Kind.CODE,
        "posted_date": Kind.DATE,
        "adjustment_amount": Kind.MONEY,
        "created_at": Kind.TIME,
    },
)

RAW_REFERRALS = Table(
    "raw_referrals",
    {
        **_all(Kind.ID, "referral_id", "patient_id", "payer_id", "source_id"),
        **_all(Kind.CODE, "source_type", "service_line", "referral_status"),
        "received_at": Kind.TIME,
        "intake_note": Kind.TEXT,
    },
)

RAW_ORDERS = Table(
    "raw_orders",
    {
        **_all(Kind.ID, "order_id", "patient_id", "referral_id", "previous_order_id"),
        "order_date": Kind.DATE,
        **_all(Kind.CODE, "service_line", "procedure_code", "order_status"),
        **_all(Kind.DATE, "auth_start_date", "auth_end_date"),
    },
)

RAW_THERAPIES = Table(
    "raw_therapies",
    {
        **_all(Kind.ID, "therapy_id", "patient_id", "order_id"),
        "service_line": Kind.CODE,
        **_all(Kind.DATE, "start_date", "end_date"),
        "end_reason": Kind.CODE,
    },
)

CLAIM_EXPORT_LINES = Table(
    "claim_export_lines",
    {"line_id": Kind.SEQUENCE, **_all(Kind.TEXT, "file_name", "line_text")},
)

ICD_CODES = Table(
    "icd_codes",
    {
        **_all(Kind.TEXT, "icd_code", "parent_code", "description"),
        "is_billable": Kind.FLAG,
    },
)

DENIAL_REASONS = Table(
    "denial_reasons",
    {
        **_all(Kind.TEXT, "denial_reason_code", "description", "denial_category"),
        "appeal_window_days": Kind.COUNT,
    },
)

PAYER_CONTRACTS = Table(
    "payer_contracts",
    {
        **_all(Kind.ID, "contract_id", "payer_id"),
        **_all(Kind.DATE, "effective_from", "effective_to"),
        "filing_days": Kind.COUNT,
        "prices": Kind.PRICES,
    },
)

LOOKUPS = (ICD_CODES, DENIAL_REASONS)
BILLING_TABLES = (
    RAW_CLAIMS,
    RAW_DENIALS,
    RAW_CHARGES,
    RAW_PAYMENTS,
    RAW_ADJUSTMENTS,
    CLAIM_EXPORT_LINES,
)
CLINICAL_TABLES = (RAW_PATIENTS, RAW_REFERRALS, RAW_ORDERS, RAW_THERAPIES)
SOURCE_TABLES = (*BILLING_TABLES, *CLINICAL_TABLES, *LOOKUPS, PAYER_CONTRACTS)
ID_COLUMNS = {
    name
    for table in SOURCE_TABLES
    for name, kind in table.columns.items()
    if kind is Kind.ID
}

# Foreign keys as (parent table, child tables). Children use the parent's key column name.
REFERENCES = (
    (RAW_CLAIMS, (RAW_DENIALS, RAW_CHARGES, RAW_PAYMENTS, RAW_ADJUSTMENTS)),
    (RAW_PATIENTS, (RAW_CLAIMS, RAW_THERAPIES)),
    (RAW_ORDERS, (RAW_CLAIMS, RAW_THERAPIES)),
    (RAW_REFERRALS, (RAW_ORDERS,)),
)

# Each feed, paired with the column that records when a row was entered.
ENTRY_TIME_COLUMNS = (
    (RAW_CLAIMS, "updated_at"),
    (RAW_DENIALS, "created_at"),
    (RAW_CHARGES, "created_at"),
    (RAW_PAYMENTS, "created_at"),
    (RAW_ADJUSTMENTS, "created_at"),
    (RAW_PATIENTS, "updated_at"),
    (RAW_REFERRALS, "received_at"),
    (RAW_ORDERS, "order_date"),
    (RAW_THERAPIES, "start_date"),
)

# The values that the billing system documents for its status and category codes.
ACCEPTED_VALUES = {
    "claim_status_code": (
        "DRAFT",
        "SUBMITTED",
        "DENIED",
        "APPEALED",
        "BALANCE_DUE",
        "PAID",
        "WRITTEN_OFF",
        "VOID",
    ),
    "payer_type": (
        "COMMERCIAL",
        "MEDICARE",
        "MEDICAID",
        "MANAGED_CARE",
        "WORKERS_COMP",
        "SELF_PAY",
    ),
    "denial_category": (
        "CLINICAL",
        "ADMINISTRATIVE",
        "AUTHORIZATION",
        "CODING",
        "DUPLICATE",
    ),
    "appeal_status": ("NOT_APPEALED", "PENDING", "UPHELD", "OVERTURNED"),
}

# The therapy types that the provider offers.
SERVICE_LINES = (
    "ANTI_INFECTIVE",
    "NUTRITION",
    "IMMUNE_GLOBULIN",
    "BIOLOGIC",
    "HYDRATION",
    "PAIN",
    "CARDIAC",
    "ONCOLOGY",
)
