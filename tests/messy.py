"""Generate a small test dataset with far more data quality issues than real data. All names and values are synthetic.

Values are sampled from short lists of boundary cases, so ties, nulls and orphaned foreign keys are common.
Keys are skewed: one hot key accounts for a third of the references in each ID column.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from claimtide.denials.causes import WRITE_OFF_TYPES
from claimtide.sources import schemas
from claimtide.sources.schemas import Kind
from tests.support import Source

AS_OF = date(2025, 12, 31)
DAY_OFFSETS = (
    -40,
    -1,
    0,
    1,
    7,
    8,
    30,
    31,
    45,
    46,
    60,
    61,
    89,
    90,
    91,
    180,
    181,
    365,
    366,
)
AMOUNTS = ("0", "0.01", "0.02", "-5", "33.33", "100", "100", "25000", "50000")
CODES = {
    **schemas.ACCEPTED_VALUES,
    "claim_status_code": (
        *schemas.ACCEPTED_VALUES["claim_status_code"],
        "SUBMITTED",
        "DENIED",
        "ON_HOLD",
    ),
    "primary_icd10_code": ("E11.9", "E11", "X01", "X02", "E-1", "é1.", "E 11 9"),
    "procedure_code": ("XA1", "XB2"),
    "denial_reason_code": ("DR-1", "DR-2", "DR-3", "DR-9"),
    "payment_source": ("PAYER", "PAYER", "PATIENT"),
    "adjustment_type": (*WRITE_OFF_TYPES, "CONTRACTUAL"),
    "service_line": ("PAIN", "NUTRITION"),
    "referral_status": ("ACCEPTED", "DECLINED"),
    "order_status": ("ACTIVE", "ACTIVE", "CANCELLED"),
}
TEXTS = (
    "Alder, Ann",
    " Alder, Ann ",
    "ALDER,ANN",
    "Birch, Bo",
    "Cédar, Cy",
    "two\nlines",
    "unknown",
    "",
    "  ",
)
ROW_COUNTS = (
    (schemas.RAW_CLAIMS, 900),
    (schemas.RAW_DENIALS, 240),
    (schemas.RAW_PATIENTS, 150),
    (schemas.RAW_CHARGES, 300),
    (schemas.RAW_PAYMENTS, 300),
    (schemas.RAW_ADJUSTMENTS, 150),
    (schemas.RAW_REFERRALS, 40),
    (schemas.RAW_ORDERS, 50),
    (schemas.RAW_THERAPIES, 150),
)
ID_CARDINALITIES = {"claim_id": 260, "denial_id": 200, "payer_id": 4, "source_id": 5}
SPARSE_COLUMNS = (
    "resolved_date",
    "paid_date",
    "paid_amount",
    "adjustment_amount",
    "end_date",
    "previous_order_id",
)
OFTEN_DENIED = range(4, 130, 4)
VERSIONED = (schemas.RAW_CLAIMS, schemas.RAW_DENIALS, schemas.RAW_PATIENTS)
REDELIVERED = (
    *VERSIONED,
    schemas.RAW_CHARGES,
    schemas.RAW_PAYMENTS,
    schemas.RAW_ADJUSTMENTS,
)

# X01 and X02 form a cycle, and Y01 references a missing parent.
ICD_PARENTS = {
    "E00-E89": None,
    "E11": "E00-E89",
    "E11.9": "E11",
    "X01": "X02",
    "X02": "X01",
    "Y01": "Y00",
}
APPEAL_WINDOWS = {"DR-1": 30, "DR-2": None, "DR-3": 180, "DR-4": 60}


def generate_messy_deliveries(num_deliveries, seed=0):
    """Generate shuffled rows for every feed and split them into ``num_deliveries`` lists of (table, rows) pairs."""
    rng = random.Random(seed)
    tables = [
        (table, _generate_rows(rng, table, num_rows)) for table, num_rows in ROW_COUNTS
    ]
    tables.append((schemas.CLAIM_EXPORT_LINES, _generate_export_lines(rng)))
    return [
        [(table, rows[offset::num_deliveries]) for table, rows in tables]
        for offset in range(num_deliveries)
    ]


def create_messy_source(source_dir, seed=0):
    """Write the messy feeds and lookup tables to ``source_dir`` and return the ``Source``."""
    source = Source(source_dir)
    for delivery in generate_messy_deliveries(2, seed):
        for table, rows in delivery:
            source.deliver(table, *rows)
    source.deliver(
        schemas.ICD_CODES,
        *(
            dict(icd_code=code, parent_code=parent)
            for code, parent in ICD_PARENTS.items()
        ),
    )
    reasons = (
        dict(denial_reason_code=code, appeal_window_days=days)
        for code, days in APPEAL_WINDOWS.items()
    )
    source.deliver(schemas.DENIAL_REASONS, *reasons, denial_category="CODING")
    source.deliver(
        schemas.PAYER_CONTRACTS,
        *_generate_rows(random.Random(seed), schemas.PAYER_CONTRACTS, 40),
    )
    return source


def _id(index):
    """Map an index to an ID of varying length, so that numeric and lexicographic sort orders differ."""
    return index + (0, 0, 5 * 10**12, 7 * 10**9)[index % 4]


def _generate_rows(rng, table, num_rows):
    rows = [
        {name: _random_value(rng, name, kind) for name, kind in table.columns.items()}
        for _ in range(num_rows)
    ]
    for index, row in enumerate(rows):
        if table not in VERSIONED:
            row[table.key] = _id(index)
        if "load_seq" in row:
            row["load_seq"] = index
        if "load_date" in row:
            row["load_date"] = _day(rng)
        _inject_anomalies(rng, table, row)
    if table in REDELIVERED:
        rows += rng.choices(rows, k=num_rows // 8)
    rng.shuffle(rows)
    return rows


def _inject_anomalies(rng, table, row):
    """Inject duplicate billing for one service and a high denial rate for one place of service."""
    if table is schemas.RAW_CLAIMS and rng.random() < 0.15:
        row.update(patient_id=_id(1), service_date=AS_OF, billed_amount=Decimal(100))
    if table is schemas.RAW_CLAIMS and row["claim_id"] in OFTEN_DENIED:
        row["place_of_service_code"] = "ER"
    if table is schemas.RAW_DENIALS and rng.random() < 1 / 3:
        row["claim_id"] = rng.choice(OFTEN_DENIED)


def _day(rng):
    return AS_OF - timedelta(
        days=rng.choice(DAY_OFFSETS) if rng.random() < 0.7 else rng.randrange(500)
    )


def _random_value(rng, column, kind):
    if rng.random() < (0.4 if column in SPARSE_COLUMNS else 0.08):
        return None
    if kind is Kind.ID:
        return _id(
            1
            if rng.random() < 1 / 3
            else rng.randrange(ID_CARDINALITIES.get(column, 60))
        )
    if kind is Kind.CODE:
        code = rng.choice(CODES.get(column, ("HM", "OF")))
        return rng.choices(
            [code, code.lower(), f" {code}  ", f"{code}\t", ""],
            weights=[20, 5, 5, 1, 1],
        )[0]
    if kind is Kind.TEXT:
        return rng.choice(TEXTS)
    if kind is Kind.DATE:
        return _day(rng)
    if kind is Kind.TIME:
        return datetime.combine(
            _day(rng), rng.choice([time.min, time(2, 30), time.max])
        )
    if kind is Kind.MONEY:
        cents = rng.randrange(20_000) if rng.random() < 0.99 else 10**12 - 1
        return (
            Decimal(rng.choice(AMOUNTS)) if rng.random() < 0.6 else Decimal(cents) / 100
        )
    if kind is Kind.PRICES:
        entries = range(rng.randrange(6))
        return [
            (
                _random_value(rng, "procedure_code", Kind.CODE),
                _random_value(rng, "unit_price", Kind.MONEY),
            )
            for _ in entries
        ]
    return rng.choice(DAY_OFFSETS) if column == "filing_days" else rng.randrange(5)


def _generate_export_lines(rng):
    lines = []
    for line_id in range(150):
        values = [
            _random_value(rng, name, kind)
            for name, kind in schemas.CLAIM_FIELDS.items()
        ]
        fields = ["" if value is None else str(value)[:19] for value in values]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(
                ["n/a", "a|b", "2025-02-30", "1,200.00", " 1.005 ", '"']
            )
        text = "|".join(schemas.CLAIM_FIELDS) if line_id % 50 == 0 else "|".join(fields)
        lines.append(
            dict(
                line_id=line_id, file_name=f"branch-{line_id // 50}.txt", line_text=text
            )
        )
    rng.shuffle(lines)
    return lines
