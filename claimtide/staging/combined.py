"""Unions of related staged tables under a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from claimtide.functions.dates import as_date
from claimtide.functions.money import zero_if_null

CHARGE = "CHARGE"
PAYMENT = "PAYMENT"
ADJUSTMENT = "ADJUSTMENT"


def build_billing_ledger(
    charges: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Union charges, payments and adjustments into one ledger.

    ``amount`` keeps its source sign. ``balance_effect`` is the signed change to the receivable,
    so it can be summed across entry kinds.
    """

    def to_entries(
        df: DataFrame,
        kind: str,
        id_col: str,
        code_col: str,
        date_col: str,
        amount_col: str,
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("entry_kind"),
            col(id_col).alias("entry_id"),
            "claim_id",
            col(code_col).alias("entry_code"),
            col(date_col).alias("entry_date"),
            col(amount_col).alias("amount"),
            zero_if_null(col(amount_col) if kind == CHARGE else -col(amount_col)).alias(
                "balance_effect"
            ),
            "created_at",
        )

    return (
        to_entries(
            charges, CHARGE, "charge_id", "charge_type", "charge_date", "charge_amount"
        )
        .union(
            to_entries(
                payments,
                PAYMENT,
                "payment_id",
                "payment_source",
                "posted_date",
                "payment_amount",
            )
        )
        .union(
            to_entries(
                adjustments,
                ADJUSTMENT,
                "adjustment_id",
                "adjustment_type",
                "posted_date",
                "adjustment_amount",
            )
        )
    )


def is_entry_type(kind: str) -> Column:
    """Return a predicate that matches ledger entries of the given kind."""
    return col("entry_kind") == kind


def build_clinical_timeline(
    referrals: DataFrame, orders: DataFrame, therapies: DataFrame
) -> DataFrame:
    """Union referrals, orders and therapies into one timeline of patient events.

    No records are dropped. ``is_valid`` is false when the patient ID or start date is null, or
    the end date precedes the start date.
    """

    def to_events(
        df: DataFrame,
        kind: str,
        id_col: str,
        status_col: str,
        start_col: str,
        **extra_cols: str
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("record_kind"),
            col(id_col).alias("record_id"),
            "patient_id",
            "service_line",
            col(status_col).alias("status_code"),
            as_date(start_col).alias("start_date"),
            *(col(column).alias(name) for name, column in extra_cols.items()),
        )

    referral_events = to_events(
        referrals, "REFERRAL", "referral_id", "referral_status", "received_at"
    )
    order_events = to_events(
        orders,
        "ORDER",
        "order_id",
        "order_status",
        "order_date",
        parent_id="referral_id",
    )
    therapy_events = to_events(
        therapies,
        "THERAPY",
        "therapy_id",
        "end_reason",
        "start_date",
        parent_id="order_id",
        end_date="end_date",
    )
    timeline = therapy_events.unionByName(
        order_events, allowMissingColumns=True
    ).unionByName(referral_events, allowMissingColumns=True)
    has_valid_date_range = isnull("end_date") | (col("end_date") >= col("start_date"))
    return timeline.select(
        "record_kind",
        "record_id",
        "patient_id",
        "parent_id",
        "service_line",
        "status_code",
        "start_date",
        "end_date",
        (
            isnotnull("patient_id") & isnotnull("start_date") & has_valid_date_range
        ).alias("is_valid"),
    )
