"""Patient billing statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from claimtide.functions.money import TOTAL, zero_if_null, total
from claimtide.operators.joins import attach
from claimtide.operators.scans import Scan, apply_by_group, group_sum, row_number
from claimtide.session import materialize_as_parquet
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.enrich import aggregate_by_claim

_LINE_COLUMNS = (
    "line_number",
    "claim_id",
    "service_date",
    "patient_responsibility",
    "patient_paid",
    "amount_due",
)


def build_statements(
    claims: DataFrame,
    payments: DataFrame,
    patients: DataFrame,
    settings: Settings = DEFAULTS,
    lines_per_part: int = 10_000,
) -> DataFrame:
    """Build a statement with a total and sorted ``lines`` for each patient above the minimum balance.

    Each line is a claim with a nonzero patient balance, so credits offset amounts due. Void and
    written-off claims are excluded. Statements with more than ``lines_per_part`` lines, such as those
    of facility accounts, are split across multiple rows to bound the row size.
    """
    patient_payments = payments.filter(col("payment_source") == "PATIENT").select(
        "payment_id", "claim_id", "payment_amount"
    )
    paid = zero_if_null("paid")
    is_unbillable = (
        col("claim_status_code").isin("VOID", "WRITTEN_OFF").eqNullSafe(True)
    )
    open_balances = (
        claims.filter(isnotnull("patient_id") & ~is_unbillable)
        .join(
            aggregate_by_claim(patient_payments, total("payment_amount").alias("paid")),
            "claim_id",
            "left",
        )
        .select(
            "patient_id",
            "claim_id",
            "service_date",
            "patient_responsibility",
            paid.cast(TOTAL).alias("patient_paid"),
            (col("patient_responsibility") - paid).cast(TOTAL).alias("amount_due"),
        )
        .filter(col("amount_due") != 0)
    )

    def aggregate_lines(df: DataFrame, scan: Scan) -> DataFrame:
        order_by = [asc_nulls_last("service_date"), "claim_id"]
        return (
            scan(df, order_by, line_number=row_number(), owed=group_sum("amount_due"))
            .filter(col("owed") > lit(settings.min_balance))
            .withColumn("line_number", col("line_number").cast("int"))
            .withColumn("claim_id", col("claim_id").cast("string"))
            .groupBy(
                "patient_id",
                ceil(col("line_number") / lines_per_part)
                .cast("int")
                .alias("part_number"),
            )
            .agg(
                F.max("owed").cast(TOTAL).alias("statement_total"),
                sort_array(collect_list(struct(*_LINE_COLUMNS))).alias("lines"),
            )
        )

    statements = apply_by_group(
        materialize_as_parquet(open_balances), ["patient_id"], aggregate_lines
    )
    return attach(
        statements, patients.select("patient_id", "patient_name"), ["patient_id"]
    )


def explode_statement_lines(statements: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_statements` into one row per statement line."""
    return statements.select(
        "patient_id", "patient_name", inline("lines"), "statement_total"
    )
