"""Cash application: match payments to claims and allocate them to charge lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from claimtide.functions.aging import is_not_void
from claimtide.functions.money import AMOUNT_TYPE, zero_if_null
from claimtide.operators.joins import attach
from claimtide.operators.scans import (
    Scan,
    apply_by_group,
    preceding_max,
    last_non_null,
    running_sum,
)
from claimtide.session import materialize_as_parquet


def suggest_claim_matches(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Suggest a claim for each payer receipt with a null ``claim_id``. No claim is suggested twice.

    Candidates are the payer's claims that expect exactly the receipt amount, were billed on or before
    its posting date, are not void and have no payer receipt in the ledger. Claims with the same posting
    date are matched first, then the remaining receipts and claims are matched in FIFO order.
    ``candidate_count`` is the number of candidates available when the receipt was matched.

    ``match_kind`` is ALREADY_COUNTED if the claim's paid amount covers the receipt, so that only the
    link is missing, and STILL_OWED if applying the receipt would lower its balance.
    """
    receipts = payments.filter(
        (col("payment_source") == "PAYER") & (col("payment_amount") > 0)
    )
    unapplied = receipts.filter(isnull("claim_id")).select(
        "payment_id", "payer_id", "posted_date", "payment_amount"
    )
    unapplied = materialize_as_parquet(unapplied.distinct())
    match_keys = ["payer_id", "payment_amount"]
    expected_amount = (
        col("allowed_amount") - zero_if_null("patient_responsibility")
    ).alias("payment_amount")
    candidates = materialize_as_parquet(
        claims.filter(isnotnull("billed_date") & is_not_void())
        .join(receipts.select("claim_id").distinct(), "claim_id", "left_anti")
        .select(
            "claim_id",
            "payer_id",
            expected_amount,
            "billed_date",
            "posted_date",
            "paid_amount",
        )
        .transform(
            attach,
            unapplied.select(*match_keys).dropna().distinct(),
            match_keys,
            "left_semi",
        )
    )
    same_day = _match_fifo(unapplied, candidates, [*match_keys, "posted_date"])
    unmatched = unapplied.join(same_day, "payment_id", "left_anti")
    matches = same_day.union(
        _match_fifo(
            unmatched, candidates.join(same_day, "claim_id", "left_anti"), match_keys
        )
    )
    suggestions = matches.join(candidates.select("claim_id", "paid_amount"), "claim_id")
    match_kind = when(col("paid_amount") >= col("payment_amount"), "ALREADY_COUNTED")
    return unapplied.join(suggestions, "payment_id", "left").select(
        *unapplied.columns,
        zero_if_null("waiting").alias("candidate_count"),
        col("claim_id").alias("suggested_claim_id"),
        match_kind.when(isnotnull("claim_id"), "STILL_OWED").alias("match_kind"),
    )


def _match_fifo(
    receipts: DataFrame, claims: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each receipt to the oldest unmatched claim with the same ``keys`` billed by its posting date.

    ``waiting`` is the number of claims available to the receipt. The number of unmatched receipts so far
    is the running maximum of the excess of receipts over claims. Queue positions can therefore be
    derived from running sums, which avoids a many-to-many join of receipts and claims.
    """

    def match_by_position(events: DataFrame, scan: Scan) -> DataFrame:
        order_by = ["day", "payment_id", "claim_id"]
        is_claim = isnotnull("claim_id")
        claim_count = running_sum(is_claim.cast("int"))
        receipt_count = running_sum((~is_claim).cast("int"))
        counts = scan(events, order_by, billed=claim_count, received=receipt_count)
        counts = scan(
            counts, order_by, unserved=preceding_max(col("received") - col("billed"))
        )
        pos = when(is_claim, col("billed")).otherwise(
            col("received") - greatest("unserved", lit(0))
        )
        queue = counts.withColumns(
            {"turn": pos, "waiting": col("billed") - pos + 1}
        ).filter(col("waiting") > 0)
        matches = scan(
            queue, ["turn", "payment_id"], claim=last_non_null("claim_id")
        ).filter(~is_claim)
        return matches.select("payment_id", col("claim").alias("claim_id"), "waiting")

    posted = receipts.select(
        *keys, col("posted_date").alias("day"), "payment_id"
    ).dropna()
    billed = claims.select(*keys, col("billed_date").alias("day"), "claim_id").dropna()
    return materialize_as_parquet(
        apply_by_group(
            posted.unionByName(billed, allowMissingColumns=True),
            keys,
            match_by_position,
        )
    )


def allocate_payments(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each claim's payments to its charges in FIFO order; any remainder has a null ``charge_id``.

    Running sums map a claim's charges and its payments to intervals of cumulative amount. At the
    start of each interval, the charge and payment covering that point are allocated their overlap.
    This avoids joining charges to payments, so the cost scales with the number of entries.
    Credits and refunds are excluded.
    """
    entries = _entries(
        charges, False, "charge_id", "charge_date", "charge_amount"
    ).union(_entries(payments, True, "payment_id", "posted_date", "payment_amount"))
    return apply_by_group(entries, ["claim_id"], _allocate_entries)


def _entries(
    df: DataFrame, is_payment: bool, id_col: str, date_col: str, amount_col: str
) -> DataFrame:
    return df.filter(isnotnull("claim_id") & (col(amount_col) > 0)).select(
        "claim_id",
        lit(is_payment).alias("is_payment"),
        col(id_col).alias("id"),
        col(date_col).alias("day"),
        col(amount_col).alias("amount"),
    )


def _allocate_entries(entries: DataFrame, scan: Scan) -> DataFrame:
    is_payment = col("is_payment")
    amount = col("amount")
    # Charges sort first, so on payment rows "charged" is the total of the claim's charges.
    cumulative = scan(
        entries.distinct(),
        ["is_payment", asc_nulls_last("day"), "id"],
        charged=running_sum(when(~is_payment, amount)),
        paid=running_sum(when(is_payment, amount)),
    )
    end = coalesce("paid", "charged")
    intervals = scan(
        cumulative.select(
            "claim_id",
            "is_payment",
            "id",
            "charged",
            (end - amount).alias("start"),
            end.alias("end"),
        ),
        ["start", "is_payment"],
        charge=last_non_null(when(~is_payment, struct("id", "end"))),
        payment=last_non_null(when(is_payment, struct("id", "end"))),
    )
    overlap = when(
        isnotnull("charge"), least("charge.end", "payment.end") - col("start")
    )
    unallocated = when(is_payment, col("end") - greatest("start", "charged"))
    allocations = stack(lit(2), col("charge.id"), overlap, lit(None), unallocated)
    return (
        intervals.filter(isnotnull("payment"))
        .select(
            "claim_id",
            col("payment.id").alias("payment_id"),
            allocations.alias("charge_id", "allocated_amount"),
        )
        .filter(col("allocated_amount") > 0)
        .withColumn("allocated_amount", col("allocated_amount").cast(AMOUNT_TYPE))
    )
