"""Check claims against payer contract terms: filing deadlines and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    trim,
    upper,
    when,
)

from claimtide.functions.aging import is_not_void
from claimtide.functions.dates import days_between
from claimtide.functions.money import TOTAL, zero_if_null
from claimtide.operators.joins import attach
from claimtide.operators.scans import row_number, scan_global
from claimtide.session import materialize_as_parquet
from claimtide.settings import DEFAULTS, Settings
from claimtide.staging.enrich import aggregate_by_claim

# Statuses of claims that have not been submitted yet.
UNSENT_STATUSES = ("DRAFT", "ON_HOLD")


def with_contract(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the ``contract_id`` and ``filing_days`` of the payer's contract in effect on the service date.

    Effective dates are inclusive, and a null end date is open-ended. Overlaps are resolved by latest
    start date, then highest contract ID. Each payer has only a few periods, so they are collected
    into an array before the join, which avoids row fan-out and per-claim ranking.
    """
    period = struct("effective_from", "contract_id", "effective_to", "filing_days")
    valid_contracts = contracts.dropna(subset=["payer_id", "effective_from"])
    periods = materialize_as_parquet(
        valid_contracts.groupBy("payer_id").agg(collect_list(period).alias("periods"))
    )

    def is_effective(terms: Column) -> Column:
        return col("service_date").between(
            terms["effective_from"], coalesce(terms["effective_to"], "service_date")
        )

    joined = attach(claims, periods, ["payer_id"]).withColumn(
        "terms", array_max(F.filter("periods", is_effective))
    )
    return joined.select(*claims.columns, "terms.contract_id", "terms.filing_days")


def assess_filing_risk(
    claims: DataFrame, contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unbilled claims with their filing deadline, risk and, if they can still be filed, a ``priority``."""
    status = col("claim_status_code")
    days_left = col("days_left")
    unbilled = claims.filter(
        isnull("billed_date") & (status.isNull() | status.isin(*UNSENT_STATUSES))
    )
    risk = (
        when(days_left.isNull(), "UNKNOWN")
        .when(days_left < 0, "EXPIRED")
        .when(days_left <= settings.filing_warning_days, "DUE_SOON")
        .otherwise("NOT_DUE")
    )
    assessed = (
        with_contract(
            unbilled.select("claim_id", "payer_id", "service_date", "billed_amount"),
            contracts,
        )
        .withColumn("filing_deadline", date_add("service_date", "filing_days"))
        .withColumn("days_left", days_between(settings.as_of, "filing_deadline"))
        .withColumn("risk", risk)
        .drop("filing_days")
    )
    sort_cols = [
        when(days_left >= 0, days_left).asc_nulls_last(),
        desc_nulls_last("billed_amount"),
        "claim_id",
    ]
    ranked = scan_global(assessed, sort_cols, priority=row_number())
    return ranked.withColumn("priority", when(days_left >= 0, col("priority")))


def reprice(
    claims: DataFrame,
    charges: DataFrame,
    contracts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reprice each claim's charges under the effective contract and compare the total with the allowed amount.

    A charge without a price or quantity leaves the whole claim unpriced; credits count as negative units.
    Charges are pre-aggregated to units per claim and procedure, using the same partitioning as the claims.
    """
    units = col("quantity").cast("bigint")
    procedure_totals = aggregate_by_claim(
        charges.select(
            "charge_id", "claim_id", "procedure_code", "quantity", "charge_amount"
        ),
        count("*").alias("lines"),
        count(units).alias("counted_lines"),
        F.sum(when(col("charge_amount") < 0, -units).otherwise(units)).alias("units"),
        by=["procedure_code"],
    )
    eligible_claims = with_contract(
        claims.filter(isnotnull("allowed_amount") & is_not_void()), contracts
    )
    claim_cols = ["claim_id", "payer_id", "contract_id", "allowed_amount"]
    claim_procedures = eligible_claims.select(*claim_cols).join(
        procedure_totals, "claim_id", "left"
    )
    contract_amount = col("contract_amount")
    variance = col("variance")
    finding = (
        when(isnull("contract_id"), "NO_CONTRACT")
        .when(contract_amount.isNull(), "UNPRICED")
        .when(
            F.abs(variance) * 100
            <= F.abs(contract_amount) * lit(settings.contract_variance_pct),
            "OK",
        )
        .when(variance < 0, "UNDER")
        .otherwise("OVER")
    )
    unpriced_lines = col("lines") - when(
        isnotnull("unit_price"), col("counted_lines")
    ).otherwise(0)
    return (
        attach(
            claim_procedures,
            materialize_as_parquet(_get_unit_prices(contracts)),
            ["contract_id", "procedure_code"],
        )
        .groupBy(*claim_cols)
        .agg(
            zero_if_null(F.sum("lines")).alias("charge_lines"),
            zero_if_null(F.sum(unpriced_lines)).alias("unpriced_lines"),
            F.sum(col("unit_price") * col("units"))
            .cast(TOTAL)
            .alias("contract_amount"),
        )
        .withColumn(
            "contract_amount", when(col("unpriced_lines") == 0, contract_amount)
        )
        .withColumn("variance", (col("allowed_amount") - contract_amount).cast(TOTAL))
        .withColumn("finding", finding)
    )


def _get_unit_prices(contracts: DataFrame) -> DataFrame:
    """Return the last listed unit price for each contract and normalized procedure code."""
    return (
        contracts.select("contract_id", posexplode("prices").alias("place", "entry"))
        .select("contract_id", "place", "entry.*")
        .dropna()
        .groupBy("contract_id", upper(trim("procedure_code")).alias("procedure_code"))
        .agg(max_by("unit_price", "place").alias("unit_price"))
    )
