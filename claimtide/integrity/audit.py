"""Select claims for audit by monetary-unit sampling, amount outlier detection or multivariate anomaly scoring."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from claimtide.functions.dates import days_between
from claimtide.functions.money import (
    TOTAL,
    zero_if_null,
    ratio,
    rounded_score,
    signed_log,
    integer_divide,
)
from claimtide.operators.joins import attach
from claimtide.operators.medians import exact_medians
from claimtide.operators.scans import row_number, running_sum, scan_global
from claimtide.session import materialize_as_parquet
from claimtide.staging.enrich import aggregate_by_claim

# A median can fall on a half cent, and the median absolute deviation on a quarter cent.
_PRECISE_AMOUNT_TYPE = "decimal(16,4)"

_PROFILE_CODES = ("revenue_code", "place_of_service_code", "primary_diagnosis_code")

# Pseudo-count used to shrink each procedure's baseline toward the global baseline.
# A claim for a rare procedure is thus compared with all claims instead of with itself.
_PRIOR_WEIGHT = 5

# Standard deviation floor, so a difference under 5 percent is not anomalous on a near-constant measure.
_MIN_SPREAD = 0.05


def sample_monetary_units(
    claims: DataFrame, start: Decimal, interval: Decimal
) -> DataFrame:
    """Draw a monetary-unit sample with selection points at dollar ``start`` and every ``interval`` after it.

    Paid amounts are accumulated in claim ID order, so an auditor can reproduce the sample.
    """
    if not 0 < start <= interval:
        raise ValueError(
            f"start must lie within the first interval of {interval}, got {start}"
        )

    def count_points_up_to(amount: Column) -> Column:
        cents = (amount * 100).cast("bigint")
        return integer_divide(
            cents + int((interval - start) * 100), lit(int(interval * 100))
        )

    paid_claims = claims.filter(F.col("paid_amount") > 0).select(
        "claim_id", "payer_id", "paid_amount"
    )
    cumulative_paid = F.col("through").cast(TOTAL)
    hits = count_points_up_to(cumulative_paid) - count_points_up_to(
        cumulative_paid - F.col("paid_amount")
    )
    return (
        scan_global(paid_claims, ["claim_id"], through=running_sum("paid_amount"))
        .select(
            *paid_claims.columns,
            cumulative_paid.alias("cumulative_paid"),
            hits.alias("hits"),
        )
        .filter(F.col("hits") > 0)
        .withColumn("represented_amount", (F.col("hits") * lit(interval)).cast(TOTAL))
    )


def find_amount_outliers(
    claims: DataFrame, min_claims: int = 20, max_score: int = 6
) -> DataFrame:
    """Find claims billed more than ``max_score`` median absolute deviations (MAD) from their procedure's median.

    Medians are used because the outliers themselves would skew a mean.
    """
    keys = ["procedure_code"]
    billed_claims = materialize_as_parquet(
        claims.dropna(subset=[*keys, "billed_amount"]).select(
            "claim_id", "payer_id", *keys, "billed_amount"
        )
    )
    amount_counts = materialize_as_parquet(
        billed_claims.groupBy(*keys, "billed_amount").count()
    )
    medians = exact_medians(amount_counts, keys, "billed_amount", "median").filter(
        F.col("count") >= min_claims
    )
    medians = materialize_as_parquet(
        medians.select(*keys, F.col("median").cast(_PRECISE_AMOUNT_TYPE))
    )
    residual = F.col("billed_amount") - F.col("median")
    abs_deviations = attach(amount_counts, medians, keys, "inner").withColumn(
        "distance", F.abs(residual)
    )
    mad_stats = exact_medians(
        abs_deviations, [*keys, "median"], "distance", "deviation"
    ).filter(F.col("deviation") > 0)
    return (
        attach(billed_claims, mad_stats, keys, "inner")
        .filter(F.abs(residual) > F.col("deviation") * max_score)
        .select(
            *billed_claims.columns,
            F.col("median").cast("double").alias("median_billed"),
            F.col("deviation").cast("double").alias("median_deviation"),
            ratio(residual, "deviation").alias("score"),
        )
    )


def compute_anomaly_scores(
    claims: DataFrame, charges: DataFrame, payments: DataFrame
) -> DataFrame:
    """Score and rank all claims by procedure rarity and deviation from the procedure's baseline.

    The score sums a surprisal for each measure and code: the log ratio of the typical value's
    likelihood to that of the claim's value. ``main_reason`` names the largest term, and is null for a
    score of 0. Measures are modeled as heavy-tailed, so several unusual values outweigh a
    single extreme one.
    """
    measures = _measures()
    output_cols = ["claim_id", "payer_id", "procedure_code", "billed_amount"]
    facts = _with_ledger_facts(claims, charges, payments).withColumns(measures)
    facts = materialize_as_parquet(
        facts.select(*output_cols, *_PROFILE_CODES, *measures)
    )
    baselines = materialize_as_parquet(
        _compute_procedure_baselines(facts, list(measures))
    )
    code_surprisals = materialize_as_parquet(_compute_code_surprisals(facts))

    z_scores = {
        name: (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")
        for name in measures
    }
    enriched = attach(facts, baselines, ["procedure_code"]).withColumns(
        {
            f"{name}_surprise": zero_if_null(log1p(z_score * z_score))
            for name, z_score in z_scores.items()
        }
    )
    for code in _PROFILE_CODES:
        lookup = (
            code_surprisals.filter(F.col("code") == code)
            .drop("code")
            .toDF("procedure_code", code, f"{code}_surprise")
        )
        enriched = attach(enriched, lookup, ["procedure_code", code])
    surprisals = {
        name.upper(): F.col(f"{name}_surprise")
        for name in (*measures, "procedure_code", *_PROFILE_CODES)
    }
    top_term = greatest(
        *(
            struct(col.alias("size"), lit(name).alias("name"))
            for name, col in surprisals.items()
        )
    )
    scored = enriched.withColumn(
        "anomaly_score", rounded_score(sum(surprisals.values()), 4)
    ).select(
        *output_cols,
        "anomaly_score",
        when(F.col("anomaly_score") > 0, top_term["name"]).alias("main_reason"),
    )
    return scan_global(
        scored, [desc("anomaly_score"), "claim_id"], anomaly_rank=row_number()
    )


def _with_ledger_facts(
    claims: DataFrame, charges: DataFrame, payments: DataFrame
) -> DataFrame:
    charge_totals = aggregate_by_claim(
        charges.select("charge_id", "claim_id", "quantity", "charge_amount"),
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("charge_amount").alias("charged"),
    )
    payment_totals = aggregate_by_claim(
        payments.select("payment_id", "claim_id", "payment_amount"),
        F.count("*").alias("postings"),
        F.sum("payment_amount").alias("cash"),
    )
    return claims.join(charge_totals, "claim_id", "left").join(
        payment_totals, "claim_id", "left"
    )


def _measures() -> dict[str, Column]:
    """Return the log-scaled measure expressions, in which ratios become differences."""
    log_billed = signed_log("billed_amount")
    log_allowed = signed_log("allowed_amount")
    return {
        "amount": log_billed,
        "allowed_share": log_allowed - log_billed,
        "charged_share": signed_log(zero_if_null("charged")) - log_billed,
        "cash_share": signed_log("cash") - log_allowed,
        "charge_lines": signed_log("lines"),
        "quantity": signed_log("units"),
        "payment_count": signed_log("postings"),
        "days_to_bill": signed_log(days_between("service_date", "billed_date")),
        "days_to_pay": signed_log(days_between("billed_date", "paid_date")),
    }


def _compute_procedure_baselines(
    facts: DataFrame, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute each procedure's measure means, standard deviations and surprisal relative to the most common one."""
    priors = facts.agg(
        *(
            array(zero_if_null(avg(name)), zero_if_null(var_pop(name)))
            for name in measure_cols
        )
    ).first()
    agg_exprs = []
    for name, (mean, variance) in zip(measure_cols, priors):
        sample_size = F.count(name)
        stddev = sqrt(
            _shrink_to_prior(zero_if_null(var_pop(name)), sample_size, variance)
        )
        agg_exprs.append(
            _shrink_to_prior(zero_if_null(avg(name)), sample_size, mean).alias(
                f"{name}_mean"
            )
        )
        agg_exprs.append(greatest(stddev, lit(_MIN_SPREAD)).alias(f"{name}_spread"))
    max_claim_count = (
        facts.groupBy("procedure_code").count().agg(F.max("count")).scalar()
    )
    procedure_stats = facts.groupBy("procedure_code").agg(
        F.count("*").alias("claims"), *agg_exprs
    )
    return procedure_stats.withColumn(
        "procedure_code_surprise", log(max_claim_count / F.col("claims"))
    )


def _compute_code_surprisals(facts: DataFrame) -> DataFrame:
    """Compute the surprisal of each ``value`` relative to the most likely value for its ``code`` and procedure."""
    code_values = explode(
        create_map(
            *(part for code in _PROFILE_CODES for part in (lit(code), F.col(code)))
        )
    )
    keys = ["code", "procedure_code", "value"]
    count = F.col("count")
    value_counts = materialize_as_parquet(
        facts.select("procedure_code", code_values.alias("code", "value"))
        .groupBy(*keys)
        .count()
    )
    priors = value_counts.groupBy("code", "value").agg(
        (F.sum(count) / max(facts.count(), 1)).alias("overall")
    )
    group_sizes = value_counts.groupBy("code", "procedure_code").agg(
        F.sum(count).alias("peers")
    )
    probs = attach(
        attach(value_counts, priors, ["code", "value"]),
        group_sizes,
        ["code", "procedure_code"],
    ).withColumn(
        "share",
        _shrink_to_prior(count / F.col("peers"), F.col("peers"), F.col("overall")),
    )
    # The most likely value may come from the prior alone and never occur with this procedure.
    unseen_prob = _shrink_to_prior(lit(0), F.col("peers"), F.col("top_overall"))
    max_probs = (
        attach(
            probs,
            priors.groupBy("code").agg(F.max("overall").alias("top_overall")),
            ["code"],
        )
        .groupBy("code", "procedure_code")
        .agg(F.max(greatest("share", unseen_prob)).alias("top_share"))
    )
    surprisal = log(F.col("top_share") / F.col("share")).alias("surprise")
    return attach(probs, max_probs, ["code", "procedure_code"]).select(*keys, surprisal)


def _shrink_to_prior(
    estimate: Column, sample_size: Column, prior: Column | float
) -> Column:
    return (estimate * sample_size + prior * _PRIOR_WEIGHT) / (
        sample_size + _PRIOR_WEIGHT
    )
