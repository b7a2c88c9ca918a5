"""Approximate distinct patient counts from HyperLogLog sketches, mergeable across payers and months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from claimtide.functions.dates import start_of_month

# 2**13 registers give a standard error of about 1.2 percent in about 4 KiB per sketch.
_HLL_LG_CONFIG_K = 13


def patient_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim count and a HyperLogLog sketch of patient ids per payer and service month."""
    return (
        claims.dropna(subset=["patient_id", "service_date"])
        .groupBy("payer_id", start_of_month("service_date").alias("service_month"))
        .agg(
            count("*").alias("claim_count"),
            hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("patients"),
        )
    )


def sketch_count_aggregates() -> list[Column]:
    """Return aggregate expressions for ``claim_count`` and ``approx_patients`` over any group of sketches."""
    return [
        F.sum("claim_count").alias("claim_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    ]


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Roll up claim counts and approximate patient counts by payer and month, by payer, by month and overall."""
    level = get(
        lit(["PAYER_MONTH", "PAYER", "MONTH", "TOTAL"]), grouping_id().cast("int")
    )
    counts = sketches.cube("payer_id", "service_month").agg(
        *sketch_count_aggregates(), level.alias("rollup_level")
    )
    return counts.select("rollup_level", *counts.columns[:-1])
