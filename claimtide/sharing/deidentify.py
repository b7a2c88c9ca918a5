"""De-identify claims by tokenizing ids, generalizing dates and ages, and suppressing rare attribute combinations."""

import hashlib
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    isnull,
    lit,
    sha2,
    unhex,
    when,
    year,
)

from claimtide.operators.joins import attach
from claimtide.session import materialize_as_parquet

_UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

# Columns that could re-identify a patient in combination. The last one is suppressed first.
_QUASI_IDENTIFIERS = (
    "service_year",
    "age_band",
    "payer_type",
    "primary_diagnosis_code",
)


def deidentify(
    claims: DataFrame, patients: DataFrame, secret: str, min_patients: int = 5
) -> DataFrame:
    """Return one de-identified row per claim, suppressing rare quasi-identifier combinations.

    If a combination has fewer than ``min_patients`` distinct patients, its diagnosis is set to null
    (``suppression_level`` 1). Those claims are then regrouped by the remaining quasi-identifiers,
    which are also set to null if the group is still too small (level 2).
    """
    if not secret:
        raise ValueError("Tokens need a secret that is not empty")
    passthrough_columns = ["claim_status_code", "billed_amount", "paid_amount"]
    birth_dates = patients.filter(col("date_of_birth") != _UNKNOWN_BIRTH_DATE).select(
        "patient_id", "date_of_birth"
    )
    age = year("service_date") - year("date_of_birth")
    age_band = (
        when(age >= 65, "65+")
        .when(age >= 45, "45-64")
        .when(age >= 18, "18-44")
        .when(age >= 0, "0-17")
    )
    generalized = materialize_as_parquet(
        attach(claims, birth_dates, ["patient_id"])
        .withColumns({"service_year": year("service_date"), "age_band": age_band})
        .select("claim_id", "patient_id", *_QUASI_IDENTIFIERS, *passthrough_columns)
    )

    def find_k_anonymous_groups(
        df: DataFrame, group_columns: Sequence[str], level: int
    ) -> DataFrame:
        groups = df.groupBy(*group_columns).agg(
            count_distinct("patient_id").alias("patients")
        )
        eligible_groups = groups.filter(col("patients") >= min_patients)
        return materialize_as_parquet(
            eligible_groups.select(*group_columns, lit(level).alias(f"level_{level}"))
        )

    with_levels = attach(
        generalized,
        find_k_anonymous_groups(generalized, _QUASI_IDENTIFIERS, 0),
        _QUASI_IDENTIFIERS,
    )
    with_levels = attach(
        with_levels,
        find_k_anonymous_groups(
            with_levels.filter(isnull("level_0")), _QUASI_IDENTIFIERS[:-1], 1
        ),
        _QUASI_IDENTIFIERS[:-1],
    )
    level = coalesce("level_0", "level_1", lit(2))
    tokenize = _make_tokenizer(claims.sparkSession, secret)
    deidentified = with_levels.select(
        tokenize("claim_id").alias("claim_token"),
        tokenize("patient_id").alias("patient_token"),
        *(
            when(
                level < (1 if column == _QUASI_IDENTIFIERS[-1] else 2), col(column)
            ).alias(column)
            for column in _QUASI_IDENTIFIERS
        ),
        level.alias("suppression_level"),
        *passthrough_columns,
    )
    # Sort by token so that row order does not leak the order of the original ids.
    return deidentified.sortWithinPartitions("claim_token")


def _make_tokenizer(spark: SparkSession, secret: str) -> Callable[[str], Column]:
    """Return a function computing the HMAC-SHA256 of a column's name and value, keyed by the SHA-256 of ``secret``.

    The key is passed to tasks through scalar subqueries, because a literal would appear in query plans and event logs.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    padded_keys = [[bytes(byte ^ pad for byte in key)] for pad in (0x36, 0x5C)]
    keys_df = spark.createDataFrame(
        pa.table(padded_keys, names=["inner_key", "outer_key"])
    )
    inner_key, outer_key = (keys_df.select(name).scalar() for name in keys_df.columns)

    def tokenize(name: str) -> Column:
        message = concat(lit(f"{name}:"), col(name).cast("string")).cast("binary")
        return sha2(
            concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256
        )

    return tokenize
