"""Check that each claim's payer insured the patient on the service date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, struct, when

from claimtide.functions.aging import is_not_void
from claimtide.functions.dates import as_date
from claimtide.operators.joins import attach
from claimtide.operators.scans import last_non_null, scan_groups
from claimtide.session import materialize_as_parquet

_INSURER_COLUMNS = ("primary_insurance_id", "secondary_insurance_id")


def find_coverage_mismatches(
    claims: DataFrame, patient_versions: DataFrame
) -> DataFrame:
    """Find claims whose payer is not on the patient's record as of the end of the service date.

    ``listed_later`` is true if a later version lists the payer, so the record may just have been updated late.
    Claims and versions are unioned into one sorted timeline per patient to avoid a range join. Skewed
    timelines, such as those of facility accounts with very many claims, are split into chunks.
    """
    versions = patient_versions.filter(isnotnull("updated_at")).withColumn(
        "day", as_date("updated_at")
    )
    claim_cols = [
        "claim_id",
        "patient_id",
        "payer_id",
        "service_date",
        "outstanding_balance",
    ]
    valid_claims = materialize_as_parquet(
        claims.filter(is_not_void()).select(*claim_cols).dropna()
    )
    timeline = valid_claims.withColumn("day", col("service_date")).unionByName(
        versions.select(
            "patient_id",
            "day",
            "updated_at",
            "load_seq",
            struct(*_INSURER_COLUMNS).alias("insurers"),
        ),
        allowMissingColumns=True,
    )
    # Patient versions have a null claim_id, so they sort before claims on the same day.
    sort_cols = ["day", "claim_id", "updated_at", "load_seq"]
    filled = scan_groups(
        timeline, ["patient_id"], sort_cols, on_file=last_non_null("insurers")
    )
    primary, secondary = (col("on_file")[name] for name in _INSURER_COLUMNS)
    finding = (
        when(isnull("on_file"), "NO_RECORD")
        .when(primary.isNull() & secondary.isNull(), "NO_INSURER")
        .when(~col("payer_id").isin(primary, secondary).eqNullSafe(True), "OTHER_PAYER")
    )
    mismatches = filled.select(
        *claim_cols, finding.alias("finding"), "on_file.*"
    ).dropna(subset=["claim_id", "finding"])
    payer_history = versions.select(
        "patient_id", "day", explode(array(*_INSURER_COLUMNS)).alias("payer_id")
    )
    last_listed = (
        payer_history.dropna()
        .groupBy("patient_id", "payer_id")
        .agg(F.max("day").alias("last_listed"))
    )
    listed_later = (
        (col("last_listed") > col("service_date"))
        .eqNullSafe(True)
        .alias("listed_later")
    )
    return attach(mismatches, last_listed, ["patient_id", "payer_id"]).select(
        *mismatches.columns, listed_later
    )
