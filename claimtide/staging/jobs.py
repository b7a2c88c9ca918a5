"""Jobs that publish the staging views and return their contents."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.staging import combined, models
from claimtide.staging.views import publish_staging


def stg_claims(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the latest version of each claim, with normalized codes and its outstanding balance."""
    return publish_staging(spark, source, [models.CLAIMS], target)[0]


def stg_denials(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage all denial rows, with normalized codes and the ``is_recovered`` and ``is_open`` flags."""
    return publish_staging(spark, source, [models.DENIALS], target)[0]


def stg_patients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage one row per patient, so that joining to patients never duplicates claims."""
    return publish_staging(spark, source, [models.PATIENTS], target)[0]


def stg_billing_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage charges, payments and adjustments, and return them as one signed ledger."""
    views = publish_staging(
        spark, source, [models.CHARGES, models.PAYMENTS, models.ADJUSTMENTS], target
    )
    return combined.build_billing_ledger(*views)


def stg_clinical_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage referrals, orders and therapies, and return one patient timeline with invalid records flagged."""
    views = publish_staging(
        spark, source, [models.REFERRALS, models.ORDERS, models.THERAPIES], target
    )
    return combined.build_clinical_timeline(*views)
