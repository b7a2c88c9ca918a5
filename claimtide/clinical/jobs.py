"""Entry points of the clinical jobs."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.clinical import identity, reach, referrals, therapy
from claimtide.functions.codes import cast_ids_to_string
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import MART_CLINICAL, publish_table
from claimtide.staging import Staged


def mart_patient_census(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the daily census of patients on therapy, for staffing and supply planning."""
    census = therapy.compute_daily_census(Staged(spark, source).therapies, settings)
    return publish_table(census, target, MART_CLINICAL, "mart_patient_census")


def mart_therapy_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish therapy duration and continuity per patient and service line."""
    therapy_days = therapy.therapy_days(Staged(spark, source).therapies, settings)
    return publish_table(
        cast_ids_to_string(therapy_days), target, MART_CLINICAL, "mart_therapy_days"
    )


def mart_referral_to_start(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the time from referral to first therapy.

    ``settings`` is unused; it is accepted so that all mart jobs in a build share one signature.
    """
    staged = Staged(spark, source)
    time_to_start = referrals.compute_time_to_start(
        staged.referrals, staged.orders, staged.therapies
    )
    return publish_table(time_to_start, target, MART_CLINICAL, "mart_referral_to_start")


def care_episodes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each patient's episodes of care, flagging readmissions soon after discharge."""
    return cast_ids_to_string(
        therapy.build_episodes(Staged(spark, source).therapies, settings)
    )


def referral_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Build the conversion funnel from referral to therapy and payment for each referral source."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        referrals.build_source_funnel(
            staged.referrals, staged.orders, staged.therapies, staged.claims
        )
    )


def order_renewal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the renewal chain that each order belongs to."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        referrals.resolve_renewal_chains(staged.orders, staged.claims)
    )


def expiring_authorizations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders due for renewal because therapy is ongoing and the authorization is expiring or expired."""
    staged = Staged(spark, source)
    return cast_ids_to_string(
        referrals.find_expiring_orders(staged.orders, staged.therapies, settings)
    )


def approx_patient_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish HyperLogLog sketches per payer and month, and estimate distinct patient counts from them."""
    sketches = cast_ids_to_string(reach.patient_sketches(Staged(spark, source).claims))
    return reach.estimate_patient_counts(
        publish_table(sketches, target, MART_CLINICAL, "patient_sketches")
    )


def patient_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Map each patient id to a master id, so census and balance reports can deduplicate patients."""
    return cast_ids_to_string(
        identity.build_identity_clusters(Staged(spark, source).patients)
    )


def patient_fuzzy_matching(spark: SparkSession, source: str) -> DataFrame:
    """Find probable duplicate registrations for review, tolerating misspelled names and changed member numbers."""
    return cast_ids_to_string(
        identity.find_probable_matches(Staged(spark, source).patients)
    )
