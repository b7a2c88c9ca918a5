"""Entry points for the scheduled builds."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from claimtide.cash.jobs import mart_cash_collections
from claimtide.clinical.jobs import (
    mart_patient_census,
    mart_referral_to_start,
    mart_therapy_days,
)
from claimtide.denials.jobs import denial_months_refresh, mart_denial_summary
from claimtide.ingest.jobs import claims_incremental_merge, reference_data_load
from claimtide.plans import inventory
from claimtide.plans.build import LAYERS, BuildPlan
from claimtide.quality.suite import revenue_cycle_tests, warehouse_tests
from claimtide.receivables.jobs import (
    ar_month_end_snapshots,
    claim_status_history,
    mart_ar_aging,
)
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import (
    LOOKUP,
    MART_CLINICAL,
    MART_RCM,
    STAGING,
    resolve_target,
)
from claimtide.sources.schemas import LOOKUPS
from claimtide.staging import models
from claimtide.staging.views import publish_staging

REVENUE_CYCLE = BuildPlan(
    views=(models.CLAIMS, models.DENIALS, models.PATIENTS),
    marts={MART_RCM: (mart_ar_aging, mart_denial_summary)},
    tests=revenue_cycle_tests,
)

WAREHOUSE = BuildPlan(
    views=models.ALL_MODELS,
    marts={
        MART_RCM: (mart_ar_aging, mart_denial_summary, mart_cash_collections),
        MART_CLINICAL: (mart_patient_census, mart_referral_to_start, mart_therapy_days),
    },
    tests=warehouse_tests,
)


def revenue_cycle_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    layers: Collection[str] = LAYERS,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Load the lookups, stage claims, denials and patients, then build and test the aging and denial marts."""
    return REVENUE_CYCLE.run(
        spark, source, resolve_target(spark, target), settings, layers, lookup_dir
    )


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    layers: Collection[str] = LAYERS,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Load the lookups, stage every source, then build and test all revenue-cycle and clinical marts."""
    return WAREHOUSE.run(
        spark, source, resolve_target(spark, target), settings, layers, lookup_dir
    )


def warehouse_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Publish every lookup, mart and history table under a documented name, and return the data dictionary.

    Lookups are loaded from the delimited files in ``lookup_dir`` if given, otherwise from an export
    of the source lookup tables.
    """
    target = resolve_target(spark, target)
    reference_data_load(spark, source, target, lookup_dir)
    publish_staging(spark, source, REVENUE_CYCLE.views, target)
    claim_status_history(spark, source, target)
    relation_by_job = {
        job: f"{layer}.{job.__name__}"
        for layer, jobs in WAREHOUSE.marts.items()
        for job in jobs
    } | {
        ar_month_end_snapshots: f"{MART_RCM}.ar_month_end_snapshots",
        denial_months_refresh: f"{MART_RCM}.denial_months",
        claims_incremental_merge: f"{MART_RCM}.current_claims",
    }
    for job in relation_by_job:
        job(spark, source, target, settings)
    relations = {
        **{table.name: f"{LOOKUP}.{table.name}" for table in LOOKUPS},
        **{view.name: f"{STAGING}.{view.name}" for view in REVENUE_CYCLE.views},
        **{job.__name__: relation for job, relation in relation_by_job.items()},
        "claim_status_history": f"{MART_RCM}.claim_status_history",
    }
    return inventory.describe_relations(spark, relations)
