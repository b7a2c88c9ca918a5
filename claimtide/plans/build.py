"""Warehouse build: lookup tables, staging views, marts and their data tests.

Every step overwrites its output atomically and reads only sources or fully published tables, so
an interrupted build is safe to rerun.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from claimtide.functions.money import TOTAL
from claimtide.ingest.lookups import read_lookup_csv
from claimtide.quality.suite import DataTest, run_published_tests
from claimtide.settings import Settings
from claimtide.sources.catalog import (
    AUDIT,
    LOOKUP,
    MART_CLINICAL,
    MART_RCM,
    STAGING,
    publish_table,
    read_published,
)
from claimtide.sources.schemas import LOOKUPS
from claimtide.sources.storage import empty_dataframe
from claimtide.sources.tables import read_table
from claimtide.staging.models import StagingModel
from claimtide.staging.views import publish_staging

log = logging.getLogger(__name__)

TESTS = "tests"
LAYERS = (LOOKUP, STAGING, MART_RCM, MART_CLINICAL, TESTS)

_RESULTS_TABLE = "test_results"
_MANIFEST_SCHEMA = (
    "layer string, relation_name string, row_count bigint, control_total decimal(24,2)"
)

# The amount column that finance uses to reconcile each relation with its source.
_CONTROL_COLUMNS = {
    "stg_claims": "outstanding_balance",
    "stg_denials": "denied_amount",
    "stg_charges": "charge_amount",
    "stg_payments": "payment_amount",
    "stg_adjustments": "adjustment_amount",
    "mart_ar_aging": "outstanding_balance",
    "mart_denial_summary": "total_denied_amount",
    "mart_cash_collections": "cash_posted",
}

MartJob = Callable[[SparkSession, str, str, Settings], DataFrame]


@dataclass(frozen=True)
class BuildPlan:
    """The views, marts and tests of a scheduled build, in addition to the lookup tables.

    Attributes:
        views: The staging views.
        marts: Mart jobs by layer. Each job publishes the mart of the same name.
        tests: Returns the data tests, keyed by mart name.
    """

    views: Sequence[StagingModel]
    marts: Mapping[str, Sequence[MartJob]]
    tests: Callable[[Settings], Mapping[str, Sequence[DataTest]]]

    def run(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        settings: Settings,
        layers: Collection[str] = LAYERS,
        lookup_dir: str | None = None,
    ) -> DataFrame:
        """Build the selected layers and return each published relation's row count and control total.

        Lookups are read from the delimited files in ``lookup_dir`` if given, otherwise from the source.
        """
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(
                f"Unknown layers {sorted(unknown)}; choose from {', '.join(LAYERS)}"
            )
        published = {}
        if LOOKUP in layers:
            for table in LOOKUPS:
                df = (
                    read_lookup_csv(spark, lookup_dir, table)
                    if lookup_dir
                    else read_table(spark, source, table)
                )
                published[LOOKUP, table.name] = publish_table(
                    df, target, LOOKUP, table.name
                )
        if STAGING in layers:
            for model, df in zip(
                self.views, publish_staging(spark, source, self.views, target)
            ):
                published[STAGING, model.name] = df
        for layer, jobs in self.marts.items():
            if layer in layers:
                published |= {
                    (layer, job.__name__): job(spark, source, target, settings)
                    for job in jobs
                }
        if TESTS in layers:
            self._test(spark, target, settings)
        manifest_rows = (
            _build_manifest_row(layer, name, df)
            for (layer, name), df in published.items()
        )
        return reduce(
            DataFrame.union, manifest_rows, empty_dataframe(spark, _MANIFEST_SCHEMA)
        )

    def _test(self, spark: SparkSession, target: str, settings: Settings) -> None:
        """Run the data tests, then publish and log the results.

        Failures do not roll back the marts, because stale data would be no better.
        """
        tests = self.tests(settings)
        layer_results = (
            run_published_tests(
                spark,
                target,
                {job.__name__: tests[job.__name__] for job in jobs},
                layer,
            )
            for layer, jobs in self.marts.items()
        )
        results = publish_table(
            reduce(DataFrame.union, layer_results), target, AUDIT, _RESULTS_TABLE
        ).collect()
        failed = [result for result in results if not result.passed]
        for model, test_name, column, failure_count, _ in failed:
            log.warning(
                "%s failed %s on %s: %d failures",
                model,
                test_name,
                column,
                failure_count,
            )
        log.info("%d of %d data tests passed", len(results) - len(failed), len(results))


def read_latest_test_results(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest data test results for the warehouse at ``target``."""
    return read_published(spark, target, AUDIT, _RESULTS_TABLE)


def _build_manifest_row(layer: str, name: str, df: DataFrame) -> DataFrame:
    control_total = (
        F.sum(_CONTROL_COLUMNS[name]) if name in _CONTROL_COLUMNS else lit(None)
    )
    return df.select(lit(layer), lit(name), count("*"), control_total.cast(TOTAL))
