"""Access to the staged tables that jobs use as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from claimtide.sources import schemas
from claimtide.sources.schemas import Table
from claimtide.sources.tables import read_table
from claimtide.staging import models
from claimtide.staging.combined import build_billing_ledger


class Staged:
    """The staged tables of one source, as lazy DataFrames. Nothing is stored or published.

    The ledgers come with their redelivered copies. Spark cannot push a filter below the removal
    of copies, so each job first picks its rows and columns and removes the copies from those.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._opened: dict[str, DataFrame] = {}

    def raw(self, table: Table) -> DataFrame:
        """Return a raw source table. Its files are listed once, so every caller sees the same snapshot."""
        if table.name not in self._opened:
            self._opened[table.name] = read_table(self.spark, self.source, table)
        return self._opened[table.name]

    def _stage(self, model: models.StagingModel) -> DataFrame:
        return model.stage(self.raw(model.table))

    def _clean(self, model: models.StagingModel) -> DataFrame:
        return model.clean(self.raw(model.table))

    @property
    def claim_versions(self) -> DataFrame:
        """All versions of every claim, including duplicates."""
        return self._clean(models.CLAIMS)

    def claims_named_by(
        self, df: DataFrame, broadcast_rows: int = 2_000_000
    ) -> DataFrame:
        """Return the latest version of each claim referenced in ``df``.

        Up to ``broadcast_rows`` references are broadcast, which filters out other claims as they are read.
        Above that threshold, joining first would shuffle every version. Instead, each task pre-aggregates
        to one version per claim, and the join reuses the shuffle that selects the latest versions.
        """
        claim_ids = df.select("claim_id")
        if claim_ids.count() > broadcast_rows:
            return self.claims.join(claim_ids.distinct(), "claim_id")
        return models.CLAIMS.stage(
            self.raw(models.CLAIMS.table).join(
                broadcast(claim_ids), "claim_id", "left_semi"
            )
        )

    @property
    def claims(self) -> DataFrame:
        """The latest version of each claim."""
        return self._stage(models.CLAIMS)

    @property
    def denials(self) -> DataFrame:
        """All denial rows; ``denial_id`` may not be unique."""
        return self._stage(models.DENIALS)

    @property
    def distinct_denials(self) -> DataFrame:
        """Denial rows, with exact source duplicates removed."""
        return models.DENIALS.stage(self.raw(models.DENIALS.table).distinct())

    @property
    def patients(self) -> DataFrame:
        """The latest version of each patient."""
        return self._stage(models.PATIENTS)

    @property
    def patient_versions(self) -> DataFrame:
        """All versions of every patient, including duplicates."""
        return self._clean(models.PATIENTS)

    @property
    def delivered_charges(self) -> DataFrame:
        """Charge lines, including duplicates."""
        return self._clean(models.CHARGES)

    @property
    def delivered_payments(self) -> DataFrame:
        """Cash postings, including duplicates."""
        return self._clean(models.PAYMENTS)

    @property
    def delivered_adjustments(self) -> DataFrame:
        """Adjustments, including duplicates."""
        return self._clean(models.ADJUSTMENTS)

    @property
    def delivered_ledger(self) -> DataFrame:
        """Charges, payments and adjustments as one signed ledger, including duplicates."""
        return build_billing_ledger(
            self.delivered_charges, self.delivered_payments, self.delivered_adjustments
        )

    @property
    def referrals(self) -> DataFrame:
        """One row per referral."""
        return self._stage(models.REFERRALS)

    @property
    def orders(self) -> DataFrame:
        """One row per prescription order."""
        return self._stage(models.ORDERS)

    @property
    def therapies(self) -> DataFrame:
        """One row per treatment period."""
        return self._stage(models.THERAPIES)

    @property
    def icd_codes(self) -> DataFrame:
        """The raw ICD diagnosis code lookup table."""
        return self.raw(schemas.ICD_CODES)

    @property
    def denial_reasons(self) -> DataFrame:
        """The raw lookup table of standard denial reasons."""
        return self.raw(schemas.DENIAL_REASONS)

    @property
    def contracts(self) -> DataFrame:
        """The raw contract terms, by payer and effective period."""
        return self.raw(schemas.PAYER_CONTRACTS)
