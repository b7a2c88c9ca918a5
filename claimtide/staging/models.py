"""Staging model definitions for the source tables.

Cleaning depends on the column kind: codes are trimmed and upper-cased, text is trimmed, and
everything else passes through. Trimming removes only leading and trailing spaces, so data quality
tests can still detect stray tabs. The rules are SQL expressions because they are shared by the
DataFrames that jobs read and the permanent views that analysts query.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from claimtide.operators.versions import get_latest_versions
from claimtide.sources import schemas
from claimtide.sources.schemas import Kind, Table

LOADED_AT = "_loaded_at"
BALANCE_SQL = "coalesce(billed_amount, 0) - coalesce(paid_amount, 0) - coalesce(adjustment_amount, 0)"

_CLEANING_TEMPLATES = {Kind.CODE: "upper(trim({}))", Kind.TEXT: "trim({})"}


class DuplicateKeyPolicy(Enum):
    """How to handle rows that share a key."""

    KEPT = auto()
    VERSIONS = auto()
    COPIES = auto()


@dataclass(frozen=True)
class StagingModel:
    """The staging rules for one table.

    Attributes:
        name: Name of the published view.
        table: The source table; rows with a null key are dropped.
        repeats: Duplicate key policy: keep all rows, keep the latest version, or drop duplicates.
        renamed: Mapping of source column names to output names.
        derived: SQL expressions for derived columns, evaluated on the cleaned columns.
        derived_after: The column after which derived columns appear in the view.
        internal: Columns available to jobs but excluded from the view.
    """

    name: str
    table: Table
    repeats: DuplicateKeyPolicy
    renamed: dict[str, str] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)
    derived_after: str | None = None
    internal: tuple[str, ...] = ()

    @property
    def view_columns(self) -> list[str]:
        """The published columns, in order."""
        names = []
        for name in self.table.columns:
            if name not in self.internal:
                names.append(self.renamed.get(name, name))
            if name == self.derived_after:
                names.extend(self.derived)
        return names

    def clean(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop rows with a null key, clean the columns and add derived columns.

        This is stateless, so it also works on streams. ``keep`` lists undeclared columns to pass through.
        """
        filtered_df = raw_df.filter(isnotnull(self.table.key))
        return filtered_df.selectExpr(*self._cleaned(), *keep).selectExpr(
            "*", *self._added()
        )

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Clean the rows and apply the duplicate key policy."""
        df, keys = self.clean(raw_df), [self.table.key]
        if self.repeats is DuplicateKeyPolicy.VERSIONS:
            return get_latest_versions(df, keys)
        return (
            df.dropDuplicates(keys) if self.repeats is DuplicateKeyPolicy.COPIES else df
        )

    def view_query(self, source_query: str) -> str:
        """Build the SQL equivalent of :meth:`stage`, casting IDs to strings and adding a load timestamp."""
        key = self.table.key
        distinct = "DISTINCT " if self.repeats is DuplicateKeyPolicy.COPIES else ""
        query = f"SELECT {distinct}{', '.join(self._cleaned())} FROM ({source_query}) WHERE {key} IS NOT NULL"
        query = f"SELECT {', '.join(['*', *self._added()])} FROM ({query})"
        if self.repeats is DuplicateKeyPolicy.VERSIONS:
            version_rank = f"row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC NULLS FIRST, load_seq DESC)"
            query = f"SELECT * FROM (SELECT *, {version_rank} AS _age FROM ({query})) WHERE _age = 1"
        select_exprs = [
            (
                f"CAST({name} AS string) AS {name}"
                if self.table.columns.get(name) is Kind.ID
                else name
            )
            for name in self.view_columns
        ]
        return f"SELECT {', '.join(select_exprs)}, current_timestamp() AS {LOADED_AT} FROM ({query})"

    def _cleaned(self) -> list[str]:
        return [
            f"{_CLEANING_TEMPLATES.get(kind, '{}').format(name)} AS {self.renamed.get(name, name)}"
            for name, kind in self.table.columns.items()
        ]

    def _added(self) -> list[str]:
        return [f"{sql} AS {name}" for name, sql in self.derived.items()]


CLAIMS = StagingModel(
    "stg_claims",
    schemas.RAW_CLAIMS,
    DuplicateKeyPolicy.VERSIONS,
    renamed={"primary_icd10_code": "primary_diagnosis_code"},
    derived={"outstanding_balance": BALANCE_SQL},
    derived_after="patient_responsibility",
    internal=("load_date", "load_seq"),
)

# UPHELD and OVERTURNED are the two appeal outcomes. A denial with a null status is not open.
DENIALS = StagingModel(
    "stg_denials",
    schemas.RAW_DENIALS,
    DuplicateKeyPolicy.KEPT,
    derived={
        "is_recovered": "appeal_status <=> 'OVERTURNED'",
        "is_open": "(appeal_status IN ('UPHELD', 'OVERTURNED')) IS FALSE AND resolved_date IS NULL",
    },
    derived_after="denied_amount",
)

PATIENTS = StagingModel(
    "stg_patients",
    schemas.RAW_PATIENTS,
    DuplicateKeyPolicy.VERSIONS,
    internal=("member_number", "updated_at", "load_seq"),
)
CHARGES = StagingModel("stg_charges", schemas.RAW_CHARGES, DuplicateKeyPolicy.COPIES)
PAYMENTS = StagingModel("stg_payments", schemas.RAW_PAYMENTS, DuplicateKeyPolicy.COPIES)
ADJUSTMENTS = StagingModel(
    "stg_adjustments", schemas.RAW_ADJUSTMENTS, DuplicateKeyPolicy.COPIES
)
REFERRALS = StagingModel(
    "stg_referrals", schemas.RAW_REFERRALS, DuplicateKeyPolicy.KEPT
)
ORDERS = StagingModel("stg_orders", schemas.RAW_ORDERS, DuplicateKeyPolicy.KEPT)
THERAPIES = StagingModel(
    "stg_therapies", schemas.RAW_THERAPIES, DuplicateKeyPolicy.KEPT
)

ALL_MODELS = (
    CLAIMS,
    DENIALS,
    PATIENTS,
    CHARGES,
    PAYMENTS,
    ADJUSTMENTS,
    REFERRALS,
    ORDERS,
    THERAPIES,
)
