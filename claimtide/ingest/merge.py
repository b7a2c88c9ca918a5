"""Incremental upserts into persisted claim tables."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from claimtide.operators.versions import version_sort_key
from claimtide.sources.catalog import BLOCK
from claimtide.sources.storage import PartitionedTable

_MIN_BLOCK_START = -(2**63)
_LEAST_BLOCK_CLAIMS = 1000

# The target size of a new block is this factor times the block count. Block count and size therefore both
# grow with the square root of the table size: ten billion claims make about ten thousand blocks of a million.
_CLAIMS_PER_BLOCK_PER_BLOCK = 100


class ClaimTable(PartitionedTable):
    """Table of claim records, range-partitioned into blocks by claim ID.

    IDs are sequential and old claims stop changing, so daily changes fall into the recent blocks
    and a merge rewrites only those. Scattered IDs cause more rewrites but do not affect correctness.

    Each block is keyed by its starting ID and extends to the next block, so the boundaries are stored
    and committed with the data. An incoming ID starts a new block if its hash is below a threshold.
    Boundaries therefore adapt to the ID distribution without counting the stored claims.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark, path, BLOCK, StructType([*schema, StructField(BLOCK, LongType())])
        )

    def merge(
        self, changes: DataFrame, resolve: Callable[[DataFrame], DataFrame], label: str
    ) -> list[str]:
        """Rewrite the affected blocks by applying ``resolve`` to the union of their rows and ``changes``.

        ``resolve`` must be insensitive to row order and duplicates, which makes the merge idempotent.
        Returns the blocks last written under ``label``, including those from an interrupted attempt.
        """
        block_starts = {_MIN_BLOCK_START, *map(int, self.partitions())}
        num_blocks = max(
            len(block_starts), isqrt(changes.count() // _CLAIMS_PER_BLOCK_PER_BLOCK)
        )
        target_block_size = max(
            _LEAST_BLOCK_CLAIMS, num_blocks * _CLAIMS_PER_BLOCK_PER_BLOCK
        )
        new_start = when(
            xxhash64(_position()) / 2.0**64 + 0.5 < 1 / target_block_size, _position()
        )
        boundary_rows = (
            changes.select(_find_block_start(block_starts), new_start)
            .distinct()
            .collect()
        )
        blocks = sorted(
            {start for row in boundary_rows for start in row if start is not None}
        )
        merged = resolve(self.read(blocks).drop(BLOCK).unionByName(changes))
        self.replace(
            merged.withColumn(BLOCK, _find_block_start({_MIN_BLOCK_START, *blocks})),
            blocks,
            label,
        )
        return [
            block
            for block, directory in self.partitions().items()
            if self._label_of(directory) == label
        ]


def _position() -> Column:
    """Return the range partitioning key: the claim ID if it is numeric, otherwise its hash."""
    return coalesce(col("claim_id").try_cast("bigint"), xxhash64("claim_id"))


def _find_block_start(block_starts: Collection[int]) -> Column:
    """Binary search for the largest block start at or below the claim's partitioning key."""
    sorted_starts = expr(
        f"array({', '.join(f'{start}L' for start in sorted(block_starts))})"
    )
    steps = lit([1 << bit for bit in reversed(range(len(block_starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_starts, index + step) <= _position(), index + step
        ).otherwise(index)

    return get(sorted_starts, aggregate(steps, lit(0), advance))


@dataclass(frozen=True)
class Delivery:
    """A batch of rows with load dates from ``first_day`` through ``last_day``, inclusive.

    A delivery without ``first_day`` is the initial load, which also includes rows with a null load date.
    A delivery without ``last_day`` is open-ended.
    """

    first_day: date | None = None
    last_day: date | None = None

    @property
    def label(self) -> str:
        """The label under which this delivery is committed to a table."""
        return f"{self.first_day or 'initial'}_{self.last_day or 'open'}"

    @classmethod
    def from_label(cls, label: str) -> "Delivery":
        """Parse a commit ``label`` into a delivery."""
        return cls(
            *(
                None if day in ("initial", "open") else date.fromisoformat(day)
                for day in label.split("_")
            )
        )

    def after(self, committed: Iterable["Delivery"]) -> "Delivery | None":
        """Return a copy without the leading days covered by closed ``committed`` deliveries, or None if empty."""
        first_day = self.first_day
        for closed in sorted(
            (d for d in committed if d.last_day), key=lambda d: d.last_day
        ):
            if (
                (closed.first_day or date.min)
                <= (first_day or date.min)
                <= closed.last_day
            ):
                first_day = closed.last_day + timedelta(days=1)
        return (
            replace(self, first_day=first_day)
            if (first_day or date.min) <= (self.last_day or date.max)
            else None
        )

    def covers(self, load_date: Column) -> Column:
        """Return a predicate for whether ``load_date`` falls within this delivery."""
        if self.first_day:
            return (
                load_date.between(self.first_day, self.last_day)
                if self.last_day
                else load_date >= self.first_day
            )
        return (
            load_date.isNull() | (load_date <= self.last_day)
            if self.last_day
            else lit(True)
        )


def merge_deliveries(
    versions: DataFrame, deliveries: Iterable[Delivery], path: str
) -> ClaimTable:
    """Upsert each delivery's unprocessed days into the current claims table at ``path`` and return the table.

    A delivery's rows and label are committed atomically. An open-ended delivery is merged on every
    run, because new rows may have arrived.
    """
    changes = versions.withColumn("first_load_date", col("load_date"))
    state_cols = [
        "payer_id",
        "claim_status_code",
        "outstanding_balance",
        "updated_at",
        "load_seq",
    ]
    columns = ["claim_id", *state_cols, "first_load_date"]

    def get_latest_state(df: DataFrame) -> DataFrame:
        claims = df.groupBy("claim_id").agg(
            max_by(struct(*state_cols), version_sort_key("load_seq")).alias("latest"),
            F.min("first_load_date").alias("first_load_date"),
        )
        return claims.select("claim_id", "latest.*", "first_load_date")

    table = ClaimTable(versions.sparkSession, path, changes.select(columns).schema)
    for delivery in deliveries:
        if pending := delivery.after(map(Delivery.from_label, table.labels())):
            table.merge(
                changes.filter(pending.covers(col("load_date"))).select(columns),
                get_latest_state,
                pending.label,
            )
    return table
