"""Deduplication of redelivered rows in a stream."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, however late they arrive. Rows with the same ``keys`` must be identical.

    In a stream, Spark shuffles every duplicate to the task that holds the key's state, so a feed that
    keeps resending one row would overload that task. To limit this skew, each Arrow batch is
    deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    locally_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema.toNullable())
        if df.isStreaming
        else df
    )
    return locally_deduplicated.dropDuplicates(list(keys))
