"""Bounded sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows``, selected and ordered by a hash of the unique ``key``."""
    key_hash = xxhash64(lit(seed), key)
    # Pre-filter so that each of the many tasks does not emit a full ``max_rows`` of its own.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
