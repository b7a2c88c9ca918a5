"""Key salting for skewed groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimtide.operators.joins import attach
from claimtide.session import materialize_as_parquet


class GroupSplit:
    """Split each ``key`` group into salt buckets of about ``rows_per_bucket`` rows.

    Only groups that need more than one bucket are stored, so the lookup table is usually empty or small
    enough for Spark to broadcast. The constructor scans ``df`` once, so pass a materialized DataFrame.
    """

    def __init__(self, df: DataFrame, key: str, rows_per_bucket: int):
        bucket_counts = df.groupBy(key).agg(
            ceil(count("*") / rows_per_bucket).alias("parts")
        )
        self._key = key
        self._oversized = materialize_as_parquet(bucket_counts.filter(col("parts") > 1))

    def deal(self, df: DataFrame, salt_source: Column) -> DataFrame:
        """Add the group's bucket count (``parts``) and a salt (``part``) hashed from the key and ``salt_source``."""
        return self._with_parts(df).withColumn(
            "part", pmod(xxhash64(self._key, salt_source), "parts")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``part``) of its group."""
        return self._with_parts(df).withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return attach(df, self._oversized, [self._key]).fillna({"parts": 1})
