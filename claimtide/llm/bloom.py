"""Exact membership testing with a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level stores the listed keys. The second stores the first level's false positives from a known
universe, the third stores the listed keys that are false positives in the second, and so on until a level
has none. Lookups are then exact within that universe, at just over one byte per listed key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr
from xxhash import xxh3_128_digest

from claimtide.functions import ColumnOrName
from claimtide.llm.batches import map_batches, lengths_to_offsets
from claimtide.session import materialize_as_parquet


class CascadeTooLarge(Exception):
    """Raised when the filters would exceed the broadcast size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Each level has its own seed, so keys that collide in one are separated by the next."""

    seed: int
    n_hashes: int
    n_words: int
    words: np.ndarray | None = None

    def positions(self, keys: pa.Array) -> np.ndarray:
        """Return the hashed bit positions, one row per key."""
        digests = b"".join(
            map(xxh3_128_digest, keys.cast(pa.binary()).to_pylist(), repeat(self.seed))
        )
        base_hash, stride = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        hashes = base_hash[:, None] + stride[:, None] * np.arange(
            self.n_hashes, dtype=np.uint64
        )
        return (hashes % np.uint64(64 * self.n_words)).astype(np.int64)

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys whose bits are all set."""
        positions = self.positions(keys)
        return (self.words[positions // 64] >> (positions % 64) & 1).all(axis=1)


class Cascade:
    """A broadcast Bloom filter cascade that tests membership within its universe without a join."""

    def __init__(self, spark: SparkSession, levels: Sequence[BloomFilter]):
        self.levels = tuple(levels)
        self._shared = spark.sparkContext.broadcast(self.levels)

    def listed_among(self, keys: ColumnOrName) -> Column:
        """Filter an array of non-null keys to the listed ones. Keys outside the universe may be false positives."""
        broadcast_levels = self._shared

        def kernel(key_lists: pa.ListArray) -> pa.Array:
            flat_keys = key_lists.flatten()
            encoded = flat_keys.dictionary_encode()
            is_listed = _is_listed(broadcast_levels.value, encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            offsets = lengths_to_offsets(is_listed)[
                lengths_to_offsets(key_lists.value_lengths().fill_null(0).to_numpy())
            ]
            return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_listed))

        return map_batches(keys, kernel, "array<string>")


def _is_listed(levels: Sequence[BloomFilter], keys: pa.Array) -> np.ndarray:
    """Return a mask of listed keys: those that match an odd number of levels before their first miss."""
    is_listed = np.zeros(len(keys), bool)
    active_indices = np.arange(len(keys))
    for level in levels:
        active_indices = active_indices[level.passes(keys.take(active_indices))]
        is_listed[active_indices] ^= True
    return is_listed


def build_cascade(
    listed: DataFrame, universe: DataFrame, n_hashes: int = 7, max_bytes: int = 2**27
) -> Cascade:
    """Build a cascade from the non-null ``key`` values of ``listed``, exact for the ``keys`` arrays of ``universe``.

    Each level has a false positive rate of 1 in ``2 ** n_hashes``. The universe is scanned once, and only
    keys matching the first level are shuffled. Raises :class:`CascadeTooLarge` if the levels would exceed
    ``max_bytes``; the default fits about 100 million keys.
    """
    spark = listed.sparkSession
    members = materialize_as_parquet(listed.select("key").distinct())
    candidates = universe.select("keys")
    levels: list[BloomFilter] = []
    while n_members := members.count():
        level = BloomFilter(
            len(levels), n_hashes, math.ceil(n_members * n_hashes / math.log(2) / 64)
        )
        if (
            8 * sum(bloom_filter.n_words for bloom_filter in (*levels, level))
            > max_bytes
        ):
            raise CascadeTooLarge(
                f"Level {len(levels)} with {n_members} keys takes the cascade over {max_bytes} bytes"
            )
        levels.append(_populate_filter(level, members))
        matches = candidates.select(
            Cascade(spark, levels[-1:]).listed_among("keys").alias("keys")
        )
        false_positives = (
            matches.select(explode("keys").alias("key"))
            .distinct()
            .join(members, "key", "left_anti")
        )
        members, candidates = materialize_as_parquet(false_positives), members.select(
            array("key").alias("keys")
        )
    return Cascade(spark, levels)


def might_contain(
    key: ColumnOrName,
    members: DataFrame,
    bits_per_key: int = 10,
    max_bytes: int = 2**26,
) -> Column:
    """Test a non-null ``key`` against a single Bloom filter built from the materialized ``members``.

    The default false positive rate is about 1%. The filter is capped at ``max_bytes``; past that cap, more
    members raise the false positive rate but never cause false negatives.
    """
    n_members = max(members.count(), 1)
    n_words = max(1, min(math.ceil(n_members * bits_per_key / 64), max_bytes // 8))
    n_hashes = max(1, round(min(64 * n_words / n_members, bits_per_key) * math.log(2)))
    broadcast_filter = members.sparkSession.sparkContext.broadcast(
        _populate_filter(BloomFilter(0, n_hashes, n_words), members)
    )
    return map_batches(
        key, lambda keys: pa.array(broadcast_filter.value.passes(keys)), "boolean"
    )


def _populate_filter(bloom_filter: BloomFilter, members: DataFrame) -> BloomFilter:
    """Set the bits for all members, aggregating by word on the executors so only the filter is collected."""
    positions = map_batches(
        "key", lambda keys: pa.array(list(bloom_filter.positions(keys))), "array<long>"
    )
    bits = members.select(positions.alias("positions")).select(
        explode("positions").alias("position")
    )
    merged = (
        bits.groupBy(expr("position DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(position % 64)))"))
        .toArrow()
    )
    words = np.zeros(bloom_filter.n_words, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return replace(bloom_filter, words=words)
