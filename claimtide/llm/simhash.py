"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance r differ in
at most r disjoint bit blocks, so each fingerprint is assigned to one bucket per combination of blocks
and is only compared within its buckets (Manku et al., "Detecting Near-Duplicates for Web Crawling",
2007). The search is exact: no matches are missed and bucket sizes are not capped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_and,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from claimtide.functions import ColumnOrName
from claimtide.llm.batches import map_texts, configure_workers
from claimtide.llm.bktree import Forest
from claimtide.llm.groups import GroupSplit
from claimtide.operators.graphs import connected_components
from claimtide.operators.joins import attach
from claimtide.session import materialize_as_parquet

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_BYTES_PER_NODE = 24
_HOT_BUCKET_SHARDS = 16
_HOT_BUCKET_PROBES = 256
_TREE_SCHEMA = "shard long, part long, parts long, buckets array<long>, fingerprints array<long>, edges array<long>"


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and partitioning settings for the search. Partitioning never affects the result.

    Attributes:
        shingle_words: Words per shingle.
        radius: Maximum Hamming distance at which two fingerprints are linked.
        shard_size: Approximate number of tree nodes built per task.
        broadcast_bytes: Broadcast threshold for the total size of the shard trees.
            Above it, each tree is shuffled only to the tasks that probe it.
    """

    shingle_words: int = 3
    radius: int = 3
    shard_size: int = 2**12
    broadcast_bytes: int = 2**21

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.shard_size < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                f"shingle_words and shard_size must be positive and radius from 0 to 31, got {self}"
            )


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(doc, shingle_words)
                for doc in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Null and empty texts have fingerprint 0 and are linked like any other. The output has one row per input
    row, including duplicates, and is empty for empty input. ``component_id`` ignores null keys and is null
    only if every key in the component is null. Other columns are ignored.
    """
    labeled = _assign_components(
        documents.select(col(key).alias("key"), col(text).alias("text")), simhash
    )
    component_ids = labeled.groupBy("group").agg(F.min("key").alias("component_id"))
    return attach(labeled, component_ids, ["group"]).select(
        col("key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum key in each connected component, preserving all columns.

    Null keys sort last. Ties on the key are broken by the text hash, and rows with the same key and text
    are deduplicated to one arbitrary row.
    """
    sort_key = struct(
        isnull(key).alias("is_null"),
        col(key).alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    keyed = documents.select(sort_key.alias("key"), struct("*").alias("row"))
    labeled = _assign_components(
        keyed.select("key", col("row")[text].alias("text")), simhash
    )
    min_keys = labeled.groupBy("group").agg(F.min("key").alias("key"))
    # Cast to the exact type of the materialized keys so the join reuses the existing shuffle of the texts.
    join_key = col("key").cast(min_keys.schema["key"].dataType).alias("key")
    deduplicated = keyed.groupBy(join_key).agg(any_value("row").alias("row"))
    return deduplicated.join(min_keys, "key", "left_semi").select("row.*")


def _assign_components(texts: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Return each ``key`` with its ``fingerprint`` and ``group``, the minimum fingerprint in its component."""
    hashed = materialize_as_parquet(
        texts.select(
            "key", fingerprint("text", simhash.shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        link_fingerprints(hashed, simhash)
    ).withColumnRenamed("node", "fingerprint")
    group = coalesce("lowest", "fingerprint").alias("group")
    return attach(hashed, components, ["fingerprint"]).select(
        "key", "fingerprint", group
    )


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connectivity as all ``fingerprint`` pairs within the radius.

    A shard holds the trees of many buckets. A shard skewed by many near-duplicates is split into a few
    parts, and each part is probed by itself and by every later part in separate tasks. Each task emits
    at most one edge per fingerprint rather than every matching pair.
    """
    configure_workers(fingerprints.sparkSession)
    distinct = materialize_as_parquet(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    masks = bucket_masks(distinct.count(), simhash.radius)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    nodes = split_hot_buckets(
        distinct.select("fingerprint", explode(buckets).alias("bucket")), simhash
    )
    n_nodes = nodes.count()
    nodes = nodes.withColumn(
        "shard", pmod("bucket", lit(n_nodes // simhash.shard_size + 1))
    )
    parts = GroupSplit(nodes, "shard", 2 * simhash.shard_size).deal(
        nodes, col("fingerprint")
    )
    trees = materialize_as_parquet(
        parts.groupBy("shard", "part", "parts").applyInArrow(_build_trees, _TREE_SCHEMA)
    )

    probes = trees.select(
        "shard",
        explode(sequence(lit(0), "part")).alias("part"),
        col("part").alias("probe_part"),
        col("buckets").alias("probe_buckets"),
        col("fingerprints").alias("probes"),
    )
    if n_nodes * _BYTES_PER_NODE <= simhash.broadcast_bytes:
        tasks = probes.join(broadcast(trees), ["shard", "part"])
    else:
        replicated_trees = trees.withColumn(
            "probe_part", explode(sequence("part", col("parts") - 1))
        )
        tasks = probes.join(
            replicated_trees.hint("merge"), ["shard", "part", "probe_part"]
        )
    return tasks.mapInArrow(
        lambda batches: _search_trees(batches, simhash.radius), "node long, other long"
    )


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks, limiting a bucket of unrelated fingerprints to a few
    hundred. A radius of 3 uses 4 masks of 16 bits, then 10 of about 26, then 20 of about 32.
    """
    n_blocks = radius + 1
    while n_fingerprints > 2 ** (8 + 64 * (n_blocks - radius) / n_blocks):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def split_hot_buckets(nodes: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Rebucket each ``fingerprint`` in a hot ``bucket`` (one that would fill many shards) until none remain.

    The bits that vary within a hot bucket are assigned round-robin to ``radius + 1`` blocks, so fingerprints
    within the radius still match on some block. This avoids work quadratic in the bucket size. Hot buckets and
    their varying bits are detected from a sample, which affects partitioning but not which fingerprints match.
    """
    hot_threshold = _HOT_BUCKET_SHARDS * simhash.shard_size
    n_blocks = simhash.radius + 1
    sample_interval = max(1, hot_threshold // _HOT_BUCKET_PROBES)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bits = "array_remove(transform(sequence(0, 63), place -> shiftleft(1L, place) & varying), 0L)"
    block = f"aggregate(filter({bits}, (bit, place) -> place % {n_blocks} = block), 0L, (mask, bit) -> mask | bit)"
    sub_buckets = transform(
        "masks",
        lambda mask: xxhash64("bucket", mask, col("fingerprint").bitwiseAND(mask)),
    )
    finalized = []
    while True:
        hot = materialize_as_parquet(
            nodes.filter(xxhash64("fingerprint") % sample_interval == 0)
            .groupBy("bucket")
            .agg(count("*").alias("seen"), varying_bits.alias("varying"))
            .filter(
                (col("seen") * sample_interval > hot_threshold)
                & (bit_count("varying") >= n_blocks)
            )
            .selectExpr(
                "bucket",
                f"transform(sequence(0, {n_blocks - 1}), block -> {block}) AS masks",
            )
        )
        if hot.isEmpty():
            return reduce(DataFrame.union, finalized, nodes)
        finalized.append(attach(nodes, hot, ["bucket"], "left_anti"))
        rehashed = attach(nodes, hot, ["bucket"], "inner").select(
            "fingerprint", explode(sub_buckets).alias("bucket")
        )
        nodes = materialize_as_parquet(rehashed)


def _build_trees(nodes: pa.Table) -> pa.Table:
    forest = Forest.build(nodes["bucket"].to_numpy(), nodes["fingerprint"].to_numpy())
    group_keys = {name: nodes[name][:1] for name in ("shard", "part", "parts")}
    return pa.table(
        group_keys | {name: [values] for name, values in vars(forest).items()}
    )


def _search_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for task in zip(
            *batch.select(
                ["buckets", "fingerprints", "edges", "probe_buckets", "probes"]
            ).columns
        ):
            *forest_arrays, buckets, probes = (
                value.values.to_numpy() for value in task
            )
            forest = Forest(*forest_arrays)
            values, node_ids = np.unique(
                np.concatenate([probes, forest.fingerprints]), return_inverse=True
            )
            roots = np.arange(len(values))
            for probe_indices, match_indices in forest.search(buckets, probes, radius):
                _union_sets(
                    roots,
                    node_ids[probe_indices],
                    node_ids[len(probes) + match_indices],
                )
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"node": values[is_non_root], "other": values[roots[is_non_root]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every member points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
