"""Tests for SimHash near-deduplication against bit-by-bit fingerprints and all-pairs connected components."""

import re
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimtide.llm import bktree, jobs, simhash
from claimtide.llm.bktree import Forest, hamming_distance
from claimtide.llm.simhash import SimHashConfig
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    count_shuffles_with_column,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, session_conf


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def label_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def reference_components(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in label_components(fingerprints, edges).items()
    ]


def make_clustered_fingerprints():
    """Return random fingerprints, a dense cluster around one, and a chain whose neighbours differ by three or four bits."""
    rng = np.random.default_rng(0)
    random_values = rng.integers(-(2**63), 2**63, 200)

    def make_flip_mask(n_bits, n_positions=64):
        return np.bitwise_or.reduce(
            np.int64(1) << (63 - rng.choice(n_positions, n_bits, replace=False))
        )

    cluster = [random_values[0] ^ make_flip_mask(5, n_positions=24) for _ in range(400)]
    chain = random_values[1] ^ np.bitwise_xor.accumulate(
        [make_flip_mask(3 + (step % 20 == 0)) for step in range(100)]
    )
    return np.unique(np.concatenate([random_values, cluster, chain, [0, -1]]))


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_bktree_search_matches_brute_force_within_each_bucket(radius, monkeypatch):
    monkeypatch.setattr(bktree, "_VISITS_PER_STEP", 500)
    fingerprints = make_clustered_fingerprints()
    forest = Forest.build(fingerprints[::2] % 3, fingerprints[::2])
    actual = [
        pair
        for batch in forest.search(fingerprints % 4, fingerprints, radius)
        for pair in zip(*batch)
    ]
    is_match = (
        hamming_distance(fingerprints[:, None], forest.fingerprints) <= radius
    ) & (fingerprints[:, None] % 4 == forest.buckets)
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize("n_fingerprints, n_masks", [(0, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(
    n_fingerprints, n_masks
):
    masks = simhash.bucket_masks(n_fingerprints, 3)
    assert len(masks) == n_masks
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << n for n in range(64)], 3)
    )


@pytest.mark.parametrize(
    "layout, join",
    [
        (SimHashConfig(), "BroadcastHashJoin"),
        (SimHashConfig(shard_size=2), "BroadcastHashJoin"),
        (SimHashConfig(shard_size=8, broadcast_bytes=0), "SortMergeJoin"),
    ],
)
def test_components_match_brute_force_across_shard_sizes_and_join_strategies(
    spark, layout, join
):
    fingerprints = make_clustered_fingerprints()
    expected_edges = fingerprints[
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= 3)
    ].tolist()
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(zip(fingerprints.tolist()), "fingerprint long"), layout
    )
    assert label_components(
        fingerprints.tolist(), edges_df.collect()
    ) == label_components(fingerprints.tolist(), expected_edges)
    assert join in edges_df._jdf.queryExecution().executedPlan().toString()


def test_splitting_hot_buckets_limits_size_and_keeps_near_duplicates_colocated(spark):
    cluster = np.unique(np.random.default_rng(1).integers(-(2**13), 2**13, 2000) << 50)
    nodes_df = spark.createDataFrame(
        [(fingerprint, 0) for fingerprint in cluster.tolist()],
        "fingerprint long, bucket long",
    )
    buckets = defaultdict(list)
    for fingerprint, bucket in simhash.split_hot_buckets(
        nodes_df, SimHashConfig(shard_size=4)
    ).collect():
        buckets[bucket].append(fingerprint)
    candidate_pairs = {
        pair for members in buckets.values() for pair in product(members, members)
    }
    assert max(map(len, buckets.values())) <= 64
    assert (
        set(
            map(
                tuple,
                cluster[
                    np.argwhere(hamming_distance(cluster[:, None], cluster) <= 3)
                ].tolist(),
            )
        )
        <= candidate_pairs
    )


def test_job_matches_brute_force(spark, corpus):
    expected = reference_components(stored(corpus, "documents", "doc_id", "text"))
    assert_same_rows(
        jobs.simhash_duplicates(spark, corpus).collect(),
        [(d, f"{f:016x}", c) for d, f, c in expected],
    )


def test_near_duplicates_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        prose(1, 200_000),
        prose(1, 200_000) + "One more line.",
    ]
    actual = simhash.find_near_duplicates(
        with_clashing_columns(documents(spark, texts))
    ).collect()
    assert_same_rows(
        [(d, f % 2**64, c) for d, f, c in actual],
        reference_components(enumerate(texts)),
    )
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    expected = [(2, text_a), (None, text_b), (2, text_c), (5, None), (7, text_d)]
    rows = [
        (3, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (6, " "),
        *[(7, text_d)] * 50,
        *expected,
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)
    components = {
        (row.doc_id, row.component_id)
        for row in simhash.find_near_duplicates(docs_df).collect()
    }
    assert components == {
        (2, 2),
        (3, 2),
        (None, 2),
        (None, None),
        (5, 5),
        (6, 5),
        (7, 7),
    }


def test_deduplication_shuffles_texts_once(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(documents(spark, ["a", "b"]))
        assert (
            count_shuffles_with_column(deduped_df, "first")
            + count_shuffles_with_column(deduped_df, "row")
            == 1
        )
