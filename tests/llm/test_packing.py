"""Test bin-packing local search on known cases, and full packing plans against the reference tokenizer."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtide.llm import bins, jobs, packing
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_dict


def packed_lengths(packed_bins, lengths):
    return [sum(lengths[item] for item in items) for items in packed_bins]


def assert_contiguous(chunks, capacity):
    """Assert that each sequence's chunks are contiguous and within capacity, and return them in order per sequence."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_swaps_use_one_less_bin_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = bins.best_fit(lengths, 10)
    assert packed_lengths(initial_bins, lengths) == [8, 9, 3]
    assert packed_lengths(bins.improve_packing(initial_bins, lengths, 10), lengths) == [
        10,
        10,
    ]


@pytest.mark.parametrize(
    "start, expected",
    [
        pytest.param([[12], [8]], [[8, 12]], id="move"),
        pytest.param([[11, 8], [9, 5]], [[5, 8], [9, 11]], id="one for one"),
        pytest.param([[11, 4, 4], [9, 6]], [[4, 4, 6], [9, 11]], id="two for one"),
        pytest.param([[12, 7], [4, 4, 10]], [[4, 4, 12], [7, 10]], id="one for two"),
    ],
)
def test_local_search_applies_each_move_type(start, expected):
    lengths = [length for items in start for length in items]
    item_ids = iter(range(len(lengths)))
    improved_bins = bins.improve_packing(
        [[next(item_ids) for _ in items] for items in start], lengths, 20
    )
    assert (
        sorted(sorted(lengths[item] for item in items) for items in improved_bins)
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_worsens_packing(lengths):
    initial_bins = bins.best_fit(lengths, 30)
    improved_bins = bins.improve_packing(initial_bins, lengths, 30)
    assert sorted(item for items in improved_bins for item in items) == list(
        range(len(lengths))
    )
    assert all(0 < load <= 30 for load in packed_lengths(improved_bins, lengths))
    assert len(improved_bins) <= len(initial_bins)
    assert sum(load**2 for load in packed_lengths(improved_bins, lengths)) >= sum(
        load**2 for load in packed_lengths(initial_bins, lengths)
    )


def test_local_search_halves_best_fit_gap_to_lower_bound():
    lengths = np.random.default_rng(0).integers(400, 1000, 3000).tolist()
    initial_bins = bins.best_fit(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(bins.pack_bins(lengths, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_job_chunks_match_reference_tokenizer_and_pack_near_optimally(
    spark, corpus, library_ids
):
    expected = []
    for doc_id, text in stored(corpus, "documents", "doc_id", "text"):
        token_ids = np.array([*library_ids(text), 0], "<u4")
        for chunk_index, tokens in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * 2048,
                    len(tokens),
                    zlib.crc32(tokens),
                )
            )
    plan = jobs.sequence_packing(spark, corpus).collect()
    assert_same_rows([row[:5] for row in plan], expected)
    assert (
        len(assert_contiguous(plan, 2048))
        <= sum(row[3] for row in expected) // 2048 + 2
    )


def test_edge_case_documents_round_trip_through_packing(
    spark, word_tokenizer, library_ids
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(1, 20_000)]),
        (None, "no id"),
        (4, "one"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    plan = packing.pack_sequences(
        packing.tokenize_and_chunk(docs, word_tokenizer, 64, 7), 64, pool_size=100
    )
    sequences = collect_as_dict(
        packing.assemble_sequences(plan), "sequence_id", "ids", "offsets"
    )
    actual = []
    for sequence_id, chunks in assert_contiguous(plan.collect(), 64).items():
        token_bytes, offsets = sequences[sequence_id]
        chunk_tokens = np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        actual += [
            (chunk.doc_id, chunk.start, tokens.tolist())
            for chunk, tokens in zip(chunks, chunk_tokens, strict=True)
        ]
    tokenized_docs = [(doc_id, [*library_ids(text), 7]) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, start, ids[start : start + 64])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 64)
        ],
    )


def test_packing_ignores_partitioning_and_spreads_skewed_key(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * 7 % 50 AS length"
    )
    plans = [
        sorted(
            packing.pack_sequences(chunks.repartition(n), 64, pool_size=200).collect()
        )
        for n in (1, 5)
    ]
    assert plans[0] == plans[1]
    single_key_plan = packing.pack_sequences(
        chunks.selectExpr("1L AS doc_id", "piece", "length"), 64, pool_size=200
    )
    assert (
        sum(map(len, assert_contiguous(single_key_plan.collect(), 64).values())) == 3000
    )
    assert (
        single_key_plan.selectExpr("sequence_id >> 22 AS pool")
        .groupBy("pool")
        .count()
        .filter("count > 500")
        .isEmpty()
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark, word_tokenizer):
    assert (
        packing.pack_sequences(
            packing.tokenize_and_chunk(documents(spark, []), word_tokenizer, 64, 0), 64
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="length from 1 to 64"):
        packing.pack_sequences(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "65L AS length"), 64
        ).collect()
