"""Tests for SentencePiece encoding and decoding: library parity, brute-force segmentation and round trips."""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimtide.llm import jobs, lattice
from claimtide.llm.pieces import PieceCodec, PieceModel
from claimtide.llm.suffixes import Patterns, concatenate
from claimtide.llm.tokenizing import tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import collect_as_dict

VOCABULARIES = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-6, -1), max_size=25
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, PieceModel.load(tokenizer_path(jobs.PIECE_MODEL)))


def best_path(word, pieces, weight):
    """Return the word's best lattice path, asserting that edge-by-edge and batched relaxation agree."""
    (single_path,), batch_paths = (
        lattice.find_best_paths([word] * n, Patterns(pieces), weight).to_pylist()
        for n in (1, 70)
    )
    assert batch_paths == [single_path] * 70
    return single_path


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0🙂", max_size=12), min_size=1),
    st.lists(st.text("ab\0🙂", max_size=5), min_size=1),
)
def test_suffix_array_finds_every_occurrence_within_a_string(strings, patterns):
    codes, starts = concatenate(strings)
    expected = [
        (start + offset, pattern_id)
        for start, string in zip(starts, strings)
        for offset in range(len(string))
        for pattern_id, pattern in enumerate(patterns)
        if pattern and string.startswith(pattern, offset)
    ]
    assert sorted(zip(*Patterns(patterns).occurrences(codes))) == expected


@settings(deadline=None, max_examples=300, database=None)
@given(VOCABULARIES, st.text("abc", max_size=14))
def test_best_path_matches_pairwise_bpe_merging(multi_char_scores, word):
    scores = {"a": -9, "b": -9, "c": -9, **multi_char_scores}
    symbols, pieces = list(word), list(scores)
    while merges := [
        (-scores[pair], pos)
        for pos, pair in enumerate(map("".join, pairwise(symbols)))
        if pair in scores
    ]:
        pos = min(merges)[1]
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    path = best_path(
        word, pieces, lattice.bpe_merge_weight(pieces, list(scores.values()))
    )
    assert [pieces[piece_id] for piece_id in path] == symbols


@settings(deadline=None, database=None)
@given(VOCABULARIES, st.text("abc", max_size=9))
def test_best_path_maximizes_unigram_score(multi_char_scores, word):
    scores = {"a": -2, "b": -3, "c": -1, **multi_char_scores}
    pieces = list(scores)

    def compute_best_score(suffix):
        totals = (
            scores[piece] + compute_best_score(suffix[len(piece) :])
            for piece in pieces
            if suffix.startswith(piece)
        )
        return max(totals, default=0)

    path = best_path(word, pieces, lattice.unigram_weight(list(scores.values())))
    assert "".join(pieces[piece_id] for piece_id in path) == word
    assert sum(scores[pieces[piece_id]] for piece_id in path) == compute_best_score(
        word
    )


def test_unigram_model_without_byte_fallback_collapses_consecutive_unknowns():
    pieces = ["", " ", " a", "ab", "b", "a"]
    scores = [0, -1.5, -4.5, -1.5, -1.5, -2.5]
    model = PieceModel(
        pieces, scores, False, 0, [], lambda texts: [f" {text}" for text in texts]
    )
    ids = model.encode(pa.array(["ab a??b"]))
    assert ids.to_pylist() == [[1, 3, 1, 5, 0, 4]]
    assert model.decode(ids).to_pylist() == ["ab a ⁇ b".encode()]


def write_model_file(directory, scores, symbols=(), unused=(), merges=True):
    """Write a synthetic vocabulary in the SentencePiece protobuf format and return the file path."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    user_defined_type = 4
    unused_type = 5
    entries = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(symbol, 0, user_defined_type) for symbol in symbols),
    ]
    entries += [
        encode_piece(piece, score, unused_type if piece in unused else normal_type)
        for piece, score in scores.items()
    ]
    path = directory / "made_up.model"
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, bytes([3 << 3, 2 if merges else 1]))
        + encode_field(3, bytes([4 << 3, 0]))
    )
    return str(path)


@pytest.mark.parametrize(
    "merges, symbols",
    [
        (True, ["<m>", "<m><m>", "abab", "bab", "▁▁", "\n", "é"]),
        (False, ["<m>", "<m>c", "\n", "é"]),
        (False, []),
    ],
    ids=["byte pairs with overlapping symbols", "unigrams with symbols", "unigrams"],
)
def test_synthetic_bpe_and_unigram_models_match_sentencepiece(
    tmp_path, merges, symbols
):
    rng = np.random.default_rng(0)
    for _ in range(10):
        random_pieces = (
            rng.choice([*"▁abc"]) + "".join(rng.choice([*"abc<>"], n % 3 + 1))
            for n in range(60)
        )
        pieces = [
            piece
            for piece in dict.fromkeys([*random_pieces, *"▁abcm<>"])
            if piece not in symbols
        ]
        scores = (
            -np.arange(1.0, len(pieces) + 1)
            if merges
            else -rng.integers(2**10, 2**14, len(pieces)) / 2**10
        )
        path = write_model_file(
            tmp_path, dict(zip(pieces, scores)), symbols, merges=merges
        )
        reference, model = SentencePieceProcessor(model_file=path), PieceModel.load(
            path
        )
        texts = [
            "".join(rng.choice([*"aabbc  <>?\né", "<m>", "ab"], size % 25))
            for size in range(300)
        ]
        ids = model.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert model.decode(ids).to_pylist() == [
            (reference.decode(text_ids) or "").encode() for text_ids in ids.to_pylist()
        ]


def test_load_rejects_bpe_model_with_unused_pieces(tmp_path):
    path = write_model_file(
        tmp_path, {"ab": -1, "abc": -2, "a": -3, "b": -4, "c": -5}, unused=["ab"]
    )
    with pytest.raises(ValueError, match="switched off"):
        PieceModel.load(path)


def test_edge_case_and_long_texts_match_sentencepiece_and_round_trip(
    spark, codec, library
):
    rng = np.random.default_rng(0)
    alphabet = [*"aeinrst=-.   \n1é漢\U0010fffd", "    ", "the", "ing"]
    random_piece_texts = (
        library.decode(rng.integers(259, 32_000, 12).tolist()) for _ in range(1000)
    )
    random_char_texts = ("".join(rng.choice(alphabet, 40)) for _ in range(1000))
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 70,
        prose(1, 200_000),
        *random_piece_texts,
        *random_char_texts,
    ]
    docs_df = with_clashing_columns(documents(spark, [*texts, *texts[:5]]))
    encoded_df = docs_df.select("text", codec.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(texts) + 5
    for text, ids, decoded in rows:
        assert (ids, decoded) == (library.encode(text or ""), text or "")


def test_decode_handles_special_null_and_out_of_range_ids(spark, codec, library):
    valid_id_lists = [
        [],
        [1, 2],
        [1, 28705, 28705, 264, 0, 2, 200, 264],
        [35, 264],
        [264],
        [0, 264],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in (*valid_id_lists, None, [264, None, -1, 32_000])],
        "ids array<int>",
    )
    decoded = [
        row[0] for row in ids_df.coalesce(1).select(codec.decode("ids")).collect()
    ]
    assert decoded == [
        *(library.decode(ids) or "" for ids in valid_id_lists),
        "",
        "a" + " ⁇ " * 3,
    ]


def test_round_trip_flags_lossy_encoding(spark, codec):
    restored_df = documents(spark, ["a b", "a▁b", None]).select(
        codec.round_trip("text")["restored"]
    )
    assert [row[0] for row in restored_df.collect()] == [True, False, True]
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_job_matches_sentencepiece(spark, corpus, library):
    expected_ids = {
        doc_id: library.encode(text)
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    }
    actual = collect_as_dict(
        jobs.sentence_pieces(spark, corpus), "doc_id", "n_tokens", "ids", "restored"
    )
    assert actual == {
        doc_id: (len(ids), ids, True) for doc_id, ids in expected_ids.items()
    }
