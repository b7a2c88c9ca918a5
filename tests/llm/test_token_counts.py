"""Tests for token IDs and counts against the tokenizer libraries, and for the digest cache lifecycle."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from claimtide.llm import jobs
from claimtide.llm.token_counts import TokenCountCache, count_tokens
from claimtide.llm.tokenizing import Tokenizer, WordCache, pack_ids, tokenizer_path
from claimtide.sources.storage import GrowingTable
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_dict, session_conf, stop_on_call


def test_per_word_encoding_matches_full_text_encoding(
    spark, word_tokenizer, library_ids
):
    alphabet = [
        *"aeSΣ'sl1!.  \t\n\x0b\x0c\r\x1f\x85\xa0\u0301\u1100\u1161\u2028\u200b",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(alphabet, 30)) for _ in range(2000)),
    ]
    docs_df = documents(spark, texts)
    for text_col in ("text", word_tokenizer.normalized("text")):
        actual = [
            np.frombuffer(row[0], "<u4").tolist()
            for row in docs_df.select(word_tokenizer.ids(text_col)).collect()
        ]
        assert actual == list(map(library_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return pack_ids(word.encode() for word in words)

    cache = WordCache(encode, max_bytes=200)
    for seed in range(5):
        texts = [["the", *prose(seed, 40).split()], [], ["the"]]
        assert cache(pa.array(texts)) == pack_ids(
            "".join(words).encode() for words in texts
        )
    assert encoded_words.count("the") == 1


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, target, name):
    path = tokenizer_path(name)
    if name.endswith(".json"):
        encode = tokenizers.Tokenizer.from_file(path).encode
    else:
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Two words"),
        (99, prose(1, 200_000)),
        (4, "one"),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    counts_df = count_tokens(
        docs_df, Tokenizer(spark, path), TokenCountCache(spark, target)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_job_matches_reference_tokenizer(spark, corpus, library_ids):
    texts = stored(corpus, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    assert_same_rows(
        jobs.token_counts(spark, corpus).collect(),
        [(*row, row[2] > 2048) for row in counts],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, target, word_tokenizer
):
    cache = TokenCountCache(spark, target)

    def run(tokenizer, *texts):
        counts = collect_as_dict(
            count_tokens(documents(spark, texts), tokenizer, cache),
            "doc_id",
            "n_tokens",
        )
        return (
            [counts[doc_id] for doc_id in range(len(texts))],
            cache.table.read().count(),
            len(cache.table.labels()),
        )

    assert run(word_tokenizer) == ([], 0, 0)
    assert run(word_tokenizer, "a b", " a \n b\t", "a b", "c") == ([2, 2, 2, 1], 2, 1)
    assert run(word_tokenizer, "c", "a  b") == ([1, 2], 2, 1)
    assert run(word_tokenizer, "c", "d e f") == ([1, 3], 3, 2)
    assert run(Tokenizer(spark, tokenizer_path("byte_bpe_50k.json")), "c", "c\n") == (
        [1, 2],
        5,
        3,
    )


def test_retry_after_interruption_does_not_duplicate_cache_entries(
    spark, target, word_tokenizer, monkeypatch
):
    cache = TokenCountCache(spark, target)
    docs_df = documents(spark, ["a b", "c"])
    with stop_on_call(monkeypatch, GrowingTable, "append", 1, after=True):
        count_tokens(docs_df, word_tokenizer, cache)
    assert collect_as_dict(
        count_tokens(docs_df, word_tokenizer, cache), "doc_id", "n_tokens"
    ) == {0: 2, 1: 1}
    assert cache.table.read().count() == 2


def test_concurrent_cache_misses_do_not_duplicate_output_rows(
    spark, target, word_tokenizer, monkeypatch
):
    cache = TokenCountCache(spark, target)
    docs_df = documents(spark, ["a b", "c"])
    original_append = cache.table.append

    def append_after_concurrent_run(*args):
        count_tokens(docs_df, word_tokenizer, TokenCountCache(spark, target))
        original_append(*args)

    monkeypatch.setattr(cache.table, "append", append_after_concurrent_run)
    for _ in range(2):
        assert_same_rows(
            count_tokens(docs_df, word_tokenizer, cache).collect(),
            [(0, 3, 2), (1, 1, 1)],
        )
    assert len(set(cache.table.labels())) == 2


def test_cache_lookup_skips_files_of_other_tokenizers(spark, target, word_tokenizer):
    cache = TokenCountCache(spark, target)
    byte_tokenizer = Tokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    for tokenizer in (word_tokenizer, byte_tokenizer):
        count_tokens(documents(spark, ["a b"]), tokenizer, cache)
    assert not set(cache.counts(word_tokenizer).inputFiles()) & set(
        cache.counts(byte_tokenizer).inputFiles()
    )


def test_cached_texts_are_filtered_out_before_shuffle(
    spark, target, word_tokenizer, monkeypatch
):
    cache = TokenCountCache(spark, target)
    docs_df = documents(spark, ["a " * n_words for n_words in range(100)])
    count_tokens(docs_df.filter("doc_id % 20 > 0"), word_tokenizer, cache)
    original_add, plans = cache.add, []

    def capture_plan_and_add(contents, tokenizer):
        plans.append(contents._jdf.queryExecution().executedPlan().toString())
        return original_add(contents, tokenizer)

    monkeypatch.setattr(cache, "add", capture_plan_and_add)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_as_dict(
            count_tokens(docs_df, word_tokenizer, cache), "doc_id", "n_tokens"
        )
    assert (
        actual == {n_words: n_words for n_words in range(100)}
        and cache.table.read().count() == 100
    )
    assert (
        plans[0].index("Exchange")
        < plans[0].index("AND pythonUDF0")
        < plans[0].index("Scan ExistingRDD")
    )
