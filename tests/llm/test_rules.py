"""Tests for quality rules: metrics against a Python reference, and policies and ablations on the rule ledger."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtide.llm import jobs, rules
from claimtide.llm.measures import Tokens, measure_texts
from claimtide.sources.storage import SnapshotTable
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import collect_as_dict


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_digits": len(re.findall("[0-9]", text)),
    }


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text("aaB1é#  \n\n\t\r\u00a0", max_size=40), min_size=1, max_size=5))
def test_batch_metrics_match_per_text_reference(texts):
    batch = pa.array(["before", *texts])[1:]
    actual = measure_texts(Tokens.words(batch), Tokens.lines(batch))
    for i, text in enumerate(texts):
        assert {
            name: actual[name][i] for name in reference_metrics(text)
        } == reference_metrics(text)


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 300_000) + prose(1, 24)]
    metric_names = list(reference_metrics(""))
    ledger_df = rules.evaluate(with_clashing_columns(documents(spark, texts)))
    assert collect_as_dict(ledger_df, "doc_id", *metric_names) == {
        n: tuple(reference_metrics(text).values()) for n, text in enumerate(texts)
    }


def test_job_matches_reference_and_writes_ledger(spark, corpus, target):
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_as_dict(
        jobs.quality_rules(spark, corpus, target),
        "doc_id",
        *metric_names,
        "base_failed",
        "kept",
    )
    quality_labels = dict(stored(corpus, "labels", "doc_id", "quality"))
    for doc_id, text in stored(corpus, "documents", "doc_id", "text"):
        expected = reference_metrics(text)
        base_failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert actual[doc_id][:-1] == (*map(expected.get, metric_names), base_failed)
        if base_failed or doc_id in quality_labels:
            assert actual[doc_id][-1] == (
                not base_failed and quality_labels[doc_id] == 1
            )
    assert SnapshotTable(spark, f"{target}/corpus/rule_ledger").read().count() == len(
        actual
    )
    ablations_df = (
        SnapshotTable(spark, f"{target}/corpus/rule_ablations")
        .read()
        .filter("policy = 'standard-1'")
    )
    assert {row.n_kept for row in ablations_df.collect()} == {
        sum(row[-1] for row in actual.values())
    }


def test_each_rule_flags_only_matching_texts(spark):
    words = [f"word{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60)]
    lines = [" ".join(words[start : start + 6]) for start in range(0, 60, 6)]
    # Synthetic texts that each violate one rule, plus boundary cases just within the thresholds.
    cases = [
        (" ".join(words[:50]), []),
        (" ".join(words[:49]), ["too_short"]),
        (None, ["too_short"]),
        (" ".join(words + words[:20]), []),
        (" ".join(words + words[:21]), ["repeated_phrases"]),
        (" ".join(word * 3 for word in words), ["odd_word_length"]),
        (" ".join(words) + "#" * 15, []),
        (" ".join(words) + "#" * 16, ["many_symbols"]),
        (
            " ".join(f"{word} {'-+'[n % 2]}" for n, word in enumerate(words)),
            ["few_letters"],
        ),
        (" ".join(words).upper(), ["shouting"]),
        (" the ".join(words), ["dominant_word"]),
        (" ".join(f"{word} {word}" for word in words), ["doubled_words"]),
        ("\nMenu\n".join(lines), ["repeated_lines"]),
        ("".join(f"- {line}\n" for line in lines), ["bullet_list"]),
        ("...\n".join(lines), ["cut_off_lines"]),
        ("42 ".join(words), ["many_digits"]),
    ]
    result_df = rules.apply_policy(
        rules.evaluate(documents(spark, [text for text, _ in cases]))
    )
    assert collect_as_dict(result_df, "doc_id", "failed_rules") == {
        doc_id: failures for doc_id, (_, failures) in enumerate(cases)
    }


def make_failure_ledger(spark, *failures):
    rows = [
        (doc_id, 10, rules.build_rule_mask(rule_names))
        for doc_id, rule_names in enumerate(failures)
    ]
    return spark.createDataFrame(rows, "doc_id long, n_words long, failure_bits long")


def test_policies_keep_different_documents_from_same_ledger(spark):
    ledger_df = make_failure_ledger(
        spark,
        [],
        ["too_short"],
        ["shouting"],
        ["bullet_list"],
        ["bullet_list", "many_digits"],
    )
    policy_results = (
        rules.apply_policy(ledger_df, policy).filter("kept").collect()
        for policy in rules.POLICIES
    )
    kept_ids_by_policy = {
        rows[0].policy: [row.doc_id for row in rows] for rows in policy_results
    }
    assert kept_ids_by_policy == {
        "base-1": [0, 2, 3, 4],
        "standard-1": [0, 3],
        "strict-1": [0],
    }


def test_ablation_counts_documents_and_words_recovered_by_disabling_a_rule(spark):
    overlapping_rules = ["shouting", "too_short"]
    ledger_df = make_failure_ledger(
        spark,
        [],
        ["too_short"],
        ["too_short"],
        overlapping_rules,
        ["bullet_list", "many_digits"],
    )
    columns = "n_kept", "n_failed", "n_regained", "words_regained", "implied_bits"
    actual = collect_as_dict(
        rules.compute_ablations(ledger_df, [rules.STANDARD]), "rule", *columns
    )
    assert actual["too_short"] == (1, 3, 2, 20, rules.build_rule_mask(["too_short"]))
    assert actual["shouting"] == (1, 1, 0, 0, rules.build_rule_mask(overlapping_rules))
    assert actual["bullet_list"][:4] == (1, 1, 1, 10)
    assert actual["very_long"] == (1, 0, 0, 0, None)
    assert rules.compute_ablations(make_failure_ledger(spark)).isEmpty()


def test_filter_preserves_columns_duplicates_and_null_ids_in_single_pass(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (3, None),
        (4, prose(4, 150_000)),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    filtered_df = rules.filter_by_policy(docs_df)
    assert filtered_df.collect() == [row for row in docs_df.collect() if row.text]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert rules.filter_by_policy(documents(spark, [])).collect() == []
