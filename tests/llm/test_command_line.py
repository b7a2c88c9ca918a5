"""CLI tests for jobs whose output is consumed by downstream jobs. All texts and URLs are synthetic."""

import zlib
from itertools import count

import numpy as np
import pytest

from claimtide.llm import classifier, jobs, urls
from claimtide.llm.__main__ import main
from claimtide.llm.tables import read_corpus
from tests.llm.samples import documents, prose, stored
from tests.support import collect_as_dict


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()

    def run_job(*args):
        output_path = f"{tmp_path}/output-{next(run_ids)}"
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_job


def test_saved_classifier_gives_same_scores_on_unlabelled_corpus(
    spark, run, corpus, tmp_path, target
):
    report = run(
        "quality_training", "--source", corpus, "--model-dir", target
    ).collect()
    n_held_out = sum(
        zlib.crc32(str(doc_id).encode()) % 4 == 2
        for (doc_id,) in stored(corpus, "labels", "doc_id")
    )
    assert sum(row.n_documents for row in report) == n_held_out
    assert (
        sum(row.n_documents for row in report if row.quality == row.predicted)
        >= 0.95 * n_held_out
    )
    read_corpus(spark, corpus, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = run("quality_scores", "--source", tmp_path, "--model-dir", target)
    assert collect_as_dict(scores, "doc_id", "score") == collect_as_dict(
        jobs.quality_scores(spark, corpus), "doc_id", "score"
    )


def test_loading_classifier_raises_when_feature_layout_changed(
    spark, target, monkeypatch
):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    classifier.save(spark, classifier.fit(documents(spark, []), empty_labels), target)
    assert (
        documents(spark, ["one"])
        .select(classifier.score(classifier.load(spark, target)))
        .first()[0]
        == 0.5
    )
    monkeypatch.setattr(classifier, "_LAYOUT", "fewer words")
    with pytest.raises(ValueError, match="other features"):
        classifier.load(spark, target)


def test_applying_another_policy_reads_only_saved_ledger(spark, run, tmp_path, target):
    texts = [prose(1), prose(2).upper(), prose(3).replace(".\n", "...\n"), "short"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = [run("quality_rules", "--source", tmp_path, "--target", target)]
    results += [
        run("policy_verdicts", "--target", target, "--policy", policy)
        for policy in ("base-1", "strict-1")
    ]
    assert [
        sorted(row.doc_id for row in df.filter("kept").collect()) for df in results
    ] == [[0, 2], [0, 1, 2], [0]]
    assert all(
        "rule_ledger" in file
        for file in jobs.policy_verdicts(spark, target, "base-1").inputFiles()
    )
    with pytest.raises(ValueError, match="standard-1"):
        jobs.policy_verdicts(spark, target, "lenient")


def test_loads_url_rules_from_list_files(spark, run, tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "domains.txt").write_text(
        "# hosts\r\n\r\n  A.test  # and below\r\nb.test/ads/\r\n"
    )
    (tmp_path / "lists" / "own.txt").write_text(
        "allow\twww.a.test/docs\nblock c.test:8080\n"
    )
    page_urls = [
        "x://m.a.test",
        "x://www.a.test/docs/1",
        "x://b.test/ads/",
        "x://c.test:8080/",
        "x://b.net/",
    ]
    pages = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id long, url string"
    )
    pages.coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = run(
        "url_verdicts", "--source", tmp_path, "--rule-dir", tmp_path / "lists"
    )
    assert collect_as_dict(verdicts, "page_id", "verdict") == dict(
        enumerate(["block", "allow", "block", "block", "allow"])
    )


@pytest.mark.parametrize("line", ["deny a.test", "https://a.test/", "/ads/"])
def test_invalid_url_rule_raises(spark, tmp_path, line):
    (tmp_path / "rules.txt").write_text(line)
    with pytest.raises(Exception, match="Not a URL rule"):
        urls.read_rules(spark, f"{tmp_path}/rules.txt").collect()


def test_written_sequences_match_packing_plan(spark, run, corpus):
    sequences = collect_as_dict(
        run("training_sequences", "--source", corpus), "sequence_id", "ids"
    )
    plan = jobs.sequence_packing(spark, corpus).collect()
    assert sum(map(len, sequences.values())) == 4 * sum(chunk.length for chunk in plan)
    for chunk in plan:
        token_ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        assert (
            zlib.crc32(token_ids[chunk.offset : chunk.offset + chunk.length])
            == chunk.ids_crc32
        )
