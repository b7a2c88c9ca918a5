"""Test the factorization machine against explicit pairwise sums, and the classifier's held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from claimtide.llm import classifier, jobs
from claimtide.llm.factorization import Machine, SparseRows
from claimtide.llm.tables import read_corpus
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import collect_as_dict

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def small_machine():
    rng = np.random.default_rng(0)
    rows = SparseRows(
        np.array([0, 4, 5, 8]), np.array([0, 1, 3, 5, 2, 1, 2, 4]), rng.normal(size=8)
    )
    return (
        Machine(rng.normal(size=1), rng.normal(size=6), rng.normal(size=(3, 6))),
        rows,
    )


def test_linear_time_logits_match_pairwise_sum(small_machine):
    model, rows = small_machine
    for row_index, logit in enumerate(model.logits(rows)[0]):
        row = rows.take(np.array([row_index]))
        terms = list(zip(row.features, row.values))
        pairwise_sum = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(terms, 2)
        )
        assert logit == pytest.approx(
            model.bias[0] + sum(model.weights[i] * x for i, x in terms) + pairwise_sum
        )


def test_gradients_match_finite_differences(small_machine):
    (model, rows), labels = small_machine, np.array([1.0, 0.0, 0.5])
    loss, gradients = model.gradients(rows, labels, 0)
    for params, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-7
            assert (model.gradients(rows, labels, 0)[0] - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            params[index] -= 1e-7


def test_learns_word_metadata_interaction(spark):
    rows = [
        (n, f"the {('forum', 'shop')[n % 2]} page", ("feed", None)[n // 2 % 2])
        for n in range(200)
    ]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, channel string").coalesce(1)
    labels = {n: (n + n // 2) % 2 for n in range(200)}
    inputs = classifier.FeatureInputs(metadata=[col("channel")])
    model = classifier.fit(
        docs,
        spark.createDataFrame(list(labels.items()), LABEL_SCHEMA),
        inputs,
        max_examples=100,
    )
    filtered_rows = classifier.filter_by_quality_score(
        docs, model, 0.7, inputs
    ).collect()
    assert model.n_examples == 100
    assert [row.doc_id for row in filtered_rows] == [
        n for n, label in labels.items() if label
    ]


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    source = str(sample_data / "sf0.1")
    predictions = collect_as_dict(
        jobs.quality_scores(spark, source), "doc_id", "held_out", "score", "predicted"
    )
    assert len(predictions) == len(stored(source, "documents", "doc_id"))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    correct = [
        predictions[key][2] == label
        for key, label in stored(source, "labels", "doc_id", "quality")
        if predictions[key][0]
    ]
    assert np.mean(correct) >= 0.98


def test_clean_text_much_longer_than_training_examples_scores_high(spark, corpus):
    labels = dict(stored(corpus, "labels", "doc_id", "quality"))
    rows = stored(corpus, "documents", "doc_id", "lang", "text")
    long_text = "\n".join(
        dict.fromkeys(
            text
            for doc_id, lang, text in rows
            if labels.get(doc_id) == 1 and lang == "en"
        )
    )
    model = jobs.train_quality_model(spark, corpus)
    assert (
        documents(spark, [long_text])
        .select(classifier.score(model, jobs.quality_inputs()))
        .first()[0]
        > 0.9
    )


def test_scores_ignore_held_out_labels_language_source_and_partitioning(
    spark, corpus, tmp_path
):
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    read_corpus(spark, corpus, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_docs = read_corpus(spark, corpus, "documents").select("doc_id", "text")
    text_only_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_as_dict(jobs.quality_scores(spark, source), "doc_id", "score")
        for source in (corpus, str(tmp_path))
    )
    assert before == after


def test_fits_and_scores_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)]),
        (None, "one"),
        (4, "one"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (13, 1),
        (None, 0),
        (99, 1),
    ]
    model = classifier.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row[0] for row in docs.select(classifier.score(model)).collect()]
    assert model.n_examples == 4 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 < scores[4] == scores[-1] == scores[-2]
    filtered_docs = classifier.filter_by_quality_score(docs, model, 0.7)
    assert filtered_docs.collect() == [
        row for row, score in zip(docs.collect(), scores) if score >= 0.7
    ]


def test_empty_or_all_positive_training_set_keeps_all_documents(spark):
    docs = documents(spark, map(prose, range(6)))
    labels = spark.createDataFrame([(0, 1), (1, 1)], LABEL_SCHEMA)
    untrained_model = classifier.fit(docs.limit(0), labels)
    assert {
        row[0] for row in docs.select(classifier.score(untrained_model)).collect()
    } == {0.5}
    for model in (untrained_model, classifier.fit(docs, labels)):
        assert classifier.filter_by_quality_score(docs, model, 0.7).count() == 6
