"""Tests for the corpus pipeline stages, individually and end to end."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from claimtide.llm import jobs
from claimtide.llm.tables import read_corpus
from claimtide.session import materialize_as_parquet
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
)


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic adverts that pass the quality rules; only their labels identify them as low quality.
    adverts = [
        prose(n, 60)
        + " ".join(f"buy{suffix} now{suffix} {n}" for suffix in "abcdefghijkl")
        for n in range(100, 140)
    ]
    clean_texts = [prose(n, 96) for n in range(40)]
    texts = [
        *clean_texts,
        *adverts,
        "too short",
        prose(50).upper(),
        clean_texts[3],
        clean_texts[4].lower(),
        prose(60, 3000),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [*((n, int(n < 40)) for n in range(0, 80, 2)), (84, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_doc_ids(corpus_pipeline.run(spark, str(tmp_path))) == {
        *range(40),
        84,
    }


def test_stages_match_standalone_jobs_and_preserve_schema(spark, corpus):
    docs_df = source_df = read_corpus(spark, corpus, "documents")
    passing_ids = collect_doc_ids(jobs.quality_rules(spark, corpus).filter("kept"))
    high_quality_ids = passing_ids & collect_doc_ids(
        jobs.quality_scores(spark, corpus).filter("predicted = 1")
    )
    components = (
        jobs.simhash_duplicates(spark, corpus)
        .filter(col("doc_id").isin(high_quality_ids))
        .groupBy("component_id")
    )
    deduped_ids = collect_doc_ids(components.agg(F.min("doc_id").alias("doc_id")))
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        (passing_ids, high_quality_ids, deduped_ids, deduped_ids),
        strict=True,
    ):
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.exceptAll(source_df).isEmpty()
        )
        docs_df = materialize_as_parquet(stage(spark, docs_df, corpus))
        assert collect_doc_ids(docs_df) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (50, prose(2)),
        (50, prose(2)),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    result_df = materialize_as_parquet(stage(spark, docs_df, corpus))
    assert collect_doc_ids(result_df) <= collect_doc_ids(docs_df)
    assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    assert (
        stage(spark, materialize_as_parquet(docs_df.limit(0)), corpus).collect() == []
    )
