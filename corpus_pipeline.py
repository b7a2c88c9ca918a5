"""Pipeline from raw documents to packed training sequences: rules, classifier, near-dedup, packing.

Each stage takes a session, the previous stage's output and the source of the corpus tables. Its result
is materialized as Parquet in the shared directory and read back by the next stage, so losing an executor
requires recomputing at most part of one stage. All stages except the last preserve their input columns,
and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtide.llm import classifier, jobs, rules, simhash
from claimtide.llm.tables import read_corpus
from claimtide.session import materialize_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard policy, including those with null or empty text.

    There is a minimum length but no maximum, and duplicate rows get the same verdict.
    """
    return rules.filter_by_policy(docs, rules.STANDARD)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the threshold. Null text is scored as an empty string.

    The model is trained on the labelled source documents, since rule filtering leaves very few negative
    examples in ``docs``. If the source has no valid labels, nothing is dropped.
    """
    model = jobs.train_quality_model(spark, sf_dir)
    return classifier.filter_by_quality_score(
        docs, model, jobs.QUALITY_THRESHOLD, jobs.quality_inputs()
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group (nulls last)."""
    return simhash.drop_near_duplicates(docs, jobs.NEAR_DUPLICATE_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text yields only the EOS token."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan for the remaining chunks."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
