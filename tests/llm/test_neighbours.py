"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from claimtide.llm import jobs, neighbours
from claimtide.llm.codebooks import Codebooks
from tests.llm.samples import stored, with_clashing_columns
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_ids, k):
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-math.fsum(vectors[query_id] * vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def build_test_index(spark, rows):
    vectors = neighbours.get_valid_vectors(
        with_clashing_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(2))
    )
    return neighbours.build_index(vectors)


def test_traversal_visits_every_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert list(codebooks.traverse(query)) == np.argsort(-centroids @ query).tolist()
    assert codebooks.cells(centroids).tolist() == list(range(codebooks.n_cells))


def test_job_meets_recall_target_and_ranks_by_exact_score(spark, sample_data):
    source = str(sample_data / "sf0.1")
    rows = stored(source, "embeddings", "vec_id", "embedding")
    vectors = dict(rows)
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = sorted(jobs.nearest_neighbours(spark, source).collect())
    assert recall(actual, expected) >= 0.9
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.2, (4000, 16)
    )
    rows = list(enumerate((points * rng.uniform(0.5, 2, (4000, 1))).tolist()))
    index = build_test_index(spark, rows)
    queries = index.entries.filter("id % 40 = 0")
    depth = neighbours.tune_search_depth(index, queries, 10, sample=50)
    actual = neighbours.search(index, queries, 10, depth)
    actual_recall = recall(
        actual.collect(), brute_force_knn(rows, range(0, 4000, 40), 10)
    )
    assert index.sizes.sum() == 4000 and depth < index.codebooks.n_cells / 4
    assert actual_recall >= 0.9 and neighbours.measure_recall(
        index, queries, actual, 10
    ) == pytest.approx(actual_recall)


def test_splits_skewed_cell_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(2).normal(size=(300, 9))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -100))
    index = build_test_index(spark, rows)
    actual = neighbours.search(
        index,
        index.entries.filter("id % 5 = 0"),
        7,
        index.codebooks.n_cells,
        task_rows=16,
    )
    assert_same_rows(actual.collect(), brute_force_knn(rows, range(-100, 200, 5), 7))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (2, [0.0, 3.0]), (3, [1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    index = build_test_index(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (3, [2.0, 0.0]),
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        neighbours.search(index, index.entries, 20, 1).collect(),
        brute_force_knn(valid_rows, range(4), 20),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_empty_result_without_queries_or_candidates(spark, tmp_path, rows):
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = jobs.nearest_neighbours(spark, str(tmp_path))
    assert actual.collect() == []
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_prunes_duplicate_vectors_without_changing_results(spark, monkeypatch):
    vector_expr = "transform(sequence(1, 8), n -> hash(if(id % 3 = 0, 0, id), n) / pow(2, if(id % 3 = 0, 30, 31)))"
    vectors = spark.range(6000, numPartitions=2).selectExpr(
        "id", f"{vector_expr} AS vector"
    )
    index = neighbours.build_index(vectors)
    queries = vectors.filter("id % 20 = 0 OR id < 30")
    assert (index.entries.count(), neighbours.contenders(index, 5).count()) == (
        6000,
        4006,
    )
    actual = sorted(neighbours.search(index, queries, 5, 40).collect())
    assert [row.id for row in actual if row.query_id == 3] == [0, 6, 9, 12, 15]
    monkeypatch.setattr(neighbours, "contenders", lambda index, _: index.entries)
    assert actual == sorted(neighbours.search(index, queries, 5, 40).collect())
