"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and contiguous ranges of cells form shards. A query probes cells
nearest first and is routed to the shards that contain them, where only the entries of those cells are
reranked on their original vectors. The search depth is tuned empirically: brute-force search on a
sample of the queries provides the ground truth, and the depth is chosen to reach the target recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    zeroifnull,
)

from claimtide.llm.batches import map_batches, configure_workers
from claimtide.llm.codebooks import Codebooks
from claimtide.llm.groups import GroupSplit
from claimtide.llm.sampling import bounded_sample
from claimtide.operators.versions import first_row_per_key, top_n_per_key
from claimtide.session import materialize_as_parquet
from claimtide.sources.storage import empty_dataframe

# Maximum centroids per vector half. Caps the cell count, and so the broadcast array of cell sizes, at 2**20.
_MAX_CENTROIDS = 2**10
_ENTRIES_PER_CELL = 16
_SCORES_PER_BATCH = 2**22

# Cells over N times the mean size are checked for duplicate vectors. At most one in N cells can qualify.
_NEAR_TIE_THRESHOLD = 64

_PROBE_SCHEMA = "query_id long, vector array<double>, shard long, cells array<int>"
_CANDIDATE_SCHEMA = "query_id long, id long, score double, cell long"
_EMPTY_CANDIDATES = pa.schema(
    {"query_id": "int64", "id": "int64", "score": "double", "cell": "int64"}
).empty_table()


def get_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and double-precision ``vector`` of the rows that are valid for search.

    Drops rows with a null key or a vector that is null, empty, all zeros or has a null or non-finite
    component. Deduplicates by key, keeping the smallest vector. Other columns are ignored.
    """
    vectors = df.select(
        col(key).cast("bigint").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return first_row_per_key(valid_vectors, ["id"], [col("vector")])


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialized ``entries`` (``id``, ``vector``, ``cell``), codebooks and cell ``sizes``."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray
    dimension: int

    def fitting(self, queries: DataFrame) -> DataFrame:
        """Return the queries whose dimension matches the index."""
        return queries.select("id", "vector").filter(size("vector") == self.dimension)


def build_index(vectors: DataFrame, max_training_rows: int = 2**15) -> MultiIndex:
    """Index the vectors from :func:`get_valid_vectors` that have the most common dimension (the smaller on a tie).

    Only codebook training uses a sample, of at most ``max_training_rows``. Empty input gives an empty index.
    """
    dimension_counts = vectors.groupBy(size("vector").alias("dimension")).count()
    dimension, n_entries = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (0, 0)
    vectors = vectors.select("id", "vector").filter(size("vector") == dimension)
    sample = (
        _to_matrix(bounded_sample(vectors, "id", max_training_rows).toArrow())
        if n_entries
        else np.zeros((1, 0))
    )
    codebooks = Codebooks.fit(
        sample, min(_MAX_CENTROIDS, math.isqrt(n_entries // _ENTRIES_PER_CELL) + 1)
    )
    cell = map_batches(
        "vector",
        lambda batch: pa.array(
            codebooks.cells(_to_matrix(pa.table({"vector": batch})))
        ),
        "long",
    )
    entries = materialize_as_parquet(vectors.withColumn("cell", cell))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.n_cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, sizes, dimension)


def tune_search_depth(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    sample: int = 256,
) -> int:
    """Return the number of cells to probe for recall@k to reach ``target_recall``.

    Recall is measured on at most ``sample`` queries, against brute-force search over all entries.
    """
    sampled_queries = bounded_sample(index.fitting(queries), "id", sample).toArrow()
    ground_truth = (
        _find_exact_neighbours(index, sampled_queries, k)
        .groupBy("query_id")
        .agg(collect_list("cell"))
        .collect()
    )
    vectors_by_id = dict(
        zip(sampled_queries["id"].to_pylist(), sampled_queries["vector"].to_numpy())
    )
    depths = []
    for query_id, cells in ground_truth:
        traversal = enumerate(index.codebooks.traverse(vectors_by_id[query_id]), 1)
        n_expected = len(depths) + len(cells)
        while len(depths) < n_expected:
            depth, cell = next(traversal)
            depths += [depth] * cells.count(cell)
    return int(np.quantile(depths, target_recall, method="higher")) if depths else 1


def search(
    index: MultiIndex, queries: DataFrame, k: int, depth: int, task_rows: int = 2**13
) -> DataFrame:
    """Find the ``k`` nearest entries in the ``depth`` nearest cells of each query from :func:`get_valid_vectors`.

    Returns ``query_id``, a 1-based ``rank``, the entry's ``id`` and the exact inner product as ``score``.
    Ties go to the smaller id, and self-matches are excluded. Probing continues past ``depth`` until a
    query has ``k`` candidates, so it gets fewer only if the index is exhausted. An empty index or a
    dimension mismatch gives no rows. Cells are scanned in full: a shard with more than twice
    ``task_rows`` entries or more than ``task_rows`` queries is split across several tasks.
    """
    configure_workers(queries.sparkSession)
    cells_per_shard = math.ceil(
        index.codebooks.n_cells * task_rows / max(index.sizes.sum(), 1)
    )
    entries = contenders(index, k).withColumn(
        "shard", floor(col("cell") / cells_per_shard)
    )
    probes = materialize_as_parquet(
        _build_probes(index, queries, k, depth, cells_per_shard)
    )

    entry_split = GroupSplit(entries, "shard", 2 * task_rows)
    query_split = GroupSplit(probes, "shard", task_rows)
    entries, probes = (
        df.drop("parts").withColumnRenamed("part", "entry_part")
        for df in (entry_split.deal(entries, col("id")), entry_split.repeat(probes))
    )
    group_keys = ["shard", "entry_part", "part"]
    cogrouped = (
        query_split.repeat(entries)
        .groupBy(*group_keys)
        .cogroup(query_split.deal(probes, col("query_id")).groupBy(*group_keys))
    )
    candidates = cogrouped.applyInArrow(
        lambda shard_entries, shard_probes: _rerank(shard_entries, shard_probes, k),
        _CANDIDATE_SCHEMA,
    )
    return _rank_candidates(candidates, k).select("query_id", "rank", "id", "score")


def contenders(index: MultiIndex, k: int) -> DataFrame:
    """Return the entries, pruning duplicate vectors in oversized cells that cannot be in any query's top ``k``.

    Identical vectors tie and ties go to the smaller id, so only the ``k + 1`` lowest ids per vector are
    needed; the extra one allows for the excluded self-match. Pruning leaves the results unchanged and
    avoids all-pairs scoring within a large group of duplicates.
    """
    oversized_cells = np.flatnonzero(
        index.sizes > _NEAR_TIE_THRESHOLD * index.sizes.mean()
    ).tolist()
    if not oversized_cells:
        return index.entries
    is_oversized = col("cell").isin(oversized_cells)
    retained_entries = top_n_per_key(
        index.entries.filter(is_oversized),
        ["cell", "vector"],
        [col("id")],
        k + 1,
        "copy",
    )
    return index.entries.filter(~is_oversized).unionByName(
        materialize_as_parquet(retained_entries.drop("copy"))
    )


def measure_recall(
    index: MultiIndex, queries: DataFrame, results: DataFrame, k: int, sample: int = 256
) -> float:
    """Return the recall@k of ``results`` on an independent query sample, or 1 if there are no true neighbours."""
    ground_truth = _find_exact_neighbours(
        index, bounded_sample(index.fitting(queries), "id", sample, seed=1).toArrow(), k
    )
    hits = ground_truth.join(
        results.select("query_id", "id", lit(1).alias("hit")),
        ["query_id", "id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _build_probes(
    index: MultiIndex, queries: DataFrame, k: int, depth: int, cells_per_shard: int
) -> DataFrame:
    """Return one row per query and shard, listing the non-empty cells to probe in that shard."""
    index_broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.codebooks, index.sizes)
    )

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = index_broadcast.value[0]
        sizes = index_broadcast.value[1].tolist()
        for batch in batches:
            for query_id, vector in zip(
                batch["id"].to_pylist(), _to_matrix(pa.table(batch))
            ):
                cells, n_candidates = [], 0
                for n_visited, cell in enumerate(codebooks.traverse(vector)):
                    if n_visited >= depth and n_candidates > k:
                        break
                    if sizes[cell]:
                        cells.append(cell)
                        n_candidates += sizes[cell]
                if cells:
                    yield _group_cells_by_shard(
                        query_id, vector, np.sort(cells), cells_per_shard
                    )

    return index.fitting(queries).mapInArrow(generate_probes, _PROBE_SCHEMA)


def _group_cells_by_shard(
    query_id: int, vector: np.ndarray, cells: np.ndarray, cells_per_shard: int
) -> pa.RecordBatch:
    shards, starts = np.unique(cells // cells_per_shard, return_index=True)
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(cells)), cells.astype(np.int32)
    )
    query_columns = {
        "query_id": [query_id] * len(shards),
        "vector": [vector] * len(shards),
    }
    return pa.record_batch(query_columns | {"shard": shards, "cells": cell_lists})


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells, scoring each cell once per query batch."""
    if not entries.num_rows:
        return _EMPTY_CANDIDATES
    entries = entries.sort_by("cell")
    results = [_EMPTY_CANDIDATES]
    vectors = _to_matrix(entries)
    entry_cells = entries["cell"].to_numpy()
    batch_size = max(1, _SCORES_PER_BATCH // len(entries))
    for start in range(0, len(probes), batch_size):
        batch = probes.slice(start, batch_size)
        queries = _to_matrix(batch)
        probed_cells = batch["cells"].combine_chunks()
        order = np.argsort(probed_cells.flatten().to_numpy(), kind="stable")
        cells, cell_starts = np.unique(
            probed_cells.flatten().to_numpy()[order], return_index=True
        )
        queries_by_cell = np.split(
            probed_cells.value_parent_indices().to_numpy()[order], cell_starts[1:]
        )
        scores = np.full((len(batch), len(entries)), -np.inf)
        for query_idx, low, high in zip(
            queries_by_cell,
            *(np.searchsorted(entry_cells, cells, side) for side in ("left", "right"))
        ):
            scores[query_idx, low:high] = queries[query_idx] @ vectors[low:high].T
        results.append(
            _select_top_k(scores, batch["query_id"].to_numpy(), queries, entries, k)
        )
    return pa.concat_tables(results)


def _find_exact_neighbours(
    index: MultiIndex, sampled_queries: pa.Table, k: int
) -> DataFrame:
    """Run brute-force search for a bounded table of queries over all entries, one batch at a time."""
    spark = index.entries.sparkSession
    if not sampled_queries.num_rows:
        return empty_dataframe(spark, _CANDIDATE_SCHEMA)
    queries_broadcast = spark.sparkContext.broadcast(
        (sampled_queries["id"].to_numpy(), _to_matrix(sampled_queries))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = queries_broadcast.value
        for entries in map(pa.table, batches):
            yield from _select_top_k(
                queries @ _to_matrix(entries).T, query_ids, queries, entries, k
            ).to_batches()

    return _rank_candidates(
        index.entries.mapInArrow(score_batches, _CANDIDATE_SCHEMA), k
    )


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table,
    k: int,
) -> pa.Table:
    """Return the ``k`` highest-scoring entries for each query, excluding self-matches.

    Rounding error in a matrix product varies by position, so identical vectors can get different scores.
    Scores above or within tolerance of the k-th are recomputed component by component before ranking.
    """
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries)
    scores[query_ids[:, None] == ids] = -np.inf
    kth_scores = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    tolerance = (
        2.0**-50
        * queries.shape[1]
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max()
    )
    query_idx, entry_idx = np.nonzero(
        (scores >= (kth_scores - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = sum(
        query[query_idx] * vector[entry_idx]
        for query, vector in zip(queries.T, vectors.T)
    )
    order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = (
        query_ids[query_idx[order]],
        ids[entry_idx[order]],
        exact_scores[order],
        entries["cell"].to_numpy()[entry_idx[order]],
    )
    return pa.table(list(columns), schema=_EMPTY_CANDIDATES.schema)


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["query_id"], [desc("score"), col("id")], k, "rank"
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
