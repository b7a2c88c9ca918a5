"""Test the generic operators against brute-force results on skewed inputs where one key has a third of the rows."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from claimtide.operators import graphs, intervals, joins, scans
from claimtide.operators.medians import exact_medians
from claimtide.operators.versions import top_n_per_key
from tests.support import assert_same_rows, collect_as_dict, session_conf


def skewed_key(rng):
    return 0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, 12)])


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


def largest_task_share(df, *columns):
    """Return the fraction of rows processed by the largest task in the final stage when computing ``columns``."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*"), *map(F.max, columns))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.fixture(params=["no group hot", "one group hot", "most groups hot"])
def any_path(request, spark):
    threshold = {
        "no group hot": "100000",
        "one group hot": "50",
        "most groups hot": "2",
    }[request.param]
    with session_conf(spark, {scans.HOT_KEY_THRESHOLD_CONF: threshold}):
        yield


def test_scan_results_match_with_and_without_hot_key_splitting(spark, any_path):
    rng = random.Random(1)
    rows = [
        (skewed_key(rng), seq, rng.choice([None, None, *range(-3, 4)]))
        for seq in range(240)
    ]
    expected = []
    for key, seq, value in rows:
        group = [(s, v) for k, s, v in rows if k == key]
        index = group.index((seq, value))
        all_values, cumulative, preceding = (
            [v for _, v in group[:end] if v is not None]
            for end in (None, index + 1, index)
        )
        sums = sum(cumulative) if cumulative else None, (
            sum(all_values) if all_values else None
        )
        adjacent_rows = group[index - 1] if index else None, (
            group[index + 1] if index + 1 < len(group) else None
        )
        last_non_null = cumulative[-1] if cumulative else None
        expected.append(
            (
                key,
                seq,
                value,
                index + 1,
                *sums,
                max(preceding, default=None),
                last_non_null,
                *adjacent_rows,
            )
        )
    rng.shuffle(rows)
    result_df = scans.scan_groups(
        spark.createDataFrame(rows, "key int, at int, value int"),
        ["key"],
        ["at"],
        place=scans.row_number(),
        so_far=scans.running_sum("value"),
        whole=scans.group_sum("value"),
        earlier=scans.preceding_max("value"),
        last=scans.last_non_null("value"),
        before=scans.previous_row("at", "value"),
        after=scans.next_row("at", "value"),
    )
    assert_same_rows(result_df.collect(), expected)


def test_global_rank_assigns_same_rank_to_ties(spark):
    values = [value % 17 for value in range(100)]
    ranked_df = scans.scan_global(
        spark.createDataFrame(values, "int"), [desc("value")], rank=scans.rank()
    )
    assert_same_rows(
        ranked_df.collect(),
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


def test_scan_distributes_hot_key_across_tasks(spark):
    df = spark.range(60_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    with session_conf(
        spark,
        {
            scans.HOT_KEY_THRESHOLD_CONF: "5000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        scanned_df = scans.scan_groups(
            df, ["key"], ["id"], so_far=scans.running_sum("id")
        )
        assert largest_task_share(scanned_df, "so_far") < 0.15


def test_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(0, 120_000, 1, 16).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    lookup_df = df.groupBy("key").agg(F.count("*").alias("size"))
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_conf(spark, large_input_conf):
        assert (
            largest_task_share(joins.attach(df, lookup_df, ["key"]), "id", "size") < 0.2
        )


def test_group_aggregates_treat_null_as_a_key(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 4)], "key int, value int")
    assert collect_as_dict(
        joins.with_group_aggregates(df, ["key"], total=F.sum("value")), "value", "total"
    ) == {1: 3, 2: 3, 4: 4}
    assert collect_as_dict(
        joins.with_group_aggregates(df, [], total=F.sum("value")), "value", "total"
    ) == {1: 7, 2: 7, 4: 7}


def test_one_to_many_join_flags_each_left_row_once(spark):
    details_df = spark.createDataFrame(
        [(1, None), (1, "b"), (9, "c")], "id long, kind string"
    )
    result_df = joins.join_one_to_many(spark.range(2), details_df, "id", "kind")
    assert_same_rows(
        result_df.collect(),
        [(0, None, False, True), (1, None, True, True), (1, "b", True, False)],
    )


def test_top_n_per_key_limits_and_numbers_rows(spark):
    top_df = top_n_per_key(
        spark.range(5).withColumn("key", col("id") < 4),
        ["key"],
        [desc("id")],
        2,
        "place",
    )
    assert collect_as_dict(top_df, "id", "place") == {4: 1, 3: 1, 2: 2}


def test_asof_join_matches_nearest_event_in_each_direction(spark):
    rng = random.Random(2)
    events = sorted({(skewed_key(rng) or 0, day(rng.randrange(30))) for _ in range(60)})
    rows = [(skewed_key(rng), day(rng.randrange(30))) for _ in range(90)]
    result_df = joins.asof_join(
        spark.createDataFrame(rows, "key int, day date"),
        col("day"),
        spark.createDataFrame(events, "key int, happened date"),
        "happened",
        ["key"],
    )
    expected = [
        (
            key,
            as_of,
            max((d for k, d in events if k == key and d < as_of), default=None),
            min((d for k, d in events if k == key and d >= as_of), default=None),
        )
        for key, as_of in rows
    ]
    assert_same_rows(
        result_df.select("key", "day", "before.happened", "after.happened").collect(),
        expected,
    )


def test_medians_are_exact(spark, any_path):
    rng = random.Random(3)
    values = [
        (skewed_key(rng), Decimal(rng.randrange(-50, 500)) / 100) for _ in range(300)
    ]
    frequencies = [(*pair, count) for pair, count in Counter(values).items()]
    df = spark.createDataFrame(frequencies, "key int, value decimal(12,2), count long")
    expected = {
        key: statistics.median(v for k, v in values if k == key) for key, _ in values
    }
    assert (
        collect_as_dict(exact_medians(df, ["key"], "value", "median"), "key", "median")
        == expected
    )


def test_merge_intervals_handles_short_gaps_and_nested_intervals(spark):
    ranges = [(0, 20), (2, 3), (0, 1), (23, 25), (29, 29), (29, 29)]
    df = spark.createDataFrame(
        [(1, day(a), day(b)) for a, b in ranges],
        "key int, first_day date, last_day date",
    )
    merged_df = intervals.merge_intervals(df, ["key"], max_gap_days=2)
    assert_same_rows(
        merged_df.collect(),
        [(1, 1, day(0), day(25), 4, None), (1, 2, day(29), day(29), 2, 3)],
    )


def test_fill_gaps_forward_fills_levels_and_zero_fills_flows(spark):
    df = spark.createDataFrame(
        [(1, 0, 5, 5), (1, 2, 1, 6), (1, 9, 1, 7)],
        "key int, step int, flow int, level int",
    )
    filled_df = intervals.fill_gaps(df, ["key"], "step", lit(3), flows=["flow"])
    assert_same_rows(
        filled_df.collect(), [(1, 0, 5, 5), (1, 1, 0, 5), (1, 2, 1, 6), (1, 3, 0, 6)]
    )


@pytest.fixture(scope="module")
def parents():
    chain = {node: node - 1 for node in range(1, 35)}
    star = dict.fromkeys(range(100, 130), 3)
    cycles = {200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}
    return {0: None, 300: 999, 301: 300, **chain, **star, **cycles}


def walk_ancestors(parents, node):
    """Return the path from ``node`` through its ancestors, and whether it ends at a root rather than a cycle."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node not in parents


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark, parents):
    roots_df = graphs.find_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    traversals = {node: walk_ancestors(parents, node) for node in parents}
    expected = {
        node: (path[-1], len(path) - 1) if has_root else (None, None)
        for node, (path, has_root) in traversals.items()
    }
    assert collect_as_dict(roots_df, "node", "root", "steps") == expected


def test_collect_ancestors_has_no_duplicates_even_with_cycles(spark, parents):
    ancestors_df = graphs.collect_ancestors(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    assert collect_as_dict(ancestors_df, "node", "ancestors") == {
        node: walk_ancestors(parents, node)[0] for node in parents
    }


def test_connected_components_handles_permuted_chains_and_stars(spark):
    rng = random.Random(4)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert collect_as_dict(components_df, "node", "lowest") == {
        node: label for node, label in labels.items() if node != label
    }
