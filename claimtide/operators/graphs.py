"""Iterative graph algorithms that traverse links between records to any depth.

Each iteration runs a few joins and materializes the result to shared storage, which truncates lineage
and limits recomputation after executor loss to part of one iteration. The number of iterations is
logarithmic in the length of the longest path.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from claimtide.operators.joins import attach
from claimtide.session import materialize_as_parquet


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find the ``root`` of each ``node`` and the number of ``steps`` to it.

    A root is a node whose parent is null or unknown. Both results are null for a node that is in
    a cycle or leads into one. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    initial = materialize_as_parquet(
        edges.select("node", col("node").alias("top"), lit(0).alias("steps"), "parent")
    )
    is_resolved = isnull("parent")
    resolved = [initial.filter(is_resolved)]
    pending = initial.filter(~is_resolved)
    while True:
        updated = materialize_as_parquet(
            _with_parent_state(
                pending, reduce(DataFrame.union, resolved, pending)
            ).select(
                "node",
                coalesce("above.top", "top").alias("top"),
                (col("steps") + coalesce(col("above.steps") + 1, lit(0))).alias(
                    "steps"
                ),
                "above.parent",
            )
        )
        # An unfinished path to a root always resolves its topmost pending node, so no progress means only cycles remain.
        if updated.filter(is_resolved).isEmpty():
            break
        resolved.append(updated.filter(is_resolved))
        pending = updated.filter(~is_resolved)
    rooted = reduce(DataFrame.union, resolved).select(
        "node", col("top").alias("root"), "steps"
    )
    return rooted.unionByName(pending.select("node"), allowMissingColumns=True)


def collect_ancestors(edges: DataFrame) -> DataFrame:
    """Collect the ``ancestors`` array for each ``node`` of a shallow hierarchy, including the node itself.

    Traversal stops at an unknown ``parent`` or a cycle. The array contains no duplicates.
    """
    state = edges.select("node", array("node").alias("ancestors"), "parent")
    while True:
        merged_ancestors = coalesce(
            array_union("ancestors", "above.ancestors"), "ancestors"
        )
        state = materialize_as_parquet(
            _with_parent_state(state, state).select(
                "node",
                merged_ancestors.alias("ancestors"),
                when(
                    size(merged_ancestors) > size("ancestors"), col("above.parent")
                ).alias("parent"),
            )
        )
        if state.filter(isnotnull("parent")).isEmpty():
            return state.drop("parent")


def _with_parent_state(nodes: DataFrame, state: DataFrame) -> DataFrame:
    """Join each node to its parent's current state, added as the struct column ``above``."""
    return attach(
        nodes,
        state.select(col("node").alias("parent"), struct("*").alias("above")),
        ["parent"],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``lowest``, the minimum node in its component, given (``node``, ``other``) edges.

    The minimum node of each component gets no row. Uses the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    so a component of any size is neither expanded into all pairs nor collected in a single task.
    """
    stars = materialize_as_parquet(_canonicalize_edges(edges))
    while not _is_star_forest(stars):
        stars = materialize_as_parquet(
            _canonicalize_edges(_small_star_step(_large_star_step(stars)))
        )
    return stars.withColumnRenamed("other", "lowest")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    arcs = _with_min_neighbour(edges.union(edges.select("other", "node")))
    return (
        arcs.filter(col("other") > col("node"))
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .select(explode(array("node", "other")), "lowest")
        .toDF("node", "other")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _with_min_neighbour(arcs: DataFrame) -> DataFrame:
    min_neighbours = arcs.groupBy("node").agg(
        least(F.min("other"), "node").alias("lowest")
    )
    return attach(arcs, min_neighbours, ["node"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("end", "node"))
    is_unconverged = bool_or(col("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
