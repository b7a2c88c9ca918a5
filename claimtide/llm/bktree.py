"""Array-backed BK-trees over 64-bit fingerprints, with construction and search vectorized across trees."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from claimtide.llm.batches import expand_ranges

# An edge is encoded as parent index * _EDGES_PER_NODE + Hamming distance (0 to 64).
_EDGES_PER_NODE = 65

# Batch size for (query, node) visits. Bounds memory use without affecting the result.
_VISITS_PER_STEP = 2**16


@dataclass(frozen=True)
class Forest:
    """One BK-tree per bucket. Child nodes are keyed by their Hamming distance to the parent.

    Attributes:
        buckets: Each node's bucket, in ascending order. The first node of a bucket is its root.
        fingerprints: Each node's fingerprint.
        edges: Each node's encoded incoming edge (parent and distance); -1 for a root.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build all trees level by level. When nodes map to the same unused edge, the first becomes the child."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        edges = np.full(len(order), -1)
        nodes = np.arange(len(order))
        parents = np.searchsorted(buckets, buckets)
        while (is_unplaced := nodes != parents).any():
            nodes = nodes[is_unplaced]
            parents = parents[is_unplaced]
            edges[nodes] = parents * _EDGES_PER_NODE + hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            _, first_indices, inverse = np.unique(
                edges[nodes], return_index=True, return_inverse=True
            )
            parents = nodes[first_indices][inverse]
        return cls(buckets, fingerprints, edges)

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices for all nodes in a query's bucket within ``radius`` of it.

        For a node at distance d, the triangle inequality prunes all edges outside [d - radius, d + radius].
        """
        children = np.argsort(self.edges)
        edges = self.edges[children]
        query_ids = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(query_ids, np.searchsorted(self.buckets, buckets[query_ids]))]
        while stack:
            query_ids, nodes = stack.pop()
            distances = hamming_distance(queries[query_ids], self.fingerprints[nodes])
            yield query_ids[distances <= radius], nodes[distances <= radius]
            edge_starts = np.searchsorted(
                edges, nodes * _EDGES_PER_NODE + np.maximum(distances - radius, 0)
            )
            edge_stops = np.searchsorted(
                edges,
                nodes * _EDGES_PER_NODE + np.minimum(distances + radius, 64),
                "right",
            )
            visit_indices, edge_indices = expand_ranges(edge_starts, edge_stops)
            for start in range(0, len(visit_indices), _VISITS_PER_STEP):
                batch = slice(start, start + _VISITS_PER_STEP)
                stack.append(
                    (query_ids[visit_indices[batch]], children[edge_indices[batch]])
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
