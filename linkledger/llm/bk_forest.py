"""Array-backed BK-trees over 64-bit fingerprints, with vectorized level-by-level traversal.

In a BK-tree (Burkhard and Keller, 1973), each edge is labeled with the Hamming distance between parent and child,
and every node in the child's subtree is at that same distance from the parent. By the triangle inequality, a probe
at distance ``d`` from a node can have neighbours within ``radius`` only in the subtrees under edges
``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Edge keys are ``parent * _EDGE_KEY_STRIDE + distance``. The stride leaves room to add any radius to a distance.
_EDGE_KEY_STRIDE = 256
# Limits memory use: in the worst case, each probe in a batch visits every node of a level.
_PROBE_BATCH_SIZE = 512


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and the first node in each bucket is its root."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Bulk-insert fingerprints. The first node on each new edge becomes the child; the rest descend into it."""
    order = np.lexsort((fingerprints, buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    roots = np.searchsorted(buckets, buckets)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    edge_to = np.full(len(roots), -1)
    while len(pending):
        edges = parents * _EDGE_KEY_STRIDE + _hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        edge_to[pending[first_idx]] = unique_edges
        parents = pending[first_idx][inverse_idx]
        pending, parents = pending[pending != parents], parents[pending != parents]
    children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
    return BKForest(buckets, fingerprints, edge_to[children], children)


def find_neighbours(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for same-bucket pairs within Hamming distance ``radius``."""
    eligible_probes = np.flatnonzero(np.isin(buckets, forest.buckets))
    for start in range(0, len(eligible_probes), _PROBE_BATCH_SIZE):
        probes = eligible_probes[start : start + _PROBE_BATCH_SIZE]
        nodes = np.searchsorted(forest.buckets, buckets[probes])
        while len(probes):
            distance = _hamming_distance(
                fingerprints[probes], forest.fingerprints[nodes]
            )
            yield probes[distance <= radius], nodes[distance <= radius]
            low = np.searchsorted(
                forest.edges, nodes * _EDGE_KEY_STRIDE + distance - radius
            )
            counts = (
                np.searchsorted(
                    forest.edges,
                    nodes * _EDGE_KEY_STRIDE + distance + radius,
                    side="right",
                )
                - low
            )
            edge_idx = np.repeat(low - counts.cumsum() + counts, counts) + np.arange(
                counts.sum()
            )
            probes = np.repeat(probes, counts)
            nodes = forest.children[edge_idx]


def find_spanning_edges(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of :func:`find_neighbours`."""
    values, value_idx = np.unique(
        np.concatenate([fingerprints, forest.fingerprints]), return_inverse=True
    )
    parent = np.arange(len(values))
    for probes, nodes in find_neighbours(forest, buckets, fingerprints, radius):
        left = parent[value_idx[probes]]
        right = parent[value_idx[len(fingerprints) + nodes]]
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(values))
    return values[is_non_root], values[parent[is_non_root]]
