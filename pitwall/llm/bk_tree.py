"""Burkhard-Keller trees over 64-bit fingerprints, stored in three flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pitwall.llm.arrays import (
    lookup_sorted,
    offsets_to_row_indices,
    concat_ranges,
    get_run_offsets,
)

# Edges are encoded as ``parent * _STRIDE + distance``. The stride is large enough for any radius.
_STRIDE = 128
_VISITS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per bucket. Nodes are numbered in level order, roots first.

    ``buckets`` and ``edges`` are sorted. Root ``i`` belongs to ``buckets[i]``, and ``edges[i]``
    leads to node ``len(buckets) + i``, whose whole subtree is at the edge's encoded distance from
    the parent.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build all trees at once, using the first fingerprint under each edge as its node."""
        levels = []
        nodes = []
        keys = buckets
        pending = fingerprints
        node_count = 0
        while len(pending):
            order = np.argsort(keys, kind="stable")
            keys, pending = keys[order], pending[order]
            run_offsets = get_run_offsets(keys)
            run_starts = run_offsets[:-1]
            parents = offsets_to_row_indices(run_offsets)
            levels.append(keys[run_starts])
            nodes.append(pending[run_starts])
            keys = (node_count + parents) * _STRIDE + _distances(
                pending, nodes[-1][parents]
            )
            keys = np.delete(keys, run_starts)
            pending = np.delete(pending, run_starts)
            node_count += len(run_starts)
        return cls(
            levels[0], np.concatenate(nodes), np.concatenate([*levels[1:], keys])
        )

    def search(
        self, buckets: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-bucket (probe, fingerprint) pairs within a Hamming ``radius``.

        By the triangle inequality, a probe at distance ``d`` from a node can only match in subtrees
        whose edge distance is between ``d - radius`` and ``d + radius``.
        """
        has_tree, roots = lookup_sorted(self.buckets, buckets)
        stack = [(probes[has_tree], roots)]
        while stack:
            probes, nodes = stack.pop()
            if len(nodes) > _VISITS_PER_BATCH:
                stack.append((probes[_VISITS_PER_BATCH:], nodes[_VISITS_PER_BATCH:]))
                probes = probes[:_VISITS_PER_BATCH]
                nodes = nodes[:_VISITS_PER_BATCH]
            candidates = self.fingerprints[nodes]
            distances = _distances(probes, candidates)
            yield probes[distances <= radius], candidates[distances <= radius]
            edge_keys = nodes * _STRIDE + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            counts = np.searchsorted(self.edges, edge_keys + radius, "right") - starts
            if counts.any():
                stack.append(
                    (
                        np.repeat(probes, counts),
                        len(self.buckets) + concat_ranges(starts, counts),
                    )
                )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
