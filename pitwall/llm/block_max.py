"""Exact top-k search over sparse vectors using a block-max inverted index.

The indexed vectors are split into blocks. For each term, the index stores the postings and maximum
weight per block (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
This gives an upper bound on a query's score in a block without scanning the block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitwall.llm.arrays import (
    iter_bounded_slices,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    get_run_offsets,
)

_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Term IDs and their positive weights in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseVectors:
        """Return the vectors at the given row indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseVectors(
            lengths_to_offsets(lengths), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """Block-max inverted index. Pruning is most effective when similar vectors are adjacent.

    Only non-empty (term, block) cells are stored, so index size scales with the number of postings.
    """

    def __init__(
        self, vectors: SparseVectors, term_count: int, block_rows: int = 128
    ) -> None:
        self._block_rows = block_rows
        self._blocks = len(vectors) // block_rows + 1
        block, row_in_block = np.divmod(
            offsets_to_row_indices(vectors.offsets), block_rows
        )
        cell_keys = vectors.terms.astype(np.int64) * self._blocks + block
        order = np.argsort(cell_keys, kind="stable")
        self._rows = row_in_block[order].astype(np.int16)
        self._weights = vectors.weights[order]
        self._offsets = get_run_offsets(cell_keys[order])
        self._cells = cell_keys[order[self._offsets[:-1]]]
        self._maxima = np.maximum.reduceat(self._weights, self._offsets[:-1])
        self._term_cells = np.searchsorted(
            self._cells, np.arange(term_count + 1) * self._blocks
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores, ordered by descending inner product.

        Rows that share no term with the query are excluded, and results are padded with row -1 and
        score 0. Ties are broken by the higher block upper bound, then by the lower row index.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        non_empty_indices = np.flatnonzero(np.diff(queries.offsets))
        cell_counts = np.diff(queries.offsets)[non_empty_indices] * max(
            self._blocks, self._block_rows
        )
        for batch_slice in iter_bounded_slices(cell_counts, _CELLS_PER_BATCH):
            indices = non_empty_indices[batch_slice]
            rows[indices], scores[indices] = self._search(queries.take(indices), k)
        return rows, scores

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's blocks by descending upper bound until none can improve its top k."""
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        bounds = self._bounds(queries)
        active = np.arange(len(queries))
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            active = active[bounds[active, blocks[active]] > scores[active, -1]]
            if not len(active):
                break
            new_rows = blocks[active, None] * self._block_rows + np.arange(
                self._block_rows
            )
            new_scores = self._score_blocks(queries.take(active), blocks[active])
            merged_scores = np.hstack([scores[active], new_scores])
            top_k = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
            scores[active] = np.take_along_axis(merged_scores, top_k, axis=1)
            rows[active] = np.take_along_axis(
                np.hstack([rows[active], new_rows]), top_k, axis=1
            )
        return rows, scores

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        starts = self._term_cells[queries.terms]
        counts = self._term_cells[queries.terms + 1] - starts
        cell_indices = concat_ranges(starts, counts)
        shifts = (
            offsets_to_row_indices(queries.offsets) - queries.terms
        ) * self._blocks
        output_indices = self._cells[cell_indices] + np.repeat(shifts, counts)
        products = np.repeat(queries.weights, counts) * self._maxima[cell_indices]
        bounds = np.bincount(
            output_indices, products, minlength=len(queries) * self._blocks
        )
        return bounds.reshape(len(queries), self._blocks)

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with the rows of one block, using its postings."""
        query_indices = offsets_to_row_indices(queries.offsets)
        cell_keys = (
            queries.terms.astype(np.int64) * self._blocks + blocks[query_indices]
        )
        found, cell_indices = lookup_sorted(self._cells, cell_keys)
        counts = self._offsets[cell_indices + 1] - self._offsets[cell_indices]
        postings = concat_ranges(self._offsets[cell_indices], counts)
        output_indices = (
            np.repeat(query_indices[found] * self._block_rows, counts)
            + self._rows[postings]
        )
        products = np.repeat(queries.weights[found], counts) * self._weights[postings]
        scores = np.bincount(
            output_indices, products, minlength=len(queries) * self._block_rows
        )
        return scores.reshape(len(queries), self._block_rows)
