"""Learned binary codes, and multi-index hashing over them.

The rotations come from iterative quantisation (Gong and Lazebnik, 2011) and the index from Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

import math

import numpy as np

from pitwall.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16
_FIT_ITERATIONS = 20
_UNVISITED = np.iinfo(np.uint16).max


def learn_rotation(sample: np.ndarray, num_bits: int) -> np.ndarray:
    """Fit a projection matrix such that the signs of a projected vector give its binary code.

    Concatenates enough rotations to cover ``num_bits``. Each is initialised randomly and refined
    iteratively to minimise the quantisation error of the normalised, centred sample.
    """
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centred = unit_vectors - unit_vectors.sum(axis=0) / max(len(sample), 1)
    dimensions = sample.shape[1]
    rng, rotations = np.random.default_rng(0), []
    for _ in range(math.ceil(num_bits / dimensions)):
        rotation = np.linalg.qr(
            rng.normal(size=(dimensions, min(num_bits, dimensions)))
        )[0]
        for _ in range(_FIT_ITERATIONS):
            # Adding the current rotation preserves it in directions the sample does not span.
            cross_covariance = centred.T @ np.sign(centred @ rotation) + rotation
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)[:, :num_bits]


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return each vector's binary code as a row of 64-bit words."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64)


class MultiIndex:
    """Index with one lookup table per 16-bit code substring, mapping its values to rows."""

    def __init__(self, codes: np.ndarray) -> None:
        self.tables = [
            _SubstringTable(codes, substrings) for substrings in codes.view(np.uint16).T
        ]
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self.flips = [
            np.flatnonzero(popcounts == num_bits)
            for num_bits in range(SUBSTRING_BITS + 1)
        ]


class HammingBall:
    """Incremental search for the indexed rows within a growing ``radius`` of a query code."""

    def __init__(self, index: MultiIndex, code: np.ndarray) -> None:
        self.radius = -1
        self._index, self._code = index, code
        self._distances = np.full(len(index.tables[0].rows), _UNVISITED, np.uint16)

    def widen(self, radius: int) -> np.ndarray:
        """Expand the search to ``radius`` and return all newly included rows.

        With ``m`` tables, step ``r`` probes table ``r % m`` for values at distance ``r // m``. Any
        code not yet visited differs by more than ``r // m`` bits in each of the first ``r % m + 1``
        substrings and by at least that many in the rest, so its total distance exceeds ``r``.
        """
        tables = self._index.tables
        steps = range(self.radius + 1, radius + 1)
        for offset in range(min(len(steps), len(tables))):
            flip_masks = [
                self._index.flips[step // len(tables)]
                for step in steps[offset :: len(tables)]
            ]
            table_index = steps[offset] % len(tables)
            substrings = np.concatenate(flip_masks) ^ int(
                self._code.view(np.uint16)[table_index]
            )
            self._distances.put(*tables[table_index].lookup(substrings, self._code))
        is_new = (self._distances > self.radius) & (self._distances <= radius)
        self.radius = radius
        return np.flatnonzero(is_new)


class _SubstringTable:
    """Lookup table of rows and their codes, sorted by the value of one substring."""

    def __init__(self, codes: np.ndarray, substrings: np.ndarray) -> None:
        self.rows = np.argsort(substrings, kind="stable")
        self._words = np.ascontiguousarray(codes[self.rows].T)
        self._counts = np.bincount(substrings, minlength=1 << SUBSTRING_BITS).astype(
            np.int32
        )
        self._starts, self._filled = (
            lengths_to_offsets(self._counts).astype(np.int32),
            self._counts > 0,
        )

    def lookup(
        self, substrings: np.ndarray, code: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rows matching any of ``substrings``, with full Hamming distances to ``code``."""
        substrings = substrings.compress(self._filled.take(substrings))
        positions = concat_ranges(
            self._starts.take(substrings), self._counts.take(substrings)
        )
        distances = np.zeros(len(positions), np.uint16)
        for indexed_words, query_word in zip(self._words, code, strict=True):
            distances += np.bitwise_count(indexed_words.take(positions) ^ query_word)
        return self.rows.take(positions), distances
