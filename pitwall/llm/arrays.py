"""Small numpy building blocks for the work inside a task.

Ragged data is one flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each flat element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(flat: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """The sum of each row, which is zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros((len(filled), *flat.shape[1:]), dtype or flat.dtype)
    sums[filled] = np.add.reduceat(flat, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def get_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """Offsets that make each run of equal values a row."""
    changes = np.ones(len(ordered) + 1, bool)
    changes[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def lookup_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted value is among the sorted keys, and the places of those that are."""
    places = np.searchsorted(keys, wanted)
    found = places < len(keys)
    found[found] = keys[places[found]] == wanted[found]
    return found, places[found]


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or else hold a single element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def compute_simhashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's SimHash: a bit is set if it is set in over half of the row's 64-bit hashes.

    Eight bits are counted at once, one in each byte of a sum, over stretches too short to carry.
    """
    stretches = np.union1d(offsets, np.arange(0, len(hashes), 255))
    lanes = [
        row_sums((hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, stretches)
        for bit in range(8)
    ]
    votes = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(-1, 64)
    totals = np.cumsum(np.pad(votes, ((1, 0), (0, 0))), axis=0, dtype=np.int32)
    votes = np.diff(totals[np.searchsorted(stretches, offsets)], axis=0)
    majority = votes > np.diff(offsets)[:, None] // 2
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every linked node, and the smallest node that it is connected with."""
    nodes, numbered = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    ends = numbered.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := ends[0] != ends[1]).any():
        ends = ends[:, apart]
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while ((higher := root[root]) != root).any():
            root = higher
        ends = root[ends]
    return nodes, nodes[root]


class HashFilter:
    """Rules out, with one lookup each, most hashes that are not in a given set."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = min(max(len(hashes).bit_length() + 6, 16), 25)
        self._shift = 64 - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """The places of all the hashes that are in the set, and of a few that are not."""
        return np.flatnonzero(self._present[(hashes >> self._shift).view(np.int64)])
