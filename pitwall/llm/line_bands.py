"""LSH bands for finding near-duplicate lines, built from MinHashes of character n-grams.

A word-level SimHash changes substantially when one word of a short line changes, or when many words
have typos. Most character n-grams, and their order, are preserved in both cases. A band pairs an
n-gram with the minimum-hash n-gram in a downstream window (Sahlin, "Effective sequence similarity
detection with strobemers", 2021). Unrelated lines share many n-grams, but rarely a pair with
similar spacing. Each line is indexed by its bands with the smallest hashes.

False-positive band matches are filtered without comparing the texts, using the band's position in
each line and a 1-bit MinHash signature (``sample``) built from 128 minima of the line's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pitwall.llm.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_run_offsets,
)
from pitwall.llm.line_words import LineWords

NUM_BANDS = 24
# The expected Hamming distance between signatures is 32 for lines sharing half of their n-grams,
# and 64 for unrelated lines.
SAMPLE_RADIUS = 46
# A band's relative position in its line is quantised into this many equal-width buckets.
NUM_POSITIONS = 256
SKETCH_DTYPE = np.dtype(
    [("sample", "i8", 2), ("bands", "u4", NUM_BANDS), ("places", "u1", NUM_BANDS)]
)


class _SketchFamily(NamedTuple):
    """Band parameters and signature n-gram size for a range of line lengths."""

    shortest: int
    longest: float
    characters: int
    distance: int
    window: int
    sampled_characters: int


# One edit changes most of a short line's long n-grams, while all long lines share most short
# n-grams. The ranges overlap so that lines of similar length always share a family.
_SKETCH_FAMILIES = (
    _SketchFamily(80, np.inf, 7, 12, 8, 6),
    _SketchFamily(40, 100, 5, 6, 4, 4),
    _SketchFamily(20, 50, 4, 5, 4, 4),
    _SketchFamily(1, 24, 3, 2, 1, 2),
)
_CHARS_PER_BATCH = 1 << 17
# Hashing makes many passes over the characters, so each batch is sized to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_LINE_SHIFT = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIN_BITS = 7
_NUM_BINS = 1 << _BIN_BITS
_EMPTY_BIN = np.iinfo(np.uint64).max
# The order in which each empty bin probes other bins for a minimum to copy during densification.
_DONOR_BINS = np.argsort(
    mix64(np.arange(_NUM_BINS**2) + 1).reshape(_NUM_BINS, _NUM_BINS), axis=0
).astype(np.uint8)
_DONORS_PER_BATCH = 8
_NO_DONOR = np.uint16(0xFFFF)


def compute_line_sketches(
    words: LineWords, line_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sketches of the lines selected by ``line_mask``, and each sketch's line index.

    A line gets one ``SKETCH_DTYPE`` record for each family that covers its length.
    """
    batches = [
        (np.empty(0, np.int64), np.empty(0, SKETCH_DTYPE)),
        *_iter_family_sketches(words, line_mask),
    ]
    lines, sketches = map(np.concatenate, zip(*batches, strict=True))
    return sketches, lines


def _iter_family_sketches(
    words: LineWords, line_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, offsets = words.codes, words.code_offsets
    if codes.itemsize > 1:
        codes = (codes ^ codes >> 8).astype(np.uint8)
    char_bytes = codes.tobytes()
    sizes = np.diff(offsets) * line_mask
    for family in _SKETCH_FAMILIES:
        lines = np.flatnonzero(
            (sizes > family.shortest) & (sizes <= family.longest + 1)
        )
        # Batch by length so short lines, with the most empty bins to fill, don't slow long ones.
        lines = lines[np.argsort(sizes[lines])]
        for batch_slice in iter_bounded_slices(
            sizes[lines] + _NUM_BINS, _CHARS_PER_BATCH
        ):
            bounds = zip(
                *offsets[[lines[batch_slice], lines[batch_slice] + 1],].tolist(),
                strict=True,
            )
            circular_lines = _CircularLines(
                [char_bytes[start:end] for start, end in bounds], family
            )
            sketches = np.empty(batch_slice.stop - batch_slice.start, SKETCH_DTYPE)
            sketches["sample"] = circular_lines.sample()
            sketches["bands"], sketches["places"] = circular_lines.bands()
            yield lines[batch_slice], sketches


class _CircularLines:
    """Lines of zero-terminated words, each padded by wrapping around to its own start.

    Every character then starts a full n-gram, so a line's ends have the same weight as its middle.
    """

    def __init__(self, lines: list[bytes], family: _SketchFamily) -> None:
        self._family, self._overrun = family, (
            pad_length := family.distance + family.window + 8
        )
        self._sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self._offsets = lengths_to_offsets(self._sizes + pad_length)
        repeats = pad_length // family.shortest + 1
        padded = b"".join([line + (line * repeats)[:pad_length] for line in lines])
        self._eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)).copy()

    def sample(self) -> np.ndarray:
        """Return each line's signature: one bit from the minimum n-gram hash in each bin.

        This is one-permutation hashing, densified as in Shrivastava, "Optimal densification for
        fast and accurate minwise hashing" (2017).
        """
        bin_offsets = np.arange(len(self._sizes) + 1) * _NUM_BINS
        char_bin_offsets = self._per_letter(bin_offsets[:-1], bin_offsets[-1])
        bin_minima = np.full(len(bin_offsets) * _NUM_BINS, _EMPTY_BIN, np.uint64)
        for start in range(0, len(self._eights), _HASH_BATCH_SIZE):
            byte_windows = self._eights[start : start + _HASH_BATCH_SIZE]
            hashes = _hash_ngrams(byte_windows, self._family.sampled_characters)
            bins = (hashes >> 64 - _BIN_BITS).view(np.int64)
            bins += char_bin_offsets[start : start + len(bins)]
            np.minimum.at(bin_minima, bins, hashes)

        donor_bins = _find_donor_bins(
            bin_minima[:-_NUM_BINS].reshape(-1, _NUM_BINS) == _EMPTY_BIN
        )
        dense_minima = bin_minima.take(bin_offsets[:-1, None] + donor_bins, mode="clip")
        dense_minima += np.arange(_NUM_BINS, dtype=np.uint64)
        return np.packbits(mix64(dense_minima).astype(np.uint8) & 1, axis=1).view(
            np.int64
        )

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's ``NUM_BANDS`` smallest distinct band hashes and their positions.

        Lines with too few distinct bands are padded by repeating the last one.
        """
        hashes = np.empty(self._offsets[-1], np.uint64)
        for start in range(0, len(hashes) - self._overrun, _HASH_BATCH_SIZE):
            byte_windows = self._eights[
                start : start + _HASH_BATCH_SIZE + self._overrun
            ]
            window_minima = first_strobes = _hash_ngrams(
                byte_windows, self._family.characters
            )
            for level in range(self._family.window.bit_length() - 1):
                window_minima = np.minimum(
                    window_minima[: -(1 << level)], window_minima[1 << level :]
                )
            second_strobes = window_minima[self._family.distance :]
            band_hashes = np.multiply(
                first_strobes[: len(second_strobes)],
                _HASH_MULTIPLIER,
                out=hashes[start : start + len(second_strobes)],
            )
            band_hashes += second_strobes
            np.right_shift(_mix_in_place(band_hashes), 24, out=band_hashes)

        # Sort only the hashes below a per-line threshold. Fall back to sorting all of a line's
        # hashes if that leaves too few distinct values.
        thresholds = self._per_letter((2 * NUM_BANDS << 40) // self._sizes, 0).view(
            np.uint64
        )
        selected, underfilled_lines = self._least(
            hashes, np.flatnonzero(hashes < thresholds)
        )
        if len(underfilled_lines):
            char_indices = concat_ranges(
                self._offsets[underfilled_lines], self._sizes[underfilled_lines]
            )
            selected[underfilled_lines] = self._least(hashes, char_indices)[0][
                underfilled_lines
            ]
        return (selected >> 8).astype(np.uint32), selected.astype(np.uint8)

    def _least(
        self, hashes: np.ndarray, char_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's smallest distinct hashes at ``char_indices``, and lines with too few.

        Each value packs the line index, the 40-bit hash and the position of its first occurrence.
        """
        counts = np.diff(np.searchsorted(char_indices, self._offsets))
        positions = (char_indices - self._offsets[:-1].repeat(counts)).astype(
            np.float64
        )
        positions /= (self._sizes / NUM_POSITIONS).repeat(counts)
        line_prefixes = np.arange(len(self._offsets), dtype=np.uint64) << _LINE_SHIFT
        packed = hashes.take(char_indices, mode="clip")
        packed <<= 8
        packed |= line_prefixes[:-1].repeat(counts)
        packed |= positions.astype(np.int64).view(np.uint64)
        packed.sort()
        packed = np.append(
            packed[get_run_offsets(packed >> 8)[:-1]], line_prefixes[-1:]
        )
        bounds = np.searchsorted(packed, line_prefixes)
        selected = packed.take(
            np.minimum(bounds[:-1, None] + np.arange(NUM_BANDS), bounds[1:, None] - 1)
        )
        return selected, np.flatnonzero(np.diff(bounds) < NUM_BANDS)

    def _per_letter(self, line_values: np.ndarray, pad_value: int) -> np.ndarray:
        """Repeat each line's value for each of its characters, with ``pad_value`` for padding."""
        values = np.full(2 * len(line_values), pad_value)
        counts = np.full(len(values), self._overrun)
        values[::2], counts[::2] = line_values, self._sizes
        return values.repeat(counts)


def _find_donor_bins(is_empty: np.ndarray) -> np.ndarray:
    """Map each bin of each line to itself if non-empty, otherwise to its first non-empty donor."""
    empty_mask = is_empty.T.copy() * _NO_DONOR
    best_donors = empty_mask | np.arange(_NUM_BINS, dtype=np.uint16)[:, None]
    for start in range(0, _NUM_BINS, _DONORS_PER_BATCH):
        if best_donors.max() < _NO_DONOR:
            break
        donor_bins = _DONOR_BINS[start : start + _DONORS_PER_BATCH]
        probe_ranks = (
            np.arange(start + 1, start + 1 + len(donor_bins), dtype=np.uint16)
            << _BIN_BITS
        )
        candidates = empty_mask.take(donor_bins, axis=0)
        candidates |= (probe_ranks[:, None] | donor_bins)[..., None]
        np.minimum(best_donors, candidates.min(axis=0), out=best_donors)
    return (best_donors & _NUM_BINS - 1).T.copy()


def _hash_ngrams(byte_windows: np.ndarray, ngram_size: int) -> np.ndarray:
    ngrams = byte_windows & (1 << 8 * ngram_size) - 1
    ngrams *= _HASH_MULTIPLIER
    return _mix_in_place(ngrams)


def _mix_in_place(values: np.ndarray) -> np.ndarray:
    """Apply one xorshift-multiply round (half of ``mix64``) in place."""
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    return values
