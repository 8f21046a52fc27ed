"""Vectorised tokenisation and normalisation for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from pitwall.llm.arrays import mix64, lengths_to_offsets

HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of texts tokenised into lower-case alphanumeric words, with accents preserved.

    ``codes`` holds the code points of all texts, with 0 for non-word characters. Word ``w`` is
    ``codes[starts[w]:ends[w]]``, and ``offsets`` delimits the words of each text.
    """

    def __init__(
        self, texts: Sequence[str], is_word_char: Callable[[str], bool] = str.isalnum
    ) -> None:
        texts = [unicodedata.normalize("NFC", text) for text in texts]
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        self.codes = normalize_code_points(
            np.frombuffer(joined, np.uint32), is_word_char
        )
        word_mask = self.codes != 0
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    @property
    def lengths(self) -> np.ndarray:
        """The number of characters in each word."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hashes_between(self.starts, self.ends)

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span of ``codes``."""
        powers, prefix_sums = self._polynomial
        shifted = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[
            len(powers) - starts
        ]
        return mix64(shifted * np.uint64(pow(HASH_BASE, -len(powers), 1 << 64)))

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all words, each zero-terminated, and the per-text offsets."""
        word_mask = self.codes != 0
        return (
            self.codes[1:][word_mask[1:] | word_mask[:-1]],
            lengths_to_offsets(self.lengths + 1)[self.offsets],
        )

    def normalised(self) -> list[str]:
        """Return each text's words joined by single spaces."""
        codes, offsets = self.single_spaced()
        decoded = np.maximum(codes, ord(" ")).tobytes().decode("utf-32-le")
        return [
            decoded[start : max(start, end - 1)]
            for start, end in pairwise(offsets.tolist())
        ]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.broadcast_to(np.uint64(HASH_BASE), len(self.codes)))
        terms = powers * self.codes
        return powers, np.cumsum(terms, out=terms)


def normalize_code_points(
    codes: np.ndarray, is_word_char: Callable[[str], bool]
) -> np.ndarray:
    """Lower-case the code points and replace non-word characters with 0."""
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(codes[codes >= 128]) > 0).tolist(),
    ]
    lookup_table = np.zeros(max(alphabet) + 1, np.uint32)
    for code in alphabet:
        character = chr(code)
        if is_word_char(character) or unicodedata.category(character).startswith("M"):
            lookup_table[code] = ord(character.lower()[0])
    return lookup_table.take(codes)
