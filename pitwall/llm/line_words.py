"""Vectorised line normalisation and tokenisation for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from pitwall.llm.arrays import mix64
from pitwall.llm.words import HASH_BASE, normalize_code_points

_BYTE_FOLD_TABLE = (
    normalize_code_points(np.arange(256), str.isalnum).astype(np.uint8).tobytes()
)
# Characters hashed per batch, sized to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15


class LineWords:
    """Per-line words and hashes matching ``TokenizedTexts``, without allocating a string per line.

    ``codes`` holds the zero-terminated words, as bytes if every code point fits. Word ``w`` is
    ``codes[starts[w]:ends[w]]``. ``offsets`` gives the line boundaries as word indices, and
    ``code_offsets`` gives them as indices into ``codes``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        codes, line_breaks = _get_code_points_and_breaks("\n".join(["", *texts, ""]))
        is_word_char = codes != 0
        keep_mask = is_word_char[1:] | is_word_char[:-1]
        self.codes = codes[1:][keep_mask]
        self.code_offsets = line_breaks - np.searchsorted(
            np.flatnonzero(~keep_mask), line_breaks
        )
        self.ends = np.flatnonzero(self.codes == 0)
        self.starts = np.append(0, self.ends + 1)[:-1]
        self.offsets = np.searchsorted(self.ends, self.code_offsets)

    @property
    def line_lengths(self) -> np.ndarray:
        """The number of characters in each normalised line."""
        return np.maximum(np.diff(self.code_offsets) - 1, 0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        max_batch_length = _HASH_BATCH_SIZE + (self.ends - self.starts).max(initial=0)
        powers = _compute_powers(HASH_BASE, max_batch_length) * np.uint64(
            pow(HASH_BASE, 2, 1 << 64)
        )
        inverse_powers = _compute_powers(pow(HASH_BASE, -1, 1 << 64), _HASH_BATCH_SIZE)
        sums = np.empty(len(self.starts), np.uint64)
        batch_offsets = np.searchsorted(
            self.starts, np.arange(0, len(self.codes), _HASH_BATCH_SIZE)
        )
        for start_word, end_word in pairwise(
            np.union1d(batch_offsets, [len(sums)]).tolist()
        ):
            starts = self.starts[start_word:end_word] - self.starts[start_word]
            terms = self.codes[
                self.starts[start_word] : self.ends[end_word - 1]
            ].astype(np.uint64)
            terms *= powers[: len(terms)]
            np.multiply(
                np.add.reduceat(terms, starts),
                inverse_powers[starts],
                out=sums[start_word:end_word],
            )
        return mix64(sums)

    def normalised(self) -> list[str]:
        """Return each line with its normalised words joined by single spaces."""
        spaced_codes = self.codes | (self.codes == 0) * np.uint8(ord(" "))
        text = spaced_codes.tobytes().decode(
            "latin-1" if spaced_codes.itemsize == 1 else "utf-32-le"
        )
        bounds = pairwise(self.code_offsets.tolist())
        return [text[start : max(start, end - 1)] for start, end in bounds]


def _get_code_points_and_breaks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points after NFC and ``normalize_code_points``, and the newline positions."""
    try:
        # Latin-1 has no combining marks, so it is already in NFC.
        latin1_bytes = text.encode("latin-1")
    except UnicodeEncodeError:
        nfc_text = "\n".join(
            [unicodedata.normalize("NFC", line) for line in text.split("\n")]
        )
        code_points = np.frombuffer(nfc_text.encode("utf-32-le"), np.uint32)
        codes = normalize_code_points(code_points, str.isalnum)
        codes = codes.astype(np.uint8) if codes.max() < 256 else codes
    else:
        code_points = np.frombuffer(latin1_bytes, np.uint8)
        codes = np.frombuffer(latin1_bytes.translate(_BYTE_FOLD_TABLE), np.uint8)
    return codes, np.flatnonzero(code_points == ord("\n"))


def _compute_powers(base: int, count: int) -> np.ndarray:
    """Return at least ``count`` consecutive powers. An outer product is faster than one cumprod."""
    small_powers = np.cumprod(np.full(256, base, np.uint64))
    return np.outer(
        np.cumprod(np.full(count // 256 + 1, small_powers[-1])), small_powers
    ).ravel()
