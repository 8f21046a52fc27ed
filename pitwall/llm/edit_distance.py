"""Check whether two lines are within a given Levenshtein distance.

The bit-parallel routines use the usual notation for Myers's algorithm: ``vp``/``vn`` and
``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and ``d0`` marks zero
diagonal deltas.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitwall.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    get_run_offsets,
)

# Longer lines are too rare, and need too many steps, to benefit from vectorisation.
# Their last lanes would also start more than one stride late.
_MAX_VECTORISED_LENGTH = 1 << 12
_MASKS_PER_BATCH = 1 << 21
_LANES_PER_BATCH = 1 << 13
_ENCODE_BATCH_SIZE = 1 << 16
# A lane has 64 characters and lags the previous lane by one step, so a diagonal spans 65 steps.
_STRIDE = 65
# Reserved character IDs: a wildcard that matches everything and a sentinel that matches nothing.
_ANY_LETTER, _NO_LETTER = 0, 1
# Lookahead offsets, in words, that the greedy alignment tries after a mismatch.
_SKIP_OFFSETS = sorted(
    ((left, right) for left in range(6) for right in range(6)), key=sum
)[1:]


def similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - distance / longer length >= min_similarity`` for single-spaced lines.

    A greedy word alignment accepts most pairs in linear time; the rest use the exact distance.
    """
    max_edits = (1 - min_similarity) * max(len(left), len(right)) + 1e-9
    if _has_word_alignment_within(left, right, max_edits):
        return True
    # Trimming equal-length suffixes never increases the distance, so compare prefixes first to
    # reject unrelated lines early.
    trims = max(min(len(left), len(right), int(len(left) - 1.5 * max_edits)), 0), 0
    prefixes = (
        (left[: len(left) - trim], right[: len(right) - trim]) for trim in trims
    )
    return all(levenshtein(*pair, max_edits) <= max_edits for pair in prefixes)


def are_pairs_similar(
    lines: list[str], pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Evaluate ``similar`` for a batch of pairs. Each ``pairs`` column holds two line indices."""
    lengths = np.array([len(line) for line in lines], np.int64)
    pairs = np.where(np.less(*lengths[pairs]), pairs[::-1], pairs)
    longer, shorter = lengths[pairs]
    max_edits = np.minimum(
        ((1 - min_similarity) * longer + 1e-9).astype(np.int64), longer
    )
    is_similar = longer - shorter <= max_edits
    for pair in np.flatnonzero(is_similar & (longer > _MAX_VECTORISED_LENGTH)):
        is_similar[pair] = similar(
            *(lines[line] for line in pairs[:, pair]), min_similarity
        )

    pending = np.flatnonzero(is_similar & (longer <= _MAX_VECTORISED_LENGTH))
    pending = pending[np.lexsort((pairs[0, pending], longer[pending]))]
    encoded = _EncodedLines(
        [line if len(line) <= _MAX_VECTORISED_LENGTH else "" for line in lines]
    )
    prefix_lens, suffix_lens = np.zeros((2, len(is_similar)), np.int64)
    prefix_lens[pending], suffix_lens[pending] = encoded.shared_ends(*pairs[:, pending])
    pending = pending[(longer - prefix_lens - suffix_lens > max_edits)[pending]]
    for batch in iter_bounded_slices(
        max_edits[pending] // _STRIDE + 3, _LANES_PER_BATCH
    ):
        left = pairs[0, pending[batch]]
        mask_counts = (
            encoded.rows[left] * encoded.alphabet * (np.diff(left, prepend=-1) != 0)
        )
        for idx in (
            pending[batch][chunk]
            for chunk in iter_bounded_slices(mask_counts, _MASKS_PER_BATCH)
        ):
            is_similar[idx] = _is_within_distance(
                encoded,
                *pairs[:, idx],
                max_edits[idx],
                prefix_lens[idx],
                suffix_lens[idx],
            )
    return is_similar


def levenshtein(left: str, right: str, max_edits: float = np.inf) -> int:
    """Compute the edit distance using Myers's bit-parallel algorithm, one integer per column.

    If the distance exceeds ``max_edits``, this may exit early with a lower bound that also does.
    """
    if not left:
        return len(right)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vp, vn = column_mask, 0
    for row, character in enumerate(right, len(left) - len(right) + 1):
        matches = char_masks.get(character, 0) | vn
        d0 = ((matches & vp) + vp) ^ vp | matches
        hp = (vn | (d0 | vp) ^ column_mask) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | (d0 | hp) ^ column_mask) & column_mask
        vn = hp & d0 & column_mask
        if row > 0 and not row % 64:
            prefix_mask = (1 << row) - 1
            delta = (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
            if (lower_bound := row + len(right) - len(left) + delta) > max_edits:
                return lower_bound
    return len(right) + vp.bit_count() - vn.bit_count()


class _EncodedLines:
    """Lines encoded as rows of 64 character IDs.

    Each line is padded with at least one stride of ``_ANY_LETTER``.
    """

    def __init__(self, lines: list[str]) -> None:
        self.lengths = np.array([len(line) for line in lines], np.int64)
        self.rows = self.lengths // 64 + 2
        self.starts = 64 * (lengths_to_offsets(self.rows) + 1)
        char_ids, self.alphabet = _numbered("".join(lines))
        self.flat = np.zeros(self.starts[-1] + 2 * _STRIDE, char_ids.dtype)
        run_lengths = np.stack(
            [self.lengths, 64 * self.rows - self.lengths], axis=1
        ).ravel()
        is_text = np.tile([True, False], len(lines)).repeat(run_lengths)
        self.flat[64 : self.starts[-1]][is_text] = char_ids

    def shared_ends(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return common prefix and suffix lengths. ``right`` must be no longer than ``left``."""
        starts = self.starts[[left, right],]
        limits = self.lengths[right]
        reverse_starts = len(self.flat) - starts - self.lengths[[left, right],]
        return _count_matching_chars(self.flat, starts, limits), _count_matching_chars(
            self.flat[::-1], reverse_starts, limits
        )

    def masks(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return position bitmasks per row and character, and each line's first row in them."""
        bounds = get_run_offsets(lines)
        distinct = lines[bounds[:-1]]
        rows = concat_ranges(self.starts[distinct] // 64, self.rows[distinct])
        char_ids = self.flat[: self.starts[-1]].reshape(-1, 64)[rows]
        masks = np.zeros(len(rows) * self.alphabet, np.uint64)
        indices = char_ids + np.arange(0, len(masks), self.alphabet)[:, None]
        np.add.at(
            masks,
            indices.ravel(),
            np.tile(1 << np.arange(64, dtype=np.uint64), len(rows)),
        )
        masks[_ANY_LETTER :: self.alphabet] = ~np.uint64(0)
        return (
            masks,
            lengths_to_offsets(self.rows[distinct])[offsets_to_row_indices(bounds)],
        )


def _numbered(text: str) -> tuple[np.ndarray, int]:
    """Dictionary-encode the text, returning its character IDs and the alphabet size."""
    codes = np.frombuffer(text.encode("utf-16-le"), np.uint16)
    if len(codes) > len(text):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    chunks = np.array_split(codes, len(codes) // _ENCODE_BATCH_SIZE + 1)
    seen = np.zeros(int(codes.max(initial=0)) + 1, bool)
    for chunk in chunks:
        seen[chunk.astype(np.intp)] = True
    code_to_id = np.cumsum(seen) + _NO_LETTER
    alphabet_size = int(code_to_id[-1]) + 1
    code_to_id = code_to_id.astype(np.min_scalar_type(alphabet_size))
    return np.concatenate([code_to_id.take(chunk) for chunk in chunks]), alphabet_size


def _count_matching_chars(
    char_ids: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return common prefix lengths, capped at ``limits``, for each column of two ``starts``."""
    windows = sliding_window_view(char_ids, 64)
    counts = np.zeros_like(limits)
    active = np.flatnonzero(limits)
    while len(active):
        mismatches = np.not_equal(*windows[starts[:, active] + counts[active]])
        has_mismatch = mismatches.any(axis=1)
        counts[active] += np.where(has_mismatch, mismatches.argmax(axis=1), 64)
        active = active[~has_mismatch & (counts[active] < limits[active])]
    return np.minimum(counts, limits)


def _is_within_distance(
    encoded: _EncodedLines,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: np.ndarray,
    prefix_lens: np.ndarray,
    suffix_lens: np.ndarray,
) -> np.ndarray:
    """Return whether each pair is within ``max_edits``. ``right`` must be no longer than ``left``.

    Uses Myers's algorithm with one lane per 64 left characters. An alignment within the limit
    stays in a diagonal band (Ukkonen, 1985), so each pair gets only the lanes covering its band,
    and these advance by one after each stride. The cost never decreases along the diagonal ending
    in the final cell, so a pair is rejected as soon as that cost exceeds the limit.

    The common prefix and suffix cost nothing, and every other character adds at most one edit.
    A pair is therefore accepted as soon as too few other characters remain to exceed the limit.
    """
    masks, first_rows = encoded.masks(left)
    first_rows += prefix_lens // 64
    starts = encoded.starts[right] + prefix_lens // 64 * 64
    trimmed_lens = encoded.lengths[right] - prefix_lens // 64 * 64 - suffix_lens
    length_diff = encoded.lengths[left] - encoded.lengths[right]
    slack = (max_edits - length_diff) // 2
    trailing_lanes = -(-slack // _STRIDE)
    band_widths = trailing_lanes + (length_diff + slack) // _STRIDE + 2
    is_within = np.zeros(len(left), bool)
    active = np.arange(len(left))
    band_starts, top_costs, costs = np.zeros((3, len(left)), np.int64)
    initial_state = np.array([[~np.uint64(0)], [0], [0], [0]], np.uint64)
    state = initial_state.repeat(band_widths.sum(), axis=1)
    strides = 0
    windows = sliding_window_view(encoded.flat, _STRIDE)
    while len(active):
        offsets = lengths_to_offsets(band_widths[active])
        active_idx = offsets_to_row_indices(offsets)
        pair = active[active_idx]
        lane = np.arange(len(active_idx)) - offsets[active_idx]
        row = band_starts[pair] + lane
        right_chars = windows[starts[pair] + strides * _STRIDE - row].T.copy()
        if not strides:
            before_start = np.arange(row.max())[:, None] < row
            right_chars[: len(before_start)][before_start] = _NO_LETTER
        state = _advanced(
            state, masks, (first_rows[pair] + row) * encoded.alphabet, right_chars, lane
        )
        strides += 1

        vp, vn, hp_carry, hn_carry = state
        diag_row = strides + length_diff // _STRIDE
        prefix_mask = (1 << (length_diff % _STRIDE).view(np.uint64))[pair] - 1
        lane_deltas = _sum_deltas(vp, vn) - (hp_carry - hn_carry).view(np.int64)
        partial_deltas = _sum_deltas(vp & prefix_mask, vn & prefix_mask) * (
            row == diag_row[pair]
        )
        top_costs += _STRIDE
        deltas = row_sums(
            np.where(row < diag_row[pair], lane_deltas, partial_deltas), offsets
        )
        costs[active] = top_costs[active] + deltas
        is_within = costs <= max_edits

        is_active = is_within & (
            costs + trimmed_lens - (strides * _STRIDE - diag_row) > max_edits
        )
        should_shift = strides > trailing_lanes
        top_costs[active] += lane_deltas[offsets[:-1]] * should_shift[active]
        band_starts += should_shift
        source_lanes = np.arange(len(pair)) + should_shift[pair]
        source_lanes[offsets[1:][should_shift[active]] - 1] = len(pair)
        state = np.hstack([state, initial_state]).take(
            source_lanes[is_active[pair]], axis=1
        )
        active = np.flatnonzero(is_active)
    return is_within


def _advanced(
    state: np.ndarray,
    masks: np.ndarray,
    own_masks: np.ndarray,
    read: np.ndarray,
    lane: np.ndarray,
) -> np.ndarray:
    """Return each lane's vertical deltas and two horizontal carries after consuming ``read``.

    Each lane consumes one right character per step. It lags the previous lane by one character
    and takes that lane's carries as input.
    """
    is_first = (lane == 0).astype(np.uint64)
    has_previous = (lane > 0).astype(np.uint64)
    (vp, vn), (hp_carry, hn_carry) = state[:2], np.pad(state[2:], ((0, 0), (1, 0)))
    one, high_bit = np.uint64(1), np.uint64(63)
    hp_in = hp_carry[:-1]
    hn_in = hn_carry[:-1]
    hp_out = hp_carry[1:]
    hn_out = hn_carry[1:]
    for char_ids in read:
        carry = hn_in & has_previous
        matches = masks.take(own_masks + char_ids, mode="clip")
        matches |= vn
        matches |= carry
        d0 = matches & vp
        d0 += vp
        d0 ^= vp
        d0 |= matches
        hp = ~(d0 | vp)
        hp |= vn
        hn = np.bitwise_and(vp, d0, out=vp)
        hp_shifted = np.left_shift(hp, one, out=vn)
        hp_shifted |= hp_in
        hp_shifted |= is_first
        np.right_shift(hp, high_bit, out=hp_out)
        np.right_shift(hn, high_bit, out=hn_out)
        np.left_shift(hn, one, out=vp)
        vp |= carry
        vp |= ~(d0 | hp_shifted)
        np.bitwise_and(hp_shifted, d0, out=vn)
    return np.stack([vp, vn, hp_out, hn_out])


def _sum_deltas(vp: np.ndarray, vn: np.ndarray) -> np.ndarray:
    return np.bitwise_count(vp).astype(np.int64) - np.bitwise_count(vn)


def _has_word_alignment_within(left: str, right: str, max_edits: float) -> bool:
    """Return whether a greedy word alignment costs at most ``max_edits`` character edits."""
    source, target = left.split(" "), right.split(" ")
    i = j = cost = 0
    while i < len(source) or j < len(target):
        if source[i : i + 1] == target[j : j + 1]:
            i, j = i + 1, j + 1
            continue
        matching_offsets = (
            (a, b)
            for a, b in _SKIP_OFFSETS
            if source[i + a : i + a + 2] == target[j + b : j + b + 2]
        )
        a, b = next(matching_offsets, (1, 1))
        cost += max(_count_chars(source[i : i + a]), _count_chars(target[j : j + b]))
        if cost > max_edits:
            return False
        i, j = i + a, j + b
    return True


def _count_chars(words: list[str]) -> int:
    return sum(len(word) + 1 for word in words)
