"""Similar-line search within a cell, which is a bucket or slices of a skewed bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitwall.llm.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    get_run_offsets,
    find_component_roots,
)
from pitwall.llm.edit_distance import similar, are_pairs_similar
from pitwall.llm.line_bands import NUM_POSITIONS, SAMPLE_RADIUS
from pitwall.llm.line_words import LineWords
from pitwall.llm.pigeonhole import BlockingScheme
from pitwall.llm.tasks import binary, records, iter_text_chunks, to_uint64

_PAIRS_PER_BATCH = 1 << 12
# A run with this many close adjacent rows has about half as many close pairs per row.
_DENSE_NEIGHBOUR_THRESHOLD = 16
_DISTANCES_PER_BATCH = 1 << 18
_LOOKUP_STEP = 4
# Longer runs are verified separately from overlapping dense runs, to bound the lines per task.
_MAX_SHARED_RUN_LENGTH = 1 << 14
# Cells of dense runs that need more comparisons are split into tiles, verified by separate tasks.
_COMPARISONS_PER_TILE = 1 << 22
# Table of explicitly enumerated pairs. Both rows of a pair have the same ``fingerprint``.
PAIR_TABLE_ID = -1
# A candidate pair: always verified if ``due``, otherwise only if it is its first line's closest.
_PAIR_DTYPE = np.dtype(
    [("keys", "i8", 2), ("length", "i4"), ("distance", "u1"), ("due", "?")]
)
_SKETCHED_LINE_FIELDS = [
    ("key", "i8"),
    ("fingerprint", "i8"),
    ("sample", "i8"),
    ("length", "i4"),
]
# A line's membership in a ``run`` of lines sharing a band. ``home`` is the run's assigned cell.
_MEMBER_DTYPE = np.dtype(
    [*_SKETCHED_LINE_FIELDS, ("place", "u1"), ("run", "i8"), ("home", "i4")]
)


@dataclass(frozen=True)
class LineRule:
    """Thresholds for matching two lines, and the blocking scheme that generates candidates."""

    blocks: BlockingScheme
    max_bits: int
    min_similarity: float
    tile_comparisons: int = _COMPARISONS_PER_TILE

    @property
    def band_table(self) -> int:
        """The id of the band table, which follows the block table ids."""
        return len(self.blocks.tables)


def band_findings(rule: LineRule, parts: int, lines: pa.Table) -> pa.Table:
    """Return a band cell's candidate ``pairs`` and dense-run ``members``, packed by line ``part``.

    Emits at most one of each per input row, regardless of how many rows are close.
    """
    shared_band_lines = _filter_shared_bands(lines)
    pairs = np.empty(0, _PAIR_DTYPE)
    members = np.empty(0, _MEMBER_DTYPE)
    if len(shared_band_lines):
        pairs, members = _BandCell(rule, _members(shared_band_lines)).findings()
    partition_ids = pairs["keys"][:, 0] % parts, members["key"] % parts
    columns = {"part": np.union1d(*partition_ids)}
    for name, values, part in zip(
        ("pairs", "members"), (pairs, members), partition_ids, strict=True
    ):
        order = np.argsort(part)
        offsets = np.searchsorted(part[order], np.append(columns["part"], parts))
        columns[name] = binary(values.take(order), offsets)
    return pa.table(columns)


def merge_band_candidates(rule: LineRule, band_candidates: pa.Table) -> pa.Table:
    """Merge and deduplicate candidates across bands to avoid verifying them once per band.

    Emits two pair-table rows per pair, and one row per home cell for each line in dense runs.
    """
    pairs, members = (
        records(band_candidates["pairs"], _PAIR_DTYPE)[0],
        records(band_candidates["members"], _MEMBER_DTYPE)[0],
    )
    pairs = pairs.take(
        np.lexsort((pairs["keys"][:, 1], pairs["distance"], pairs["keys"][:, 0]))
    )
    required = pairs[pairs["due"]]
    optional = pairs[~pairs["due"]]
    pairs = np.concatenate(
        [required, optional[get_run_offsets(optional["keys"][:, 0])[:-1]]]
    )
    pair_ids, unique_indices = np.unique(
        mix64(pairs["keys"]).sum(axis=1).view(np.int64), return_index=True
    )
    pair_ids = pair_ids.repeat(2)
    pairs = pairs[unique_indices]
    lengths = pairs["length"].repeat(2)
    pair_table = _build_candidate_table(
        PAIR_TABLE_ID, pair_ids, pairs["keys"].ravel(), pair_ids, lengths
    )

    members = members.take(
        np.lexsort((members["run"], members["home"], members["key"]))
    )
    offsets = get_run_offsets(members["key"])
    group_starts = np.union1d(offsets, get_run_offsets(members["home"]))[:-1]
    columns = (
        members[name][group_starts] for name in ("home", "key", "fingerprint", "length")
    )
    line_members = binary(members, offsets).take(
        offsets_to_row_indices(offsets)[group_starts]
    )
    return pa.concat_tables(
        [pair_table, _build_candidate_table(rule.band_table, *columns, line_members)]
    )


def block_suspects(rule: LineRule, lines: pa.Table) -> pa.Table:
    """Deduplicate a block cell's lines and return those that may have a match in the cell."""
    order = np.argsort(keys := lines["key"].to_numpy())
    candidates = ComparisonCell(
        rule, lines.take(order[get_run_offsets(keys[order])[:-1]])
    ).suspects()
    columns = (
        candidates[name].to_numpy() for name in ("cell", "key", "fingerprint", "length")
    )
    return _build_candidate_table(lines["table"][0].as_py(), *columns)


def find_unresolved_candidates(rule: LineRule, lines: pa.Table) -> pa.Table:
    """Return candidates that may match a line in the same cell but a different ``component``.

    Each is emitted once per ``tile`` that needs it, along with its ``side`` in that tile.
    """
    if lines["table"][0].as_py() != rule.band_table:
        return _assign_single_tile(ComparisonCell(rule, lines).suspects())
    slices = _DenseRunCell(rule, _assign_single_tile(lines)).slices()
    single_tile_lines = _DenseRunCell(
        rule, _assign_single_tile(lines.filter(slices == 1))
    ).suspects()
    return pa.concat_tables(
        [single_tile_lines, _assign_tiles(lines.filter(slices > 1), slices[slices > 1])]
    )


def find_similar_line_edges(rule: LineRule, lines: pa.Table) -> pa.Table:
    """Verify candidates by their ``text`` and return a spanning forest of the similar lines."""
    if (table := lines["table"][0].as_py()) != PAIR_TABLE_ID:
        return (_DenseRunCell if table == rule.band_table else ComparisonCell)(
            rule, lines
        ).links()
    pair_ids = to_uint64(lines["fingerprint"])
    pairs = _concat_pairs(_Runs(pair_ids, [pair_ids], 0).sparse_pairs())
    edges = pairs[
        :, are_pairs_similar(_normalise_lines(lines), pairs, rule.min_similarity)
    ]
    return pa.table(
        list(find_component_roots(*lines["key"].to_numpy()[edges])),
        ["source", "target"],
    )


class ComparisonCell:
    """Matches lines from one ``table``, given ``cell``, ``key``, ``fingerprint`` and ``length``.

    Lines in a cell share their table's blocks, and are self-joined on each later block in turn.
    A pair that also shares an earlier block may be deferred to the cell keyed by that block.
    Lines with the same ``component`` are already connected, so they are not paired.
    """

    def __init__(self, rule: LineRule, lines: pa.Table) -> None:
        self._rule, self._lines = rule, lines
        self._fingerprints = to_uint64(lines["fingerprint"])
        self._lengths = lines["length"].to_numpy()
        self._max_bits = rule.max_bits
        has_component = "component" in lines.column_names
        self._components = lines["component" if has_component else "key"].to_numpy()

    def suspects(self) -> pa.Table:
        """Return the candidate lines whose text is needed by ``links``."""
        is_candidate = np.zeros(len(self._lines), bool)
        for runs, earlier_masks in self._joins():
            for rows in runs.dense():
                is_candidate[self._maybe_paired(rows)] = True
            for pairs in self._candidates(runs, earlier_masks):
                is_candidate[pairs] = True
        return self._lines.filter(is_candidate)

    def links(self) -> pa.Table:
        """Return a spanning forest of the lines with close fingerprints and similar ``text``."""
        texts = _normalise_lines(self._lines)
        groups = _VerifiedUnionFind(texts, self._components, self._rule.min_similarity)
        for runs, earlier_masks in self._joins():
            for rows in runs.dense():
                self._flood(rows, earlier_masks, groups)
        pair_batches = (
            pairs for join in self._joins() for pairs in self._candidates(*join)
        )
        sparse_edges = _iter_verified_edges(
            texts, groups.roots(), pair_batches, self._rule.min_similarity
        )
        dense_edges = np.array(groups.links, np.int64).reshape(-1, 2).T
        edge_keys = self._lines["key"].to_numpy()[
            _concat_pairs([dense_edges, *sparse_edges])
        ]
        return pa.table(list(find_component_roots(*edge_keys)), ["source", "target"])

    def _joins(self) -> Iterator[tuple[_Runs, np.ndarray]]:
        """For each later block, yield the runs of rows sharing it and the earlier non-key masks."""
        key_blocks = self._rule.blocks.tables[self._lines["table"][0].as_py()]
        masks = np.array(self._rule.blocks.masks, np.uint64)
        cell_hashes = mix64(self._lines["cell"].to_numpy())
        for block in range(key_blocks[-1] + 1, len(masks)):
            join_keys = cell_hashes + (self._fingerprints & masks[block])
            runs = _Runs(join_keys, [self._fingerprints], self._max_bits)
            yield runs, np.delete(masks[:block], key_blocks)

    def _candidates(
        self, runs: _Runs, earlier_masks: np.ndarray
    ) -> Iterator[np.ndarray]:
        for pairs in runs.sparse_pairs(self._lengths, self._rule.min_similarity):
            pairs = pairs[:, np.not_equal(*self._components[pairs])]
            yield pairs[
                :,
                self._first_met(*pairs, earlier_masks) & self._alike_in_length(*pairs),
            ]

    def _maybe_paired(self, rows: np.ndarray) -> np.ndarray:
        """Return a dense run's rows that are in a candidate pair, or all if checking is too costly.

        Every pair has at least one row outside the run's largest component.
        """
        components = self._components[rows]
        fingerprints = self._fingerprints[rows]
        component_ids, sizes = np.unique(components, return_counts=True)
        probe_rows = rows[components != component_ids[sizes.argmax()], None]
        if len(probe_rows) * len(rows) > _DISTANCES_PER_BATCH:
            return rows
        is_pair = (
            np.bitwise_count(self._fingerprints[probe_rows] ^ fingerprints)
            <= self._max_bits
        )
        is_pair &= (self._components[probe_rows] != components) & self._alike_in_length(
            probe_rows, rows
        )
        return np.append(probe_rows[is_pair.any(axis=1)], rows[is_pair.any(axis=0)])

    def _flood(
        self,
        unvisited: np.ndarray,
        earlier_masks: np.ndarray,
        groups: _VerifiedUnionFind,
    ) -> None:
        """Flood-fill each component from a seed row, never comparing two visited rows.

        Pairs that belong to another cell are also tried, since they shrink the unvisited set
        sooner, but not for a row that has already failed verification against a close row.
        """
        fingerprints = self._fingerprints[unvisited]
        frontier = []
        while len(unvisited):
            if frontier:
                row = frontier.pop()
            else:
                row, unvisited, fingerprints = (
                    unvisited[0],
                    unvisited[1:],
                    fingerprints[1:],
                )
            distances = np.bitwise_count(fingerprints ^ self._fingerprints[row])
            (close_indices,) = (distances <= self._max_bits).nonzero()
            if not len(close_indices):
                continue
            neighbours = unvisited[close_indices]
            should_verify = (
                self._first_met(row, neighbours, earlier_masks)
                | ~groups.refused[neighbours]
            )
            close_indices = close_indices[
                should_verify & self._alike_in_length(row, neighbours)
            ]
            connected = close_indices[
                [
                    groups.connect(row, other)
                    for other in unvisited[close_indices].tolist()
                ]
            ]
            frontier += unvisited[connected].tolist()
            unvisited, fingerprints = np.delete(unvisited, connected), np.delete(
                fingerprints, connected
            )

    def _first_met(
        self, left, right: np.ndarray, earlier_masks: np.ndarray
    ) -> np.ndarray:
        differing_bits = self._fingerprints[left] ^ self._fingerprints[right]
        return (differing_bits[:, None] & earlier_masks).all(axis=1)

    def _alike_in_length(self, left, right: np.ndarray) -> np.ndarray:
        lengths = self._lengths[left], self._lengths[right]
        return np.minimum(*lengths) + 1 > self._rule.min_similarity * np.maximum(
            *lengths
        )


class _BandCell:
    """Self-joins lines on their band ``run``, filtering by band position and sampled bits."""

    def __init__(self, rule: LineRule, members: np.ndarray) -> None:
        self._rule = rule
        self._members = members
        self._lengths = members["length"].copy()
        self._bits = [
            members[name].astype(np.uint64) for name in ("fingerprint", "sample")
        ]
        self._places = members["place"] / NUM_POSITIONS * (self._lengths + 1)

    def findings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs and dense-run members. Lines must be sorted by run.

        A run counts as dense here if it has more close pairs than paired lines. Each of its lines
        is then paired only with its closest earlier candidate, which connects most near-duplicates.
        """
        labels = self._members["run"].copy()
        keys = self._members["key"]
        runs = _Runs(labels, self._bits, SAMPLE_RADIUS, self._may_align)
        offsets = get_run_offsets(labels)
        run_indices = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        pair_batches = []
        pair_counts = np.zeros(len(sizes), np.int64)
        is_paired = np.zeros(len(run_indices), bool)
        best_ranks = np.full(
            len(run_indices), unmatched_rank := (SAMPLE_RADIUS + 1) << 32
        )

        def update_best_ranks(pairs: np.ndarray) -> None:
            ranks = self._distances(pairs).astype(np.int64) << 32 | pairs[1]
            np.minimum.at(best_ranks, pairs[0], ranks)

        for rows in map(np.sort, runs.dense()):
            is_paired[rows], pair_counts[run_indices[rows[0]]] = True, len(rows) + 1
            pairs = np.stack(
                np.meshgrid(rows, rows[:_DENSE_NEIGHBOUR_THRESHOLD])
            ).reshape(2, -1)
            update_best_ranks(self.close(pairs[:, pairs[0] > pairs[1]]))
        for pairs in runs.sparse_pairs(
            self._lengths, self._rule.min_similarity - 2 / NUM_POSITIONS
        ):
            pairs = np.stack([pairs.max(axis=0), pairs.min(axis=0)])[
                :, self._may_align(*pairs)
            ]
            is_paired[pairs] = True
            np.add.at(pair_counts, pair_runs := run_indices[pairs[0]], 1)
            pair_batches.append(pairs[:, pair_counts[pair_runs] <= sizes[pair_runs]])
            update_best_ranks(pairs)

        is_dense = (pair_counts > row_sums(is_paired, offsets, np.int64))[run_indices]
        sparse_pairs = _concat_pairs(pair_batches)
        dense_rows = np.flatnonzero(is_dense & (best_ranks < unmatched_rank))
        pairs = np.hstack(
            [
                sparse_pairs[:, ~is_dense[sparse_pairs[0]]],
                [dense_rows, best_ranks[dense_rows] & 0xFFFFFFFF],
            ]
        )
        candidates = np.empty(pairs.shape[1], _PAIR_DTYPE)
        candidates["keys"], candidates["length"] = keys[pairs.T], self._lengths[
            pairs
        ].max(axis=0)
        candidates["distance"], candidates["due"] = (
            self._distances(pairs),
            ~is_dense[pairs[0]],
        )
        return candidates, _assign_home_cells(self._members[is_dense & is_paired])

    def close(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that are within ``SAMPLE_RADIUS`` and whose band may align."""
        pairs = pairs[:, self._distances(pairs) <= SAMPLE_RADIUS]
        return pairs[:, self._may_align(*pairs)]

    def _distances(self, pairs: np.ndarray) -> np.ndarray:
        return _differing(*([words[side] for words in self._bits] for side in pairs))

    def _may_align(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check the edit-distance lower bound from length differences before and after the band."""
        shift = self._places[left] - self._places[right]
        min_edits = np.abs(shift) + np.abs(
            self._lengths[left] - self._lengths[right] - shift
        )
        max_length = np.maximum(self._lengths[left], self._lengths[right]) + 1
        return (
            min_edits
            <= (1 - self._rule.min_similarity + 2 / NUM_POSITIONS) * max_length
        )


class _DenseRunCell:
    """Matches dense-run lines in their home ``cell``, given ``component`` and all ``members``.

    Pairs are generated in batches within the task and are never shuffled. Two lines that are close
    in several runs are paired only in the home cell with the smallest id, and only in a ``tile``
    where their ``side`` differs.
    """

    def __init__(self, rule: LineRule, lines: pa.Table) -> None:
        self._rule, self._lines = rule, lines
        members, line_indices = records(lines["members"], _MEMBER_DTYPE)
        is_relevant = members["home"] <= lines["cell"].to_numpy()[line_indices]
        self._members, self._line = members[is_relevant], (
            line_indices := line_indices[is_relevant]
        )
        cells, tiles, sides = (
            lines[name].to_numpy()[line_indices] for name in ("cell", "tile", "side")
        )
        self._at_home = self._members["home"] == cells
        run_keys = mix64(self._members["run"]) + mix64(
            mix64(cells) + tiles.astype(np.uint64)
        )

        self._order = order = np.lexsort((sides, run_keys))
        run_offsets = get_run_offsets(run_keys[order])
        side_offsets = np.union1d(run_offsets, get_run_offsets(sides[order]))
        self._starts, self._counts = np.empty((2, len(order)), np.int64)
        self._starts[order] = side_offsets[offsets_to_row_indices(side_offsets) + 1]
        self._counts[order] = (
            run_offsets[offsets_to_row_indices(run_offsets) + 1] - self._starts[order]
        )

    def slices(self) -> np.ndarray:
        """Return the number of slices each line's cell needs, or 0 if the cell has no pairs."""
        cell_indices = np.unique(self._lines["cell"].to_numpy(), return_inverse=True)[1]
        tile_counts = (
            np.bincount(cell_indices[self._line], self._counts)
            / self._rule.tile_comparisons
        )
        return np.ceil(np.sqrt(tile_counts)).astype(np.int64)[cell_indices]

    def suspects(self) -> pa.Table:
        """Return the candidate lines whose text is needed by ``links``."""
        is_candidate = np.zeros(len(self._lines), bool)
        for pairs in self._pairs():
            is_candidate[pairs] = True
        return self._lines.filter(is_candidate)

    def links(self) -> pa.Table:
        """Verify pairs by their ``text`` and return enough edges to connect all similar pairs."""
        groups = np.unique(self._lines["component"].to_numpy(), return_inverse=True)[1]
        texts = _normalise_lines(self._lines)
        min_similarity = self._rule.min_similarity
        edge_batches = _iter_verified_edges(
            texts, groups, self._pairs(), min_similarity
        )
        edge_keys = self._lines["key"].to_numpy()[_concat_pairs(edge_batches)]
        return pa.table(list(find_component_roots(*edge_keys)), ["source", "target"])

    def _pairs(self) -> Iterator[np.ndarray]:
        """Yield candidate pairs by comparing each line with the later sides of each of its runs."""
        band_cell = _BandCell(self._rule, self._members)
        line_indices = self._line
        counts = self._counts
        offsets = get_run_offsets(line_indices)
        for batch in iter_bounded_slices(
            row_sums(counts, offsets), _DISTANCES_PER_BATCH
        ):
            probe_rows = np.arange(offsets[batch.start], offsets[batch.stop])
            candidate_rows = self._order[
                concat_ranges(self._starts[probe_rows], counts[probe_rows])
            ]
            left, right = band_cell.close(
                np.stack([probe_rows.repeat(counts[probe_rows]), candidate_rows])
            )
            packed_pairs = np.sort(
                line_indices[left] << 32
                | line_indices[right] << 1
                | self._at_home[left]
            )
            packed_pairs = packed_pairs[get_run_offsets(packed_pairs >> 1)[:-1]]
            if len(packed_pairs := packed_pairs[packed_pairs & 1 == 1]):
                yield np.stack([packed_pairs >> 32, (packed_pairs & 0xFFFFFFFF) >> 1])


def _assign_single_tile(lines: pa.Table) -> pa.Table:
    tiles = pa.array(np.zeros(len(lines), np.int64))
    return lines.append_column("tile", tiles).append_column("side", lines["component"])


def _assign_tiles(lines: pa.Table, slices: np.ndarray) -> pa.Table:
    """Hash-partition components into slices, with one tile per slice and per pair of slices."""
    line_indices = offsets_to_row_indices(lengths_to_offsets(slices))
    other_slice = concat_ranges(np.zeros_like(slices), slices)
    components = lines["component"].to_numpy()[line_indices]
    line_slice = mix64(components).view(np.int64) % slices[line_indices]
    tiles = np.minimum(line_slice, other_slice) * slices[line_indices] + np.maximum(
        line_slice, other_slice
    )
    tiled = lines.take(line_indices).append_column("tile", pa.array(tiles))
    return tiled.append_column(
        "side", pa.array(np.where(line_slice == other_slice, components, line_slice))
    )


def _iter_verified_edges(
    texts: list[str],
    groups: np.ndarray,
    pair_batches: Iterable[np.ndarray],
    min_similarity: float,
) -> Iterator[np.ndarray]:
    """Yield enough edges to connect all similar pairs. ``groups`` has zero-based component ids."""
    for pairs in _rebatch_pairs(pair_batches):
        pairs = pairs[:, np.not_equal(*groups[pairs])]
        rows, local_indices = np.unique(pairs.ravel(), return_inverse=True)
        batch_texts = [texts[row] for row in rows.tolist()]
        edges = pairs[
            :,
            are_pairs_similar(
                batch_texts, local_indices.reshape(pairs.shape), min_similarity
            ),
        ]
        group_roots, (nodes, roots) = np.arange(len(texts)), find_component_roots(
            *groups[edges]
        )
        group_roots[nodes] = roots
        groups = group_roots[groups]
        yield np.stack(find_component_roots(*edges))


def _rebatch_pairs(pair_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, count = [], 0
    for pairs in pair_batches:
        pending.append(pairs)
        if (count := count + pairs.shape[1]) >= _PAIRS_PER_BATCH:
            yield np.hstack(pending)
            pending, count = [], 0
    if count:
        yield np.hstack(pending)


def _members(lines: pa.Table) -> np.ndarray:
    """Build member records, giving each slice of a skewed bucket its own run per band."""
    members = np.zeros(len(lines), _MEMBER_DTYPE)
    for name in (*dict(_SKETCHED_LINE_FIELDS), "place"):
        members[name] = lines[name].to_numpy()
    members["run"] = (lines["band"].to_numpy().astype(np.int64) << 32) + lines[
        "cell"
    ].to_numpy()
    return members


def _assign_home_cells(members: np.ndarray) -> np.ndarray:
    """Assign home cells by each run's minimum key, which tends to co-locate overlapping runs."""
    offsets = get_run_offsets(members["run"])
    sizes = np.diff(offsets)
    min_keys = np.minimum.reduceat(members["key"], offsets[:-1])
    partition_keys = np.where(
        sizes <= _MAX_SHARED_RUN_LENGTH, min_keys, members["run"][offsets[:-1]]
    )
    members["home"] = mix64(partition_keys).astype(np.int32).repeat(sizes)
    return members


def _build_candidate_table(
    table: int,
    cells: np.ndarray,
    keys: np.ndarray,
    fingerprints: np.ndarray,
    lengths: np.ndarray,
    members: pa.Array | None = None,
) -> pa.Table:
    columns = {
        "table": np.full(len(keys), table, np.int32),
        "cell": cells.astype(np.int32),
        "key": keys,
        "fingerprint": fingerprints,
        "length": lengths,
        "members": pa.nulls(len(keys), pa.binary()) if members is None else members,
    }
    return pa.table(columns)


def _concat_pairs(pair_batches: Iterable[np.ndarray]) -> np.ndarray:
    return np.hstack([np.empty((2, 0), np.int64), *pair_batches])


def _filter_shared_bands(lines: pa.Table) -> pa.Table:
    """Deduplicate lines within each band and drop bands that contain only one line."""
    bands = lines["band"].to_numpy()
    keys = to_uint64(lines["key"])
    packed_rows = np.sort(bands.astype(np.int64) << 32 | np.arange(len(bands)))
    is_same_band = np.diff(packed_rows >> 32) == 0
    shared_rows = (
        packed_rows[np.append(is_same_band, False) | np.append(False, is_same_band)]
        & 0xFFFFFFFF
    )
    if not len(shared_rows):
        return lines.slice(0, 0)
    order = shared_rows[
        np.argsort(bands[shared_rows].astype(np.uint64) << 32 | keys[shared_rows] >> 32)
    ]
    bands, keys = bands[order], keys[order]
    is_first = np.append(True, (bands[1:] != bands[:-1]) | (keys[1:] != keys[:-1]))
    sizes = np.diff(get_run_offsets(bands[is_first]))
    return lines.take(order[is_first][np.repeat(sizes > 1, sizes)])


def _normalise_lines(lines: pa.Table) -> list[str]:
    chunks = iter_text_chunks(lines["text"].combine_chunks())
    return [text for _, chunk in chunks for text in LineWords(chunk).normalised()]


def _differing(ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the Hamming distances between bit strings stored as 64-bit words."""
    first, *rest = (np.bitwise_count(a ^ b) for a, b in zip(ours, theirs, strict=True))
    return sum(rest, first)


class _Runs:
    """Groups rows into runs by label. A run is dense if it has too many close pairs to enumerate.

    If ``density_filter`` is given, only close pairs that satisfy it count towards density.
    """

    def __init__(
        self,
        labels: np.ndarray,
        bits: Sequence[np.ndarray],
        max_bits: int,
        density_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> None:
        self._labels = labels
        self._bits = bits
        self._max_bits = max_bits
        self._order = np.argsort(labels)
        self._bounds = get_run_offsets(labels[self._order])
        is_close = self._close([words[self._order] for words in bits], 1, len(labels))
        if density_filter:
            is_close &= density_filter(self._order[:-1], self._order[1:])
        neighbour_counts = row_sums(np.append(is_close, False), self._bounds, np.int32)
        self._is_dense = neighbour_counts >= _DENSE_NEIGHBOUR_THRESHOLD

    def dense(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each dense run."""
        for run in np.flatnonzero(self._is_dense):
            yield self._order[self._bounds[run] : self._bounds[run + 1]]

    def sparse_pairs(
        self, lengths: np.ndarray | None = None, min_length_ratio: float = 0.0
    ) -> Iterator[np.ndarray]:
        """Yield batches of close pairs from the runs that are not dense.

        Each row is compared with the row ``gap`` positions later. Sorting the widest runs first
        keeps the rows still to be compared at that gap in a contiguous prefix. Given ``lengths``,
        a row may skip rows more than one character below ``min_length_ratio`` times its length.
        """
        order, sizes = self._order, np.diff(self._bounds)
        widths = sizes
        if lengths is not None:
            run_keys = offsets_to_row_indices(self._bounds) << 32
            order = order[np.argsort(run_keys | lengths[order])]
            # Window starts are non-decreasing, so only a sample of them needs to be looked up.
            min_lengths = np.maximum(
                min_length_ratio * lengths[order[::_LOOKUP_STEP]] - 1, 0
            ).astype(np.int64)
            window_starts = np.searchsorted(
                run_keys | lengths[order], run_keys[::_LOOKUP_STEP] | min_lengths
            )
            max_gaps = (
                np.arange(len(order)) - window_starts.repeat(_LOOKUP_STEP)[: len(order)]
            )
            widths = np.minimum(
                np.maximum.reduceat(max_gaps, self._bounds[:-1]) + 1, sizes
            )
        widths = np.where(self._is_dense, 0, widths)
        widest_first = np.argsort(-widths)[: np.count_nonzero(widths > 1)]
        widths = widths[widest_first]
        sizes = sizes[widest_first]
        order = order[concat_ranges(self._bounds[widest_first], sizes)]
        sorted_bits = [words[order] for words in self._bits]
        gaps = np.arange(1, widths.max(initial=0))
        ends = lengths_to_offsets(sizes)[np.searchsorted(-widths, -gaps)]
        pending = []
        count = 0
        for gap, end in zip(gaps.tolist(), ends.tolist(), strict=True):
            (close_indices,) = self._close(sorted_bits, gap, end).nonzero()
            if len(close_indices):
                pending.append((close_indices, close_indices + gap))
                count += len(close_indices)
            if pending and (count > _PAIRS_PER_BATCH or gap == len(gaps)):
                pairs = order[np.concatenate(pending, axis=1)]
                yield pairs[:, np.equal(*self._labels[pairs])]
                pending, count = [], 0

    def _close(
        self, sorted_bits: Sequence[np.ndarray], gap: int, end: int
    ) -> np.ndarray:
        left = [words[: end - gap] for words in sorted_bits]
        right = [words[gap:end] for words in sorted_bits]
        return _differing(left, right) <= self._max_bits


class _VerifiedUnionFind:
    """Union-find over lines that merges two sets only after verifying a pair of similar texts."""

    def __init__(
        self, texts: list[str], components: np.ndarray, min_similarity: float
    ) -> None:
        self.links: list[tuple[int, int]] = []
        self.refused = np.zeros(len(texts), bool)
        self._texts = texts
        self._min_similarity = min_similarity
        _, first_rows, component_indices = np.unique(
            components, return_index=True, return_inverse=True
        )
        self._parents = first_rows[component_indices].tolist()

    def connect(self, left: int, right: int) -> bool:
        """Merge the rows' sets if distinct and their texts match. Return whether they share a set."""
        left_root = self._root(left)
        right_root = self._root(right)
        if left_root == right_root:
            return True
        if not similar(self._texts[left], self._texts[right], self._min_similarity):
            self.refused[right] = True
            return False
        self._parents[right_root] = left_root
        self.links.append((left, right))
        return True

    def roots(self) -> np.ndarray:
        """Return the root of each row's set."""
        return np.array([self._root(row) for row in range(len(self._parents))])

    def _root(self, row: int) -> int:
        parents = self._parents
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row
