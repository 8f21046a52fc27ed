"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words where a mask is 1 and skips those where it is 0. Benchmark seeds are
joined with document seeds, and each hit is verified by comparing the surrounding words.
The benchmark side of the join is broadcast, so document text and seeds are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from pitwall.llm.arrays import (
    HashFilter,
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from pitwall.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    select_docs_with_digest,
    store,
)
from pitwall.llm.tasks import share, iter_text_chunks
from pitwall.llm.words import TokenizedTexts
from pitwall.operators.joins import union_by_name

_HITS_PER_BATCH = 1 << 15
_OVERLAP_SCHEMA = (
    "doc_id long, digest long, item_id long, first_word long, last_word long"
)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. Items shorter than the window are
    matched in full, with the substitution limit scaled proportionally and rounded down: by default
    one for 7 or more words, and none otherwise.
    Increase ``shortest_item`` to skip items short enough to occur in ordinary text by chance.
    The masks are validated to guarantee a seed hit in every overlap, wherever the mismatches fall.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 1
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        seed_positions = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seed_positions):
                raise ValueError(
                    f"The masks miss an overlap that differs at words {mismatches}"
                )

    def needed(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of matching words per window for each item length."""
        window_sizes = np.minimum(item_lengths, self.window)
        return window_sizes - window_sizes * self.substitutions // self.window

    def piece_words(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the segment length, in words, used to seed short items.

        There are more segments than allowed substitutions, so at least one matches exactly.
        """
        return item_lengths // (item_lengths - self.needed(item_lengths) + 1)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    part_bytes: int = 1 << 23,
) -> DataFrame:
    """Return one row per document and benchmark item that overlap according to ``rule``.

    Each row has ``doc_id``, the text's ``digest``, ``item_id``, and the zero-based ``first_word``
    and ``last_word`` spanned by the overlaps in the document. Matching ignores case and
    punctuation. The benchmark is indexed in partitions of about ``part_bytes`` of text to limit
    the size of each broadcast; the documents are scanned once per partition.
    """
    items = benchmark.select(col("item_id").cast("long"), "text").filter(
        "text IS NOT NULL"
    )
    items = store(items.distinct(), octet_length("text"))
    num_parts = max(math.ceil(items.size_bytes / part_bytes), 1)
    overlap_dfs = []
    for part in range(num_parts):
        part_df = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        )
        index = share(docs.sparkSession, _SeedIndex(part_df.toArrow(), rule))
        overlap_dfs.append(
            store(
                select_docs_with_digest(docs).mapInArrow(
                    partial(_scan_for_overlaps, index), _OVERLAP_SCHEMA
                )
            ).rows
        )
        index.unpersist()
    span_aggs = [
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    ]
    return (
        union_by_name(overlap_dfs)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(*span_aggs)
    )


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` array of results from ``find_overlaps``.

    Null and empty texts on either side never match, and an empty benchmark flags no documents.
    Long texts are not truncated. All matching items are listed in ID order, including items with
    identical text. Null IDs are treated as ordinary IDs, duplicate rows get identical results, and
    empty input gives empty output. Existing ``contaminated`` and ``overlaps`` columns are
    overwritten; all other columns are preserved.
    """
    overlap_list = array_sort(
        collect_list(struct("item_id", "first_word", "last_word"))
    )
    per_document = overlaps.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        overlap_list.alias("overlaps")
    )
    flagged = attach(docs, store(per_document, 40 * F.size("overlaps")))
    flagged = flagged.withColumn("contaminated", col("overlaps").isNotNull())
    return flagged.withColumn("overlaps", coalesce("overlaps", array()))


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return attach(
        docs, store(overlaps.select(*DOCUMENT_KEY_COLUMNS).distinct()), "left_anti"
    )


class _SeedIndex:
    """Word hashes of benchmark items, with an inverted index from seed to word positions."""

    def __init__(self, items: pa.Table, rule: OverlapRule) -> None:
        hashes = [np.empty(0, np.uint64)]
        lengths = [np.empty(0, np.int64)]
        for _, texts in iter_text_chunks(items["text"].combine_chunks()):
            words = TokenizedTexts(texts)
            hashes.append(words.hashes())
            lengths.append(np.diff(words.offsets))
        self.item_ids = items["item_id"].combine_chunks()
        self._rule = rule
        self._words = np.concatenate(hashes)
        self._offsets = lengths_to_offsets(np.concatenate(lengths))

        item_idx = offsets_to_row_indices(self._offsets)
        remaining = self._offsets[item_idx + 1] - np.arange(len(item_idx))
        item_lengths = np.diff(self._offsets)[item_idx]
        eligible = item_lengths >= rule.shortest_item
        short = item_lengths < rule.window
        seed_specs = [
            (mask, eligible & ~short & (remaining >= len(mask))) for mask in rule.masks
        ]
        segment_sizes = np.where(eligible & short, rule.piece_words(item_lengths), 0)
        for size in np.unique(segment_sizes[segment_sizes > 0]).tolist():
            seed_specs.append(
                ("1" * size, (segment_sizes == size) & (remaining % size == 0))
            )
        starts = [(mask, np.flatnonzero(is_start)) for mask, is_start in seed_specs]
        self._masks = sorted({mask for mask, pos in starts if len(pos)})
        seeds = np.concatenate([_seeds(self._words, mask)[pos] for mask, pos in starts])
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._starts = np.concatenate([pos for _, pos in starts])[order]
        self._filter = HashFilter(seeds)

    def overlaps(self, words: TokenizedTexts) -> Iterator[pa.Table]:
        """Yield batches of verified hits: ``text``, ``item``, and ``first`` and ``last`` word."""
        hashes = words.hashes()
        for mask in self._masks:
            seeds = _seeds(hashes, mask)
            starts = self._filter.candidates(seeds)
            first = np.searchsorted(self._seeds, seeds[starts])
            counts = np.searchsorted(self._seeds, seeds[starts], "right") - first
            for batch in iter_bounded_slices(counts, _HITS_PER_BATCH):
                item_pos = self._starts[concat_ranges(first[batch], counts[batch])]
                if len(item_pos):
                    doc_pos = np.repeat(starts[batch], counts[batch])
                    yield self._verified(hashes, words.offsets, doc_pos, item_pos)

    def _verified(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> pa.Table:
        """Verify each candidate hit by comparing every window that contains its first word."""
        window = self._rule.window
        shifts = np.arange(1 - window, window)
        doc_idx, doc_words, in_doc = _get_context_windows(
            hashes, offsets, doc_pos, shifts
        )
        item_idx, item_words, in_item = _get_context_windows(
            self._words, self._offsets, item_pos, shifts
        )
        matches = (doc_words == item_words) & in_doc & in_item

        prefix_sums = np.pad(matches.cumsum(axis=1), ((0, 0), (1, 0)))
        item_lengths = self._offsets[item_idx + 1] - self._offsets[item_idx]
        min_matches = self._rule.needed(item_lengths)
        passing = (
            prefix_sums[:, window:] - prefix_sums[:, :-window] >= min_matches[:, None]
        )
        earliest = passing.argmax(axis=1)
        latest = window - 1 - passing[:, ::-1].argmax(axis=1)
        positions = np.arange(len(shifts))
        matches &= (positions >= earliest[:, None]) & (
            positions < latest[:, None] + window
        )
        start = doc_pos - offsets[doc_idx]
        first = shifts[matches.argmax(axis=1)]
        last = shifts[::-1][matches[:, ::-1].argmax(axis=1)]
        hits = pa.table(
            {
                "text": doc_idx,
                "item": item_idx,
                "first": start + first,
                "last": start + last,
            }
        )
        return hits.filter(passing.any(axis=1))


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced seed hash at every word position where the mask fits."""
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for offset, factor in enumerate(
        mix64(np.arange(len(mask)) + (int(mask, 2) << 8)) | 1
    ):
        if mask[offset] == "1":
            seeds += hashes[offset : offset + len(seeds)] * factor
    return seeds


def _get_context_windows(
    hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each start's text index, surrounding word hashes, and a mask of those in that text."""
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    positions = starts[:, None] + shifts
    in_bounds = (positions >= offsets[text_idx, None]) & (
        positions < offsets[text_idx + 1, None]
    )
    return text_idx, hashes.take(positions, mode="clip"), in_bounds


def _scan_for_overlaps(
    index: Broadcast[_SeedIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            for hits in index.value.overlaps(TokenizedTexts(texts)):
                pairs = hits.group_by(["text", "item"], use_threads=False)
                spans = pairs.aggregate([("first", "min"), ("last", "max")])
                columns = {
                    **{
                        name: batch[name][rows].take(spans["text"])
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "item_id": index.value.item_ids.take(spans["item"]),
                    "first_word": spans["first_min"],
                    "last_word": spans["last_max"],
                }
                yield from pa.table(columns).to_batches()
