"""Exact and near-duplicate line removal across a corpus.

1. Normalise each line and compute its hash, SimHash, length and character n-gram sketch. Each task
   deduplicates identical lines locally before candidate generation.
2. Generate candidates by joining on pigeonhole blocks, which finds lines with close fingerprints,
   and on LSH bands of the sketches, which finds similar lines with distant fingerprints.
3. Fetch the text of the candidates only, and verify their edit similarity.
4. Compute connected components over the verified edges and keep the first occurrence in each.

Large candidate groups are never expanded into all pairs. Each line is first verified against its
most likely match. Lines still in different components go to the group's task, which verifies each
pair once. A group with too many pairs for one task is split into tiles across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitwall.llm.arrays import (
    compute_simhashes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    get_run_offsets,
)
from pitwall.llm.components import (
    EDGE_SCHEMA,
    update_connected_components,
    find_connected_components,
    with_settled_flag,
)
from pitwall.llm.line_bands import NUM_BANDS, SKETCH_DTYPE, compute_line_sketches
from pitwall.llm.line_matching import (
    PAIR_TABLE_ID,
    LineRule,
    band_findings,
    merge_band_candidates,
    block_suspects,
    find_similar_line_edges,
    find_unresolved_candidates,
)
from pitwall.llm.line_words import LineWords
from pitwall.llm.pigeonhole import BlockingScheme, plan_blocks
from pitwall.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    SHUFFLE_CLEANUP_SETTINGS,
    MaterialisedTable,
    attach,
    find_skewed_groups,
    select_docs_with_digest,
    store,
    salt_skewed_groups,
)
from pitwall.llm.tasks import binary, records, iter_text_chunks
from pitwall.operators.joins import union_by_name
from pitwall.session import materialize_with, session_settings

_BUCKET_ROWS = 1 << 14
_CHARS_PER_SLICE = 1 << 25
_PACK_BUFFER_ENTRIES = 1 << 19
# Sized to fit in the CPU cache and in memory that both Python and Spark reuse.
_ENTRIES_PER_BATCH = 1 << 15
_ENTRIES_PER_TASK = 1 << 22
_BUNDLES_PER_CHUNK = 16
# Lines are compared once in an explicit pair but many times in a cell, so cell batches are smaller.
_PAIR_BATCH_BYTES = 1 << 23
_CELL_BATCH_BYTES = 1 << 22
_SEEN_CACHE_SIZE = 1 << 17
_CHUNK_BYTES = 1 << 19
# Shuffle the bands of a large corpus in several passes, so only one pass is on disk at a time.
_MAX_PASSES = 3
_LEAST_LINES_PER_TURN = 1 << 17
# Intermediate tables are mostly hashes, for which Parquet would build a dictionary and discard it.
_SPARK_SETTINGS = {**SHUFFLE_CLEANUP_SETTINGS, "parquet.enable.dictionary": "false"}
_ENTRY_DTYPE = np.dtype([("key", "i8"), ("fingerprint", "i8"), ("length", "i4")])
_BAND_ENTRY_DTYPE = np.dtype(
    [*_ENTRY_DTYPE.descr, ("sample", "i8"), ("band", "i4"), ("place", "i1")]
)
_SKETCHED_LINE_DTYPE = np.dtype(
    [("key", "i8"), ("length", "i4"), ("sketch", SKETCH_DTYPE)]
)
# Exact duplicates match on both columns. Near-duplicates use their component ID and 0 instead.
_GROUP_COLUMNS = ("key", "fingerprint")
_LINE_SCHEMA = "key long, fingerprint long, length int"
_PACK_SCHEMA = "table int, bucket long, pack long, load double, entries binary"
_UNPACKED_SCHEMA = (
    f"table int, bucket long, {_LINE_SCHEMA}, sample long, band int, place byte"
)
_BAND_MATCH_SCHEMA = "part long, pairs binary, members binary"
_CANDIDATE_SCHEMA = f"table int, cell int, {_LINE_SCHEMA}, members binary"
_UNRESOLVED_CANDIDATE_SCHEMA = (
    f"{_CANDIDATE_SCHEMA}, component long, tile long, side long"
)
_OCCURRENCE_SCHEMA = """doc_id long, digest long, line int, key long, fingerprint long, new boolean,
    signatures binary, sketches binary"""


def deduplicate_lines(
    docs: DataFrame,
    max_bits: int = 6,
    min_similarity: float = 0.8,
    slice_rows: int = 1 << 16,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their 0-based indices in ``removed_lines``.

    Lines are split on line feeds and compared as lower-cased words without punctuation. Two lines
    match if they are a candidate pair with an edit similarity of at least ``min_similarity``. They
    are always candidates if the SimHashes of their word sets differ in at most ``max_bits`` bits,
    and otherwise if they share a band (see ``line_bands``) and much of their sample. False
    negatives are possible, mainly when many small edits are spread across the whole line.

    Each connected component keeps the occurrence with the smallest ``doc_id`` and line number,
    unmodified. Skew handling loses no matches: a skewed bucket is split so that a task holds at
    most about twice ``slice_rows`` lines, and each line outside the bucket's largest component is
    still paired with every line of the bucket in some task.

    Lines with no words are always kept, so null and empty texts are unchanged; a text with all its
    lines removed becomes empty. Long texts and lines are compared in full. Null IDs sort first,
    and a hash of the text breaks ties between equal IDs. Duplicate rows count as one document and
    all get the same result. Empty input gives empty output. Other columns pass through; an
    existing ``removed_lines`` column is overwritten.
    """
    with session_settings(docs.sparkSession, _SPARK_SETTINGS):
        removals = _find_lines_to_remove(
            select_docs_with_digest(docs), max_bits, min_similarity, slice_rows
        )
    return _apply_line_removals(attach(docs, removals))


def _find_lines_to_remove(
    texts: DataFrame, max_bits: int, min_similarity: float, slice_rows: int
) -> MaterialisedTable:
    occurrences, metrics = materialize_with(
        texts.mapInArrow(_extract_occurrences, _OCCURRENCE_SCHEMA),
        total=F.count("*"),
        lines=count_if("new"),
    )
    num_lines = metrics["lines"]
    blocks = plan_blocks(max_bits, num_lines, _BUCKET_ROWS, spare_blocks=1)
    searches = [
        _build_block_search(occurrences, num_lines, blocks, slice_rows),
        *_iter_band_searches(occurrences, num_lines, len(blocks.tables), slice_rows),
    ]
    rule = LineRule(blocks, max_bits, min_similarity)
    # With the bundle columns pruned, the occurrences need far fewer tasks than file sizes suggest.
    coalesced = occurrences.coalesce(
        _estimate_num_tasks(occurrences, 4 * metrics["total"])
    )
    components = _find_line_components(
        texts, coalesced.filter("new"), searches, rule, slice_rows
    )

    duplicates = _find_duplicate_occurrences(coalesced, components)
    position = struct(*DOCUMENT_KEY_COLUMNS, "line")
    first_occurrences = store(
        duplicates.groupBy(*_GROUP_COLUMNS).agg(F.min(position).alias("keeper")), 32
    )
    removals = (
        duplicates.join(first_occurrences.for_join, list(_GROUP_COLUMNS))
        .filter(position != col("keeper"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(array_sort(collect_set("line")).alias("removed_lines"))
    )
    return store(removals, 16 + 4 * size("removed_lines"))


def _find_duplicate_occurrences(
    occurrences: DataFrame, groups: MaterialisedTable
) -> DataFrame:
    """Return all occurrences of exact and near-duplicate lines, each with its group key."""
    components = groups.rows.toDF("key", "linked")
    keys = occurrences.select("key").unionByName(components, allowMissingColumns=True)
    counts = keys.groupBy("key").agg(
        F.count("*").alias("count"), F.max("linked").alias("linked")
    )
    duplicate_keys = store(counts.filter("count > 1").drop("count"))
    return occurrences.join(duplicate_keys.for_join, "key").selectExpr(
        "nvl(linked, key) AS key",
        "nvl2(linked, 0, fingerprint) AS fingerprint",
        *DOCUMENT_KEY_COLUMNS,
        "line",
    )


class _CandidateSearch(NamedTuple):
    """Packed entries for one shuffle, with their dtype, approximate count and skewed buckets."""

    packs: DataFrame
    entry: np.dtype
    entries: int
    crowded: MaterialisedTable

    def in_cells(
        self, search: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``search`` to each slice of each bucket independently."""
        dtype = self.entry
        salted = salt_skewed_groups(self.packs, self.crowded, "pack")
        cells = salted.select(
            "table", F.hash("bucket", "slice").alias("cell"), "entries"
        )
        cells = cells.repartition(
            _estimate_num_tasks(cells, self.entries), "table", "cell"
        )
        return _in_cells(
            cells, lambda rows: search(_unpack_entries(dtype, rows)), schema
        )

    def sliced_entries(self) -> DataFrame:
        """Return the unpacked entries of buckets that were split into multiple slices."""
        skewed = salt_skewed_groups(self.packs, self.crowded, "pack").filter(
            "slices > 1"
        )
        packs = skewed.select("table", "bucket", "entries")
        unpack = partial(_unpack_entries, self.entry)
        return packs.mapInArrow(lambda batches: map(unpack, batches), _UNPACKED_SCHEMA)


def _estimate_num_tasks(rows: DataFrame, entries: int) -> int:
    """Return the fewest tasks needed, rounded up to full waves; each has fixed Python overhead."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(entries / _ENTRIES_PER_TASK / cores), 1)


def _build_block_search(
    occurrences: DataFrame, lines: int, blocks: BlockingScheme, slice_rows: int
) -> _CandidateSearch:
    """Build the candidate search over the SimHash block tables."""
    signatures = _select_bundles(occurrences, "signatures")
    pack_fn = partial(_pack_block_entries, blocks, slice_rows)
    num_entries = lines * len(blocks.tables)
    packs = signatures.coalesce(
        _estimate_num_tasks(signatures, num_entries)
    ).mapInArrow(pack_fn, _PACK_SCHEMA)
    return _CandidateSearch(
        packs,
        _ENTRY_DTYPE,
        num_entries,
        _find_skewed_buckets(signatures, pack_fn, num_entries, slice_rows),
    )


def _select_bundles(occurrences: DataFrame, column: str) -> DataFrame:
    return occurrences.filter(col(column).isNotNull()).select(
        "key", col(column).alias("bundle")
    )


def _iter_band_searches(
    occurrences: DataFrame, lines: int, table: int, slice_rows: int
) -> Iterator[_CandidateSearch]:
    """Yield one candidate search per pass, each over a subset of the band table's buckets."""
    num_buckets = max(math.ceil(lines * NUM_BANDS / (4 * _BUCKET_ROWS)), 1)
    sketches = _select_bundles(occurrences, "sketches")

    def make_pack_fn(pass_index: int, num_passes: int) -> Callable:
        return partial(
            _pack_band_entries,
            table,
            range(pass_index, num_buckets, num_passes),
            slice_rows,
        )

    skewed_buckets = _find_skewed_buckets(
        sketches, make_pack_fn(0, 1), lines * NUM_BANDS, slice_rows
    )
    num_passes = min(max(lines // _LEAST_LINES_PER_TURN, 1), _MAX_PASSES)
    num_entries = lines * NUM_BANDS // num_passes
    for pass_index in range(num_passes):
        packs = sketches.coalesce(
            _estimate_num_tasks(sketches, num_entries)
        ).mapInArrow(make_pack_fn(pass_index, num_passes), _PACK_SCHEMA)
        yield _CandidateSearch(packs, _BAND_ENTRY_DTYPE, num_entries, skewed_buckets)


def _find_skewed_buckets(
    lines: DataFrame, pack_fn: Callable, entries: int, slice_rows: int
) -> MaterialisedTable:
    """Find buckets that need multiple slices. A sample of lines suffices when slices are large."""
    sample_step = max(slice_rows >> 12, 1)
    sample = lines.filter(pmod("key", lit(sample_step)) == 0)
    sample_packs = sample.coalesce(
        _estimate_num_tasks(sample, entries // sample_step)
    ).mapInArrow(pack_fn, _PACK_SCHEMA)
    return find_skewed_groups(sample_packs, "bucket", col("load") * sample_step / 2)


def _find_line_components(
    texts: DataFrame,
    lines: DataFrame,
    searches: list[_CandidateSearch],
    rule: LineRule,
    slice_rows: int,
) -> MaterialisedTable:
    """Return the connected components of line keys, linking similar lines that share a bucket."""

    def merge_edges(
        groups: MaterialisedTable | None, edges: DataFrame
    ) -> MaterialisedTable:
        return store(
            update_connected_components(groups, edges)
            if groups
            else find_connected_components(edges)
        )

    def verify_and_merge(
        groups: MaterialisedTable | None,
        block_candidates: DataFrame,
        band_matches: DataFrame,
    ) -> MaterialisedTable:
        """Update the components by verifying explicit pairs, then each cell's unresolved lines."""
        grouped_matches = band_matches.repartition(num_partitions, "part").groupBy(
            "part"
        )
        band_candidates = store(
            grouped_matches.applyInArrow(
                lambda rows: merge_band_candidates(rule, rows), _CANDIDATE_SCHEMA
            )
        )
        is_pair = col("table") == PAIR_TABLE_ID
        candidate_texts = _get_candidate_texts(
            texts, lines, block_candidates.union(band_candidates.rows)
        )
        pairs = band_candidates.rows.filter(is_pair).withColumn("tile", lit(0))
        groups = merge_edges(
            groups, _verified_links(candidate_texts, _PAIR_BATCH_BYTES, pairs, rule)
        )
        cell_candidates = block_candidates.union(band_candidates.rows.filter(~is_pair))
        labelled = cell_candidates.join(
            groups.for_join.toDF("key", "component"), "key", "left"
        )
        labelled = labelled.select(
            *cell_candidates.columns, nvl("component", "key").alias("component")
        )
        batches = _group_into_batches(labelled, rule, num_partitions)
        schema = _UNRESOLVED_CANDIDATE_SCHEMA
        unresolved = store(
            batches.applyInArrow(
                lambda batch: find_unresolved_candidates(
                    rule, batch.drop_columns("batch")
                ),
                schema,
            )
        )
        if not unresolved.count:
            return groups
        return merge_edges(
            groups,
            _verified_links(candidate_texts, _CELL_BATCH_BYTES, unresolved.rows, rule),
        )

    block_search, *band_searches = searches
    num_entries = sum(search.entries for search in band_searches)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_entries // _ENTRIES_PER_TASK + 1, cores)
    block_args = partial(block_suspects, rule), _CANDIDATE_SCHEMA
    band_args = partial(band_findings, rule, num_partitions), _BAND_MATCH_SCHEMA
    band_matches = union_by_name(
        search.in_cells(*band_args) for search in band_searches
    )
    groups = verify_and_merge(None, block_search.in_cells(*block_args), band_matches)
    skewed_entries = [
        search.sliced_entries() for search in searches if search.crowded.count
    ]
    if not skewed_entries:
        return groups

    cells = _assign_comparison_cells(
        with_settled_flag(union_by_name(skewed_entries), "key", groups), slice_rows
    )
    is_band_table = col("table") == rule.band_table
    band_matches = _in_cells(cells.filter(is_band_table), *band_args)
    return verify_and_merge(
        groups, _in_cells(cells.filter(~is_band_table), *block_args), band_matches
    )


def _in_cells(
    rows: DataFrame, search: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return store(
        rows.groupBy("table", "cell").applyInArrow(
            lambda cell_rows: search(cell_rows), schema
        )
    ).rows


def _group_into_batches(
    suspects: DataFrame, rule: LineRule, batches: int, *subgroup_columns: str
) -> GroupedData:
    """Hash cells, optionally split by ``subgroup_columns``, so that many share each ``batch``.

    The block tables together get about as many batches as the pair table or the band table.
    """
    is_from_bands = col("table").isin(PAIR_TABLE_ID, rule.band_table)
    batches_per_table = when(is_from_bands, batches).otherwise(
        math.ceil(batches / rule.band_table)
    )
    batch = pmod(xxhash64("cell", *subgroup_columns), batches_per_table)
    partitioned = suspects.withColumn("batch", batch).repartition(
        batches + 1, "table", "batch"
    )
    return partitioned.groupBy("table", "batch")


def _assign_comparison_cells(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Assign lines to cells (slice pairs) so each unsettled line is compared with its whole bucket.

    A bucket's first ``open`` slices hold unsettled lines; the next ``closed`` hold settled lines.
    """
    is_settled = col("settled")
    key_hash = xxhash64("key")
    load = greatest(lit(1 / slice_rows), col("length") / _CHARS_PER_SLICE)
    slice_counts = entries.groupBy("bucket").agg(
        ceil(F.sum(when(is_settled, 0).otherwise(load))).alias("open"),
        ceil(F.sum(when(is_settled, load).otherwise(0))).alias("closed"),
    )
    slice_id = when(is_settled, col("open") + pmod(key_hash, "closed")).otherwise(
        pmod(key_hash, "open")
    )
    num_paired_slices = col("open") + when(is_settled, 0).otherwise(col("closed"))
    cell = F.hash("bucket", least("slice", "other"), greatest("slice", "other"))
    return (
        entries.join(store(slice_counts.filter("open > 0")).for_join, "bucket")
        .withColumn("slice", slice_id)
        .withColumn("other", explode(sequence(lit(0), num_paired_slices - 1)))
        .filter("slice != other OR open + closed = 1")
        .select(
            "table",
            cell.alias("cell"),
            *entries.drop("table", "bucket", "settled").columns,
        )
    )


def _get_candidate_texts(
    texts: DataFrame, lines: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Fetch the ``key`` and ``text`` of each candidate in a single scan of the documents."""
    keys = store(suspects.select("key").distinct())
    candidates_by_doc = (
        lines.join(keys.for_join, "key")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(struct("line", "key")).alias("wanted"))
    )
    candidate_docs = attach(
        texts, store(candidates_by_doc, 48 * size("wanted")), "inner"
    )
    with_text = transform(
        "wanted", lambda line: line.withField("text", get("lines", line["line"]))
    )
    candidate_texts = candidate_docs.withColumn("lines", split("text", "\n")).select(
        inline(with_text)
    )
    return store(candidate_texts.select("key", "text").dropDuplicates(["key"])).rows


def _verified_links(
    texts: DataFrame, batch_bytes: int, suspects: DataFrame, rule: LineRule
) -> DataFrame:
    """Join materialised candidates to their text; return edges between similar lines per cell."""
    total_bytes = suspects.selectExpr(
        "sum(length + nvl(octet_length(members), 0) + 96L)"
    ).first()[0]
    with_text = texts.join(suspects.hint("shuffle_hash"), "key")
    batches = _group_into_batches(
        with_text, rule, (total_bytes or 0) // batch_bytes + 1, "tile"
    )
    return batches.applyInArrow(
        lambda rows: find_similar_line_edges(rule, rows), EDGE_SCHEMA
    )


def _pack_block_entries(
    blocks: BlockingScheme, slice_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each line to one bucket per block table and yield the packed entries."""
    for entries in _rebatch_records(batches, _ENTRY_DTYPE, _PACK_BUFFER_ENTRIES):
        for table, mask in enumerate(blocks.table_masks):
            bucket_keys = entries["fingerprint"].view(np.uint64) & mask
            for order in _iter_entry_batches(np.argsort(bucket_keys)):
                yield _pack_entries(
                    table, bucket_keys[order], entries.take(order), slice_rows
                )


def _pack_band_entries(
    table: int, dealt: range, slice_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each line to one bucket per band, packing only this pass's buckets (``dealt``)."""
    for lines in _rebatch_records(
        batches, _SKETCHED_LINE_DTYPE, _PACK_BUFFER_ENTRIES * dealt.step // NUM_BANDS
    ):
        sketches = lines["sketch"]
        base_entries = np.empty(len(lines), _BAND_ENTRY_DTYPE)
        base_entries["key"], base_entries["length"] = lines["key"], lines["length"]
        base_entries["fingerprint"], base_entries["sample"] = sketches["sample"].T
        bands = sketches["bands"].ravel()
        positions = sketches["places"].ravel()
        for encoded in _iter_entry_batches(_sort_bands_by_bucket(bands, dealt)):
            band_indices = encoded & 0xFFFFFFFF
            entries = base_entries.take(band_indices // NUM_BANDS)
            entries["band"], entries["place"] = bands.take(
                band_indices
            ), positions.take(band_indices)
            yield _pack_entries(table, encoded >> 32, entries, slice_rows)


def _sort_bands_by_bucket(bands: np.ndarray, dealt: range) -> np.ndarray:
    """Return sorted ``bucket << 32 | index`` values for the bands whose bucket is in ``dealt``."""
    encoded = []
    for start in range(0, len(bands), _ENTRIES_PER_BATCH):
        buckets = _fast_mod(bands[start : start + _ENTRIES_PER_BATCH], dealt.stop)
        band_indices = np.flatnonzero(_fast_mod(buckets, dealt.step) == dealt.start)
        encoded.append(
            buckets.take(band_indices).astype(np.int64) << 32 | band_indices + start
        )
    encoded = np.concatenate(encoded)
    encoded.sort()
    return encoded


def _iter_entry_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(values), _ENTRIES_PER_BATCH):
        yield values[start : start + _ENTRIES_PER_BATCH]


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute the remainder. Faster than ``%`` because NumPy vectorises integer division."""
    return values - values // divisor * divisor


def _pack_entries(
    table: int, bucket_keys: np.ndarray, entries: np.ndarray, slice_rows: int
) -> pa.RecordBatch:
    """Pack entries with the same bucket key into binary rows for the shuffle.

    ``bucket_keys`` must be sorted. A pack's ``load`` is the fraction of a slice that its lines
    occupy: a quarter or less.
    """
    loads = np.maximum(1 / slice_rows, entries["length"] / _CHARS_PER_SLICE)
    offsets = np.union1d(
        get_run_offsets(bucket_keys), get_run_offsets(np.floor(4 * loads.cumsum()))
    )
    columns = {
        "table": np.full(len(offsets) - 1, table, np.int32),
        "bucket": (mix64(bucket_keys[offsets[:-1]]) + table).view(np.int64),
        "pack": row_sums(entries["key"], offsets),
        "load": row_sums(loads, offsets),
        "entries": binary(entries, offsets),
    }
    return pa.record_batch(columns)


def _unpack_entries(
    entry: np.dtype, packs: pa.Table | pa.RecordBatch
) -> pa.Table | pa.RecordBatch:
    """Explode packs to one row per line, keeping other columns. Fields not in ``entry`` are 0."""
    entries, pack_indices = records(packs["entries"], entry)
    lines = packs.drop_columns("entries").take(pack_indices)
    for name in _BAND_ENTRY_DTYPE.names:
        values = (
            entries[name]
            if name in entry.names
            else np.zeros(len(pack_indices), _BAND_ENTRY_DTYPE[name])
        )
        lines = lines.append_column(name, pa.array(np.ascontiguousarray(values)))
    return lines


def _rebatch_records(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, count: int
) -> Iterator[np.ndarray]:
    """Decode bundles and yield their records in batches of about ``count``."""
    buffer = bytearray()
    for batch in batches:
        buffer += records(batch["bundle"], dtype)[0].data
        if len(buffer) >= count * dtype.itemsize:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def compute_line_signatures(
    words: LineWords,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, SimHash and length of each normalised line."""
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    positions = np.arange(len(hashes)) - words.offsets[:-1].repeat(word_counts)
    keys = row_sums(mix64(hashes + positions.view(np.uint64)), words.offsets)

    # Deduplicate words per line; otherwise frequent words would dominate the SimHash of long lines.
    line_prefixes = np.arange(len(words.offsets), dtype=np.uint64) << 32
    line_word_keys = line_prefixes[:-1].repeat(word_counts) | hashes >> 32
    line_word_keys.sort()
    line_word_keys = np.delete(
        line_word_keys, np.flatnonzero(line_word_keys[1:] == line_word_keys[:-1])
    )
    fingerprints = compute_simhashes(
        mix64(line_word_keys << 32), np.searchsorted(line_word_keys, line_prefixes)
    )
    return (
        keys.view(np.int64),
        fingerprints.view(np.int64),
        words.line_lengths.astype(np.int32),
    )


def _mark_new_keys(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask of keys not yet in the ``seen`` cache and add them. A full cache is cleared."""
    if len(seen) > _SEEN_CACHE_SIZE:
        seen.clear()
    is_new = []
    for key in keys.tolist():
        is_new.append(key not in seen)
        seen.add(key)
    return np.array(is_new)


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per line containing a word. Only lines ``new`` to the task are searched."""
    seen = set()
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            offsets = lengths_to_offsets([text.count("\n") + 1 for text in texts])
            doc_indices = offsets_to_row_indices(offsets)
            words = LineWords(texts)
            keys, fingerprints, lengths = compute_line_signatures(words)
            is_new = _mark_new_keys(keys, seen) & (lengths > 0)
            new_indices, (sketches, sketched_indices) = np.flatnonzero(
                is_new
            ), compute_line_sketches(words, is_new)
            columns = {
                **{
                    name: batch[name][rows].take(doc_indices)
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "line": (np.arange(len(doc_indices)) - offsets[doc_indices]).astype(
                    np.int32
                ),
                "key": keys,
                "fingerprint": fingerprints,
                "new": is_new,
                "signatures": _build_bundle_column(
                    _ENTRY_DTYPE,
                    keys,
                    new_indices,
                    fingerprints[new_indices],
                    lengths[new_indices],
                ),
                "sketches": _build_bundle_column(
                    _SKETCHED_LINE_DTYPE,
                    keys,
                    sketched_indices,
                    lengths[sketched_indices],
                    sketches,
                ),
            }
            yield pa.record_batch(columns).filter(pa.array(lengths > 0))


def _build_bundle_column(
    dtype: np.dtype, keys: np.ndarray, lines: np.ndarray, *fields: np.ndarray
) -> pa.Array:
    """Pack the keys and ``fields`` of ``lines`` into a few rows of an otherwise null binary column.

    Passing data from Spark to Python costs far more per row than per byte. A bundle's keys share
    their low bits with its row's key, so sampling rows by key gives an unbiased sample of lines.
    """
    bundle_ids = keys[lines] % _BUNDLES_PER_CHUNK
    order = np.argsort(bundle_ids)
    offsets = get_run_offsets(bundle_ids[order])
    row_to_bundle = np.full(len(keys), -1)
    row_to_bundle[lines[order[offsets[:-1]]]] = np.arange(len(offsets) - 1)
    sorted_records = np.asarray(np.rec.fromarrays([keys[lines], *fields], dtype)).take(
        order
    )
    return binary(sorted_records, offsets).take(
        pa.array(row_to_bundle, mask=row_to_bundle < 0)
    )


def _apply_line_removals(docs: DataFrame) -> DataFrame:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    # As a separate column, the split would be inlined into a later filter and rerun for each line.
    deduplicated_text = transform(array(split("text", "\n")), join_retained_lines)[0]
    columns = {
        "text": when(col("removed_lines").isNotNull(), deduplicated_text).otherwise(
            col("text")
        ),
        "removed_lines": coalesce("removed_lines", array()),
    }
    return docs.withColumns(columns)
