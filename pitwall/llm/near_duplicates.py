"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A single global tree
would make every search visit a fixed fraction of the corpus, so fingerprints are partitioned into
pigeonhole buckets, each with its own small tree, and the trees are grouped into shards. The shards
are broadcast if their total size is small enough, and are otherwise shuffle-joined to their probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pitwall.llm.arrays import (
    compute_simhashes,
    lengths_to_offsets,
    find_component_roots,
)
from pitwall.llm.bk_tree import BKForest
from pitwall.llm.components import (
    EDGE_SCHEMA,
    update_connected_components,
    find_connected_components,
    with_settled_flag,
)
from pitwall.llm.pigeonhole import explode_into_buckets, plan_blocks
from pitwall.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    MaterialisedTable,
    attach,
    find_skewed_groups,
    select_docs_with_digest,
    get_shuffle_partitions,
    store,
    get_unused_column_name,
    salt_skewed_groups,
)
from pitwall.llm.tasks import to_list_array, per_text
from pitwall.operators.joins import join_groups

_HASH_SEED = 42
_BUCKET_ROWS = 64
_SHARD_ROWS = 1 << 16
_EDGE_MERGE_THRESHOLD = 1 << 19
_FOREST_SCHEMA = (
    "shard long, buckets array<long>, fingerprints array<long>, edges array<long>"
)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. A null text or one without words has fingerprint 0.
    """

    def hash_shingles(text: str) -> np.ndarray:
        words = text.encode().lower().split()
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        return np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        hashes = [hash_shingles(text) for text in texts]
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        return pa.array(
            compute_simhashes(np.concatenate(hashes), offsets).view(np.int64)
        )

    return per_text(compute_fingerprints, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, tree_rows: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``fingerprint``, ``component`` and ``component_id``.

    Fingerprints within Hamming distance ``max_bits`` are connected. ``component`` is the connected
    component's representative fingerprint, and ``component_id`` is its smallest document id. The
    search is exact: a bucket with more than ``tree_rows`` fingerprints is split into trees searched
    by separate tasks. Only fingerprints outside the bucket's largest component probe every tree.

    Null, empty and blank texts share fingerprint 0 and so form one group. Long texts are not
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Empty input returns no rows, and other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = store(
        select_docs_with_digest(docs).select(*DOCUMENT_KEY_COLUMNS, fingerprint)
    ).rows
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = _find_fingerprint_components(
        distinct_fingerprints, max_bits, tree_rows
    ).for_join
    assignments = distinct_fingerprints.rows.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    assignments = assignments.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = store(
        join_groups(assignments.drop("first_id"), component_ids, ["component"])
    )
    labelled_docs = doc_fingerprints.join(labels.for_join, "fingerprint")
    return labelled_docs.select(
        *DOCUMENT_KEY_COLUMNS, "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept. Ties are broken by text digest, and exact duplicate rows
    are reduced to a single copy.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_bits)
    min_id_docs = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    count_col = get_unused_column_name(docs, "repeats")
    doc_counts = min_id_docs.groupBy("component", *DOCUMENT_KEY_COLUMNS).agg(
        count("*").alias(count_col)
    )
    tiebreak_aggs = [
        F.min("digest").alias("digest"),
        min_by(count_col, "digest").alias(count_col),
    ]
    canonical_keys = store(
        doc_counts.groupBy("component", "doc_id").agg(*tiebreak_aggs).drop("component")
    )
    canonical_docs = attach(docs, canonical_keys, "inner")
    if canonical_keys.rows.filter(col(count_col) > 1).isEmpty():
        return canonical_docs.drop(count_col)
    deduplicated_docs = canonical_docs.filter(col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        canonical_docs.filter(col(count_col) == 1)
        .union(deduplicated_docs)
        .drop(count_col)
    )


def _find_fingerprint_components(
    distinct_fingerprints: MaterialisedTable, max_bits: int, tree_rows: int
) -> MaterialisedTable:
    """Return the connected components of fingerprints that have a neighbour within ``max_bits``."""
    blocks = plan_blocks(max_bits, distinct_fingerprints.count, _BUCKET_ROWS)
    entries = explode_into_buckets(
        distinct_fingerprints.rows.select("fingerprint"), blocks
    ).drop("table")
    skewed_buckets = find_skewed_groups(entries, "bucket", lit(1 / tree_rows))
    entries = salt_skewed_groups(entries, skewed_buckets, "fingerprint")
    min_shards = math.ceil(
        distinct_fingerprints.count * len(blocks.tables) / _SHARD_ROWS
    )
    num_shards = max(min_shards, get_shuffle_partitions(entries.sparkSession))

    tree_entries = _assign_to_tree(entries, "slice", num_shards)
    forests = (
        tree_entries.drop("slice")
        .groupBy("shard")
        .applyInArrow(_build_forest, _FOREST_SCHEMA)
    )
    forests = store(forests, 16 * size("fingerprints"))
    components = store(
        find_connected_components(_find_edges(tree_entries, forests, max_bits))
    )
    if not skewed_buckets.count:
        return components

    salted_entries = with_settled_flag(
        entries.filter("slices > 1"), "fingerprint", components
    )
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    unresolved_entries = salted_entries.filter("NOT settled").withColumn(
        "other", all_slices
    )
    probes = _assign_to_tree(
        unresolved_entries.filter("other != slice"), "other", num_shards
    )
    return store(
        update_connected_components(components, _find_edges(probes, forests, max_bits))
    )


def _assign_to_tree(entries: DataFrame, slice_col: str, num_shards: int) -> DataFrame:
    """Assign each entry a ``tree`` and its ``shard`` by hashing the bucket and ``slice_col``."""
    tree = xxhash64("bucket", slice_col)
    shard = pmod(tree, lit(num_shards))
    return entries.select(
        shard.alias("shard"), tree.alias("tree"), "slice", "fingerprint"
    )


def _find_edges(
    probes: DataFrame, forests: MaterialisedTable, max_bits: int
) -> DataFrame:
    """Return enough edges to connect each probe to all matches within ``max_bits`` in its tree."""
    probe_batches = probes.groupBy("shard", "slice").agg(
        collect_list(struct("tree", "fingerprint")).alias("probes")
    )
    return probe_batches.join(forests.for_join, "shard").mapInArrow(
        partial(_search, max_bits), EDGE_SCHEMA
    )


def _build_forest(entries: pa.Table) -> pa.Table:
    forest = BKForest.grow(
        entries["tree"].to_numpy(), entries["fingerprint"].to_numpy()
    )
    arrays = {
        name: to_list_array(values, [0, len(values)])
        for name, values in vars(forest).items()
    }
    return pa.table({"shard": entries["shard"][:1], **arrays})


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each forest with its probes and reduce the matches to one edge per fingerprint."""
    for batch in batches:
        for row in batch.to_struct_array():
            arrays = (
                row[name].values.to_numpy()
                for name in ("buckets", "fingerprints", "edges")
            )
            trees, probes = (
                field.to_numpy() for field in row["probes"].values.flatten()
            )
            edge_batches, unmerged_count = [], 0
            for pairs in BKForest(*arrays).search(trees, probes, radius):
                edge_batches.append(np.stack(pairs)[:, pairs[0] != pairs[1]])
                unmerged_count += edge_batches[-1].shape[1]
                if unmerged_count > _EDGE_MERGE_THRESHOLD:
                    edge_batches = [
                        np.stack(find_component_roots(*np.hstack(edge_batches)))
                    ]
                    unmerged_count = 0
            sources, targets = find_component_roots(*np.hstack(edge_batches))
            yield pa.record_batch({"source": sources, "target": targets})
