from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pitwall.llm import queries
from pitwall.llm.bk_tree import BKForest
from pitwall.llm.components import MAX_EDGES_PER_TASK_SETTING
from pitwall.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from pitwall.llm.tables import BROADCAST_BYTES_SETTING
from pitwall.session import session_settings
from tests.llm.corpus import (
    documents,
    replace_words,
    kept_clashes,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import read_archive_rows, collect_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return sorted((doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in texts)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_forest_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(6)
    fingerprints = (
        np.packbits(rng.random((700, 64)) < 0.06, axis=1).view(np.int64).ravel()
    )
    fingerprints[::3] = ~fingerprints[::3]
    buckets = rng.integers(-2, 2, len(fingerprints))
    forest = BKForest.grow(buckets, fingerprints)
    batches = forest.search(np.append(buckets, 9), np.append(fingerprints, 0), radius)
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    a, b = np.nonzero((distances <= radius) & (buckets[:, None] == buckets))
    actual = [
        pair
        for probes, matches in batches
        for pair in zip(probes, matches, strict=True)
    ]
    assert sorted(actual) == sorted(zip(fingerprints[a], fingerprints[b], strict=True))


def test_groups_chains_and_large_clusters_across_multiple_tasks(spark):
    base = generate_text(1, 900)
    texts = [replace_words(base, *range(0, 10 * steps, 10)) for steps in range(40)]
    texts += [replace_words(generate_text(2, 900), position) for position in range(120)]
    texts += [generate_text(seed, 50) for seed in range(10, 40)]
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert 30 < len({row[2] for row in expected}) < 60
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: "0", MAX_EDGES_PER_TASK_SETTING: "10"}
    ):
        groups_df = find_near_duplicate_groups(
            documents(spark, *enumerate(texts)), tree_rows=8
        )
        actual = collect_sorted_tuples(
            groups_df, "doc_id", "fingerprint", "component_id"
        )
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ] == expected


def test_handles_edge_case_texts(spark):
    long_text = generate_text(3, 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É a",
        "é a",
        "a\xa0b\x1cc d e",
        "a b\vc\fd e\r",
    ]
    texts = dict(
        enumerate([*texts, long_text, replace_words(long_text, 7), long_text[:100_000]])
    )
    docs = with_conflicting_columns(
        documents(spark, *texts.items(), (4, "oNE"), (None, "one"))
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
    )
    expected = reference_duplicate_groups(texts)
    expected = [(None, *expected[4][1:]), *sorted([*expected, expected[4]])]
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ] == expected


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (3, "A b"),
        (4, "A B"),
        (5, "c"),
        (5, "d"),
    ]
    rows += [(None, "a  b"), (None, "e"), (None, "f")]
    docs = with_conflicting_columns(documents(spark, *rows))
    deduped_df = drop_near_duplicates(docs)
    actual = deduped_df.sort("doc_id", "text").collect()
    assert [(row.doc_id, row.text and row.text.lower()) for row in actual] == [
        (None, "e"),
        (None, "f"),
        (1, None),
        (3, "a b"),
        (5, "c"),
        (5, "d"),
    ]
    assert deduped_df.columns == docs.columns and all(map(kept_clashes, actual))


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark)).isEmpty()


def test_simhash_groups_query_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_archive_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in reference_duplicate_groups(texts)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == expected
