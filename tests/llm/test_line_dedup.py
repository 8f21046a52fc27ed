from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import edit_distance, line_dedup, line_matching
from pitwall.llm.arrays import find_component_roots
from pitwall.llm.components import with_settled_flag
from pitwall.llm.edit_distance import levenshtein, similar, are_pairs_similar
from pitwall.llm.line_dedup import deduplicate_lines
from pitwall.llm.line_matching import ComparisonCell, LineRule
from pitwall.llm.line_words import LineWords
from pitwall.llm.pigeonhole import plan_blocks
from pitwall.llm.tables import BROADCAST_BYTES_SETTING, store
from pitwall.llm.tasks import records
from pitwall.llm.words import TokenizedTexts
from pitwall.session import session_settings
from tests.llm.corpus import (
    documents,
    replace_words,
    kept_clashes,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

lines_of_words = st.lists(st.text("abc", min_size=1, max_size=3), min_size=1).map(
    " ".join
)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(lines_of_words, lines_of_words, st.sampled_from([0.25, 0.5, 0.75]))
def test_edit_similarity_matches_reference_distance(left, right, min_similarity):
    distance = reference_edit_distance(left, right)
    assert levenshtein(left, right) == distance
    assert similar(left, right, min_similarity) == (
        distance <= (1 - min_similarity) * max(len(left), len(right))
    )


@pytest.mark.parametrize("as_at_scale", [False, True])
def test_deduplication_matches_brute_force(spark, monkeypatch, as_at_scale):
    originals = [generate_text(seed, 45) for seed in range(25)]
    lines = [
        replace_words(line, *range(5, 5 + n))
        for n in (0, 1, 2, 3, 0, 9)
        for line in originals
    ]
    lines += [replace_words(originals[0], position) for position in range(45)]
    lines += [" ".join(sorted(line.split())) for line in originals[:5]]
    lines += [replace_words(line, *range(5, 25)) for line in originals[:20]]

    def is_similar(a: int, b: int) -> bool:
        return 5 * levenshtein(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))

    roots = brute_force_components(
        range(len(lines)), lambda a, b: a < b and is_similar(a, b)
    )
    assert 40 < len(set(roots.values())) < 120 and all(
        roots[n] == n for n in range(195, 200)
    )
    starts = range(0, len(lines), 4)
    docs = documents(
        spark, *((start, "\n".join(lines[start : start + 4])) for start in starts)
    )
    expected = [
        (start, "\n".join(lines[n] for n in range(start, start + 4) if roots[n] == n))
        for start in starts
    ]
    if as_at_scale:
        monkeypatch.setattr(line_dedup, "_BUCKET_ROWS", 0.1)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"} if as_at_scale else {}):
        deduped_df = deduplicate_lines(docs, slice_rows=8 if as_at_scale else 1000)
        assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected


def test_detects_near_duplicates_with_changed_words_or_typos(spark):
    def add_typos(line: str) -> str:
        # Simulate typos by overwriting every twentieth character.
        return "".join("x" if n % 20 == 10 else char for n, char in enumerate(line))

    short_lines = [generate_text(seed, 4 + seed % 11) for seed in range(100)]
    long_lines = [generate_text(seed, 50) for seed in range(100, 160)]
    pairs = [(line, replace_words(line, 2)) for line in short_lines]
    pairs += [(line, replace_words(line, 7, 21, 40)) for line in long_lines[:20]]
    pairs += [(line, add_typos(line)) for line in long_lines[20:40]]
    pairs += [
        (line, add_typos(line))
        for line in (text.replace(" ", "") for text in long_lines[40:])
    ]
    expected = [(n, [1] if similar(*pair, 0.8) else []) for n, pair in enumerate(pairs)]
    assert 120 < sum(len(removed) for _, removed in expected) < len(pairs)
    deduped_df = deduplicate_lines(documents(spark, *enumerate(map("\n".join, pairs))))
    assert [
        (row.doc_id, row.removed_lines) for row in deduped_df.sort("doc_id").collect()
    ] == expected


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_batch_similarity_matches_scalar_similarity(least):
    rng, lines = np.random.default_rng(3), ["", "", "", "a"]
    for length in [*range(1, 200), 255, 256, 257, 640, 2048, 2100] * 2:
        line = rng.choice(list("abcж"), length)
        edit_rate = rng.random() * 2 * (1.01 - least)
        edits = rng.choice(["", "b", "cж"], length)
        lines += "".join(line), "".join(
            np.where(rng.random(length) < edit_rate, edits, line)
        )
    pairs = np.arange(len(lines)).reshape(-1, 2).T
    pairs = np.hstack([pairs, pairs[::-1]])
    expected = [similar(lines[a], lines[b], least) for a, b in pairs.T]
    assert (
        are_pairs_similar(lines, pairs, least).tolist() == expected
        and len(set(expected)) == 2
    )


@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdefghijklmnop", [*map(chr, range(900, 1300))]]
)
def test_distance_threshold_is_exact_and_inclusive(alphabet):
    rng = np.random.default_rng(5)
    for _ in range(40):
        sizes = rng.integers(0, rng.choice([2, 70, 200], 5))
        a, b, c, d, e = ("".join(rng.choice(list(alphabet), size)) for size in sizes)
        shared = "".join(rng.choice(list(alphabet), rng.integers(1, 500)))
        lines = [a + shared + b + shared + c, d + shared + shared + e]
        distance = levenshtein(*lines)
        max_length = max(map(len, lines))
        for max_edits in {max(distance - 1, 0), distance}:
            is_similar = are_pairs_similar(
                lines, np.array([[0, 1], [1, 0]]), 1 - max_edits / max_length
            )
            assert is_similar.tolist() == [max_edits == distance] * 2
            assert (levenshtein(*lines, max_edits) <= max_edits) == (
                max_edits == distance
            )


def test_edit_distance_uses_banded_alignment(monkeypatch):
    step_counts = []
    original_advanced = edit_distance._advanced

    def advanced_spy(state, masks, own_masks, read, lane):
        step_counts.append(read.size)
        return original_advanced(state, masks, own_masks, read, lane)

    monkeypatch.setattr(edit_distance, "_advanced", advanced_spy)
    lines = [generate_text(seed, 400)[:2000] for seed in range(2)]
    assert not are_pairs_similar(lines, np.array([[0], [1]]), 0.8).any()
    assert 0 < 64 * sum(step_counts) < 2000**2 / 8


def test_edit_distance_skips_common_prefix_and_suffix(monkeypatch):
    monkeypatch.setattr(edit_distance, "_advanced", None)
    lines = [generate_text(0, 300), replace_words(generate_text(0, 300), 140, 150)]
    assert are_pairs_similar(lines, np.array([[0], [1]]), 0.8).all()


def assert_line_words_match(texts: list[str]) -> None:
    actual = LineWords(texts)
    expected = TokenizedTexts("\n".join(texts).split("\n"))
    assert actual.normalised() == expected.normalised()
    assert actual.line_lengths.tolist() == list(map(len, expected.normalised()))
    assert actual.offsets.tolist() == expected.offsets.tolist()
    assert actual.hashes().tolist() == expected.hashes().tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aÉß \n.\0") | st.text("e\u0301İ語𐐀—\n ") | st.text(), min_size=1)
)
def test_line_words_matches_per_line_tokenization(texts):
    assert_line_words_match(texts)


def test_long_texts_and_words_are_hashed_without_truncation():
    assert_line_words_match(
        [generate_text(0, 20_000), f"a {'xy' * 50_000} b", generate_text(1, 9, "east")]
    )


def test_task_sketches_each_distinct_line_once_and_batches_sketches():
    text = "\n".join(generate_text(seed, 40) for seed in range(300))
    docs = pa.record_batch(
        {"doc_id": [1, 2, 3], "digest": [0, 0, 0], "text": [text] * 3}
    )
    lines = pa.Table.from_batches(line_dedup._extract_occurrences(iter([docs])))
    sketch_batches = lines["sketches"].drop_null()
    assert len(lines) == 900 and len(sketch_batches) < 30
    sketched_keys = records(sketch_batches, line_dedup._SKETCHED_LINE_DTYPE)[0]["key"]
    assert sorted(sketched_keys) == sorted(set(lines["key"].to_pylist()))


def test_pair_and_cluster_texts_are_fetched_in_one_join(spark, monkeypatch):
    join_types = []
    original_attach = line_dedup.attach

    def attach_spy(docs, decisions, how="left"):
        join_types.append(how)
        return original_attach(docs, decisions, how)

    monkeypatch.setattr(line_dedup, "attach", attach_spy)
    lines = [
        f"{generate_text(0, 24)} {generate_text(seed, 15)}" for seed in range(1, 61)
    ]
    deduplicate_lines(documents(spark, *enumerate(lines)), max_bits=0)
    assert join_types == ["inner", "left"]


def test_line_distant_from_all_cluster_members_is_not_a_candidate():
    keys = np.arange(42)
    rule = LineRule(plan_blocks(6, 42, 1000, spare_blocks=1), 6, 0.8)
    fingerprints = np.array([0] * 40 + [1 << 40, 0xFFFF << 32])
    columns = {
        "table": 0 * keys,
        "cell": 0 * keys,
        "fingerprint": fingerprints,
        "length": 0 * keys + 50,
    }
    candidates = ComparisonCell(rule, pa.table({"key": keys, **columns})).suspects()
    assert candidates["key"].to_pylist() == list(range(41))


def test_tiling_a_large_cluster_preserves_all_matches(spark, monkeypatch):
    tile_counts = []
    original_verified_links = line_dedup._verified_links

    def verified_links_spy(texts, lines, candidates_df, rule):
        tile_counts_df = (
            candidates_df.filter(f"table = {rule.band_table}")
            .groupBy("cell", "tile")
            .count()
        )
        tile_counts.extend(collect_sorted_tuples(tile_counts_df, "tile", "count"))
        return original_verified_links(texts, lines, candidates_df, rule)

    monkeypatch.setattr(line_dedup, "_verified_links", verified_links_spy)
    monkeypatch.setattr(
        line_dedup, "LineRule", partial(LineRule, tile_comparisons=2000)
    )
    lines = [
        f"{generate_text(0, 24)} {generate_text(seed, 12)}" for seed in range(1, 301)
    ]
    pairs = np.stack(np.triu_indices(len(lines), 1))
    nodes, roots = find_component_roots(*pairs[:, are_pairs_similar(lines, pairs, 0.8)])
    docs = documents(spark, *enumerate(lines))
    emptied_df = deduplicate_lines(docs, max_bits=0).filter("text = ''")
    assert collect_sorted_tuples(emptied_df, "doc_id") == [
        (n,) for n in nodes[nodes != roots]
    ]
    assert 20 < np.count_nonzero(nodes != roots) < 290
    assert max(count for tile, count in tile_counts if tile) < len(lines) / 2


def test_downstream_filter_does_not_reevaluate_split_per_line(spark, capsys):
    deduped_df = deduplicate_lines(documents(spark, (1, "said twice\nsaid twice")))
    deduped_df.filter("text != ''").explain()
    plan = capsys.readouterr().out
    assert "split(" in plan and not re.search(
        r"lambdafunction\((CASE WHEN \S+ THEN )?split", plan
    )


def test_unrelated_lines_are_pruned_before_text_verification(spark, monkeypatch):
    candidate_counts = []
    original_verified_links = line_dedup._verified_links

    def verified_links_spy(texts, lines, candidates_df, rule):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verified_links(texts, lines, candidates_df, rule)

    monkeypatch.setattr(line_dedup, "_verified_links", verified_links_spy)
    rows = [(n, generate_text(n, 45)) for n in range(2000)]
    assert deduplicate_lines(documents(spark, *rows)).filter("text = ''").isEmpty()
    assert sum(candidate_counts) < len(rows)


def test_multi_pass_band_search_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LEAST_LINES_PER_TURN", 10)
    monkeypatch.setattr(line_dedup, "_BUCKET_ROWS", 100)
    rows = [
        (n, f"{generate_text(n, 40)}\n{replace_words(generate_text(n, 40), 3, 17, 30)}")
        for n in range(100)
    ]
    deduped_df = deduplicate_lines(documents(spark, *rows), max_bits=0)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (n, generate_text(n, 40)) for n in range(100)
    ]


def test_search_partition_count_depends_on_input_size_not_session_config(
    spark, monkeypatch
):
    partition_counts = []
    original_in_cells = line_dedup._in_cells

    def in_cells_spy(df, search, schema):
        partition_counts.append(
            df.groupBy("table", "cell").count().rdd.getNumPartitions()
        )
        return original_in_cells(df, search, schema)

    monkeypatch.setattr(line_dedup, "_in_cells", in_cells_spy)
    cores = spark.sparkContext.defaultParallelism
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(cores + 1),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        deduped_df = deduplicate_lines(documents(spark, (1, "said twice\nsaid twice")))
    assert collect_sorted_tuples(deduped_df, "text") == [("said twice",)] and set(
        partition_counts
    ) == {cores}


def test_length_filter_prunes_comparisons(monkeypatch):
    comparison_counts = []
    original_differing = line_matching._differing

    def differing_spy(left, right):
        comparison_counts.append(len(left[0]))
        return original_differing(left, right)

    monkeypatch.setattr(line_matching, "_differing", differing_spy)
    keys = np.arange(1000)
    rule = LineRule(plan_blocks(6, 1000, 1000, spare_blocks=1), 6, 0.8)
    fingerprints = np.random.default_rng(1).integers(0, 1 << 47, len(keys)) << 16
    lengths = np.geomspace(20, 5000, len(keys)).astype(np.int32)
    fingerprints[1], lengths[:2] = fingerprints[0], (400, 500)
    columns = {
        "table": 0 * keys,
        "cell": 0 * keys,
        "fingerprint": fingerprints,
        "length": lengths,
    }
    assert ComparisonCell(rule, pa.table({"key": keys, **columns})).suspects()[
        "key"
    ].to_pylist() == [0, 1]
    assert sum(comparison_counts) < len(keys) ** 2 / 10


def test_clusters_with_common_prefix_match_brute_force(spark):
    suffixes = [generate_text(seed, 13) for seed in range(1, 31)]
    lines = [
        f"{generate_text(0, 24)} {replace_words(suffix, n)}"
        for n in range(4)
        for suffix in suffixes
    ]
    roots = brute_force_components(
        range(120), lambda a, b: a < b and similar(lines[a], lines[b], 0.8)
    )
    assert 5 < len(set(roots.values())) <= 30
    deduped_df = deduplicate_lines(documents(spark, *enumerate(lines)), max_bits=0)
    non_empty_df = deduped_df.filter("text != ''")
    assert collect_sorted_tuples(non_empty_df, "doc_id") == [
        (n,) for n in sorted(set(roots.values()))
    ]


def test_lines_with_common_prefix_avoid_pairwise_shuffle(spark, monkeypatch):
    candidate_counts = []
    original_verified_links = line_dedup._verified_links

    def verified_links_spy(texts, lines, candidates_df, rule):
        candidate_counts.append(candidates_df.count())
        return original_verified_links(texts, lines, candidates_df, rule)

    monkeypatch.setattr(line_dedup, "_verified_links", verified_links_spy)
    lines = [
        f"{generate_text(0, 24)} {generate_text(seed, 15)}" for seed in range(1, 301)
    ]
    lines.append(replace_words(lines[0], 30))
    pairs = np.stack(np.triu_indices(len(lines), 1))
    nodes, roots = find_component_roots(*pairs[:, are_pairs_similar(lines, pairs, 0.8)])
    emptied_df = deduplicate_lines(documents(spark, *enumerate(lines))).filter(
        "text = ''"
    )
    assert (
        collect_sorted_tuples(emptied_df, "doc_id")
        == [(n,) for n in nodes[nodes != roots]]
        != []
    )
    assert sum(candidate_counts) < 20 * len(lines)


def group_lines_by_cells(fingerprints: np.ndarray, texts: list[str]) -> dict[int, int]:
    """Map each line to the smallest key in its connected component, using one cell per bucket."""
    rule = LineRule(plan_blocks(6, len(texts), 1000, spare_blocks=1), 6, 0.8)
    columns = {
        "fingerprint": fingerprints.view(np.int64),
        "length": list(map(len, texts)),
        "text": texts,
    }
    keys, edges = np.arange(len(texts)), []
    for table, mask in enumerate(rule.blocks.table_masks):
        cell_columns = {
            "table": np.full(len(texts), table),
            "cell": fingerprints & mask,
        }
        lines = pa.table({**cell_columns, "key": keys, **columns})
        for bucket in np.unique(fingerprints & mask):
            if candidates := ComparisonCell(
                rule, lines.filter(fingerprints & mask == bucket)
            ).suspects():
                edges.append(
                    ComparisonCell(rule, lines.take(candidates["key"])).links()
                )
    endpoints = (column.to_numpy() for column in pa.concat_tables(edges).columns)
    return {key: key for key in keys} | dict(
        zip(*find_component_roots(*endpoints), strict=True)
    )


def generate_fingerprints_near_zero(count: int, bit_probability: float) -> np.ndarray:
    bits = np.random.default_rng(count).random((count, 64)) < bit_probability
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


@pytest.mark.parametrize("bit_share", [0.0, 0.04, 0.07, 0.1])
def test_fingerprint_cluster_with_mixed_texts_preserves_all_matches(bit_share):
    fingerprints = generate_fingerprints_near_zero(600, bit_share)
    texts = ["abcdefghijklmnopqrst"[n % 20] * 5 for n in range(len(fingerprints))]
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 6
    expected = brute_force_components(
        range(len(texts)), lambda a, b: texts[a] == texts[b] and within_radius[a, b]
    )
    assert group_lines_by_cells(fingerprints, texts) == expected


def test_fingerprint_collisions_are_not_verified_individually(monkeypatch):
    monkeypatch.setattr(line_matching, "similar", None)
    texts = [generate_text(seed, 30)[:100] for seed in range(10)]
    texts += texts[0][:80], texts[1][:79]
    groups = group_lines_by_cells(np.zeros(len(texts), np.uint64), texts)
    assert groups == {n: n for n in range(len(texts))} | {10: 0}


def test_near_duplicate_cluster_avoids_enumerating_all_pairs(monkeypatch):
    pair_counts = []
    original_first_met = ComparisonCell._first_met

    def first_met_spy(cell, left, right, earlier):
        pair_counts.append(len(right))
        return original_first_met(cell, left, right, earlier)

    monkeypatch.setattr(ComparisonCell, "_first_met", first_met_spy)
    texts = [f"you are visitor number {n} of this very fine page" for n in range(4000)]
    assert set(
        group_lines_by_cells(
            generate_fingerprints_near_zero(4000, 0.02), texts
        ).values()
    ) == {0}
    assert sum(pair_counts) < 50 * len(texts)


def test_skewed_bucket_replicates_only_rows_outside_dominant_component(spark):
    columns = (
        "0 AS table",
        "7L AS bucket",
        "id AS key",
        "0L AS fingerprint",
        "1 AS length",
    )
    components_df = store(
        spark.range(1, 2000).selectExpr("id AS node", "IF(id < 3, 1L, 3L) AS component")
    )
    entries_df = with_settled_flag(
        spark.range(2000).selectExpr(*columns), "key", components_df
    )
    cells_by_key = {key: set() for key in range(2000)}
    for key, cell in collect_sorted_tuples(
        line_dedup._assign_comparison_cells(entries_df, slice_rows=50), "key", "cell"
    ):
        cells_by_key[key].add(cell)
    assert all(
        cells_by_key[non_member] & cells
        for non_member in range(3)
        for cells in cells_by_key.values()
    )
    assert len(cells_by_key[0]) == 40 and all(
        len(cells_by_key[key]) == 1 for key in range(3, 2000)
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 100_000)
    many_lines = "\n".join(generate_text(n, 8) for n in range(10, 3000))
    rows = [
        (None, "Null goes first"),
        (1, None),
        (2, ""),
        (3, "Hello, World!\n\n---\nhello world\r\nnull goes FIRST\n---\n"),
        (4, "said twice\nhello world"),
        (4, "said twice\nhello world"),
        (5, "Said twice."),
        (6, long_line),
        (7, replace_words(long_line, 99_000) + "\n" + many_lines + "\nhello world"),
        (8, "one id\nfor two texts"),
        (8, "one id"),
    ]
    docs = with_conflicting_columns(documents(spark, *rows), "removed_lines")
    actual = deduplicate_lines(docs).sort("doc_id").collect()
    assert [(row.text, row.removed_lines) for row in actual[:9]] == [
        ("Null goes first", []),
        (None, []),
        ("", []),
        ("Hello, World!\n\n---\n---\n", [3, 4]),
        ("said twice", [1]),
        ("said twice", [1]),
        ("", [0]),
        (long_line, []),
        (many_lines, [0, 2991]),
    ]
    assert sorted(row.removed_lines for row in actual[9:]) == [[], [0]]
    assert all(map(kept_clashes, actual))


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark)).isEmpty()
