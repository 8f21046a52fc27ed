from __future__ import annotations

import random
from itertools import combinations

import pytest

from pitwall.llm import queries
from pitwall.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from pitwall.llm.words import TokenizedTexts
from tests.llm.corpus import (
    documents,
    replace_words,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_archive_rows, create_df, collect_sorted_tuples


def create_benchmark_df(spark, *rows):
    return create_df(spark, "item_id bigint, text string", *rows)


def brute_force_overlap(text: str, item: str) -> bool:
    doc_words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == w
            for i, w in enumerate(item_words)
        ]
        max_matches = max(
            sum(matches[start : start + 13]) for start in range(len(item_words))
        )
        if max_matches >= min(11, len(item_words) - (len(item_words) >= 7)):
            return True
    return False


def test_overlap_allows_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(0, 13, 2), 3)]
    texts = [
        f"{generate_text(2, 5)} {replace_words(item, *positions)} {generate_text(3, 5)}"
        for positions in edits
    ]
    overlaps_df = find_overlaps(
        documents(spark, *enumerate(texts)), create_benchmark_df(spark, (7, item))
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id", "item_id") == [
        (doc_id, 7) for doc_id in range(78)
    ]


def test_overlaps_match_brute_force_with_sharded_benchmark(spark):
    rng = random.Random(8)
    items, texts = (
        [" ".join(rng.choices("aaabbc", k=rng.randint(5, 30))) for _ in range(count)]
        for count in (25, 80)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if brute_force_overlap(text, item)
    ]
    docs_df = documents(spark, *enumerate(texts))
    benchmark_df = create_benchmark_df(spark, *enumerate(items))
    assert 10 < len(expected) < 500
    assert (
        collect_sorted_tuples(
            find_overlaps(docs_df, benchmark_df, part_bytes=800), "doc_id", "item_id"
        )
        == expected
    )


def test_short_items_match_exactly_or_with_one_substitution_from_seven_words(spark):
    items = {
        size: " ".join(f"w{size}n{i}" for i in range(size)) for size in range(1, 13)
    }
    cases = [
        (size, indices)
        for size in items
        for count in range(3)
        for indices in combinations(range(size), count)
    ]
    texts = [
        f"{generate_text(2, 5)} {replace_words(items[size], *indices)} {generate_text(3, 5)}"
        for size, indices in cases
    ]
    overlaps_df = find_overlaps(
        documents(spark, *enumerate(texts)), create_benchmark_df(spark, *items.items())
    )
    expected = [
        (doc_id, size)
        for doc_id, (size, indices) in enumerate(cases)
        if len(indices) <= (size >= 7)
    ]
    assert collect_sorted_tuples(overlaps_df, "doc_id", "item_id") == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    halves = item.split()[:10], item.split()[10:]
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, " ".join(halves[0])),
        (4, " ".join(halves[1])),
    ]
    rows += [
        (5, generate_text(2, 200_000, "west") + "\n" + item.upper().replace(" ", ", "))
    ] * 2
    items = [
        (2, item),
        (1, item),
        (1, item),
        (3, None),
        (4, ""),
        (None, generate_text(9, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, *rows), "overlaps", "contaminated"
    )
    overlaps_df = find_overlaps(
        docs_df, with_conflicting_columns(create_benchmark_df(spark, *items))
    )
    results = (
        flag_contaminated(docs_df, overlaps_df).drop("text").sort("doc_id").collect()
    )
    assert [row.contaminated for row in results] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert [tuple(overlap) for overlap in results[-1].overlaps] == [
        (item_id, 200_000, 200_019) for item_id in (1, 2)
    ]
    assert results[1].overlaps == [] and all(map(kept_clashes, results))
    clean_df = drop_contaminated(docs_df, overlaps_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_empty_inputs_have_no_overlaps(spark):
    assert find_overlaps(
        documents(spark, (1, generate_text(1, 20))), create_benchmark_df(spark)
    ).isEmpty()
    assert find_overlaps(
        documents(spark), create_benchmark_df(spark, (1, generate_text(1, 20)))
    ).isEmpty()


def test_benchmark_contamination_query_on_sample_data(spark, sample_dir):
    docs = read_archive_rows(sample_dir, "documents")
    items = TokenizedTexts(
        [row["text"] for row in read_archive_rows(sample_dir, "benchmark")]
    ).normalised()
    texts = TokenizedTexts([doc["text"] for doc in docs]).normalised()
    expected = [
        (doc["doc_id"], any(item in text for item in items))
        for doc, text in zip(docs, texts, strict=True)
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == sorted(
        expected
    )
