from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import queries
from pitwall.llm.arrays import lengths_to_offsets
from pitwall.llm.block_max import BlockMaxIndex, SparseVectors
from pitwall.llm.tables import read_table
from pitwall.llm.nearest_examples import _ExampleSearch
from pitwall.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples

# Made-up insults for the test.
INSULTS = ("grumblix", "vexwart", "blorg")


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)), terms, matrix[rows, terms]
    )


def create_labels_df(spark, *rows):
    return create_df(spark, "doc_id bigint, toxic int", *rows)


def reference_cosine_similarity(rows: list[tuple], boosts: dict[str, float]):
    """Return a function that computes the TF-IDF cosine similarity of two documents by ID.

    All words are used. Each word in ``boosts`` adds an extra feature scaled by its boost factor.
    """
    word_counts = [
        (doc_id, Counter(re.findall(r"\w+", (text or "").lower())))
        for doc_id, text in rows
    ]
    doc_freqs = Counter(word for _, counts in word_counts for word in counts)
    vectors = {}
    idf = {
        word: 1 + math.log((1 + len(rows)) / (1 + freq))
        for word, freq in doc_freqs.items()
    }
    for doc_id, counts in word_counts:
        weights = {
            word: (1 + math.log(count)) * idf[word] for word, count in counts.items()
        }
        weights |= {
            f"!{word}": weights[word] * boosts[word]
            for word in boosts.keys() & counts.keys()
        }
        norm = math.hypot(*weights.values())
        vectors[doc_id] = {word: weight / norm for word, weight in weights.items()}
    return lambda a, b: sum(
        weight * vectors[b].get(word, 0) for word, weight in vectors[a].items()
    )


def stress(num_terms: int, doc_freq: int, num_toxic: int, num_examples: int) -> float:
    """Return the boost factor, based on the G-test, for a word found only in toxic examples.

    ``num_terms`` is the number of terms the word produces.
    """
    observed = np.array(
        [[doc_freq, 0], [num_toxic - doc_freq, num_examples - num_toxic]]
    )
    expected = (
        np.outer(observed.sum(axis=1), observed.sum(axis=0))[observed > 0]
        / num_examples
    )
    return 20 * math.sqrt(
        num_terms
        * 2
        * observed[observed > 0]
        @ np.log(observed[observed > 0] / expected)
    )


def test_index_returns_exact_top_k_dot_products():
    rng = np.random.default_rng(7)
    examples, query_vectors = (
        rng.random((n, 60)) * (rng.random((n, 60)) < 0.04) for n in (900, 200)
    )
    examples[300:400] = examples[0]
    rows, scores = BlockMaxIndex(
        to_sparse_vectors(examples), 60, block_rows=16
    ).nearest(to_sparse_vectors(query_vectors), 40)
    dot_products = query_vectors @ examples.T
    assert scores == pytest.approx(-np.sort(-dot_products, axis=1)[:, :40])
    assert (rows >= 0) * np.take_along_axis(
        dot_products, rows, axis=1
    ) == pytest.approx(scores)
    assert all(
        len(set(indices[indices >= 0])) == (indices >= 0).sum() for indices in rows
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(np.linspace(0.1, 1, 160)[:, None]), 1, block_rows=16
    )
    scored_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda q, b: scored_blocks.extend(b) or score_blocks(q, b),
    )
    index.nearest(to_sparse_vectors(np.ones((1, 1))), 20)
    assert scored_blocks == [9, 8]


@pytest.mark.parametrize("max_examples", [1000, 24])
def test_scores_unlabelled_documents_and_edge_cases(spark, max_examples):
    def make_text(n: int) -> str:
        return generate_text(n, 40) + (f" {INSULTS[n % 3]}!" if n % 5 == 0 else "")

    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    rows = [(n, make_text(n)) for n in range(330)]
    rows += [
        (400, None),
        (401, ""),
        (402, generate_text(1, 150_000) + " Blorg"),
        (None, "vexwarts"),
    ]
    rows += [(403, "GRUMBLIX blorg")] * 2
    docs_df = with_conflicting_columns(documents(spark, *rows), "score", "evidence")
    scored_df = score_toxicity(
        docs_df, create_labels_df(spark, *labels), k=5, max_examples=max_examples
    )
    results = scored_df.sort("doc_id").collect()

    toxic_ids = [None, *range(0, 330, 5), 402, 403, 403]
    assert (
        len(results) == len(rows)
        and [row.doc_id for row in results if row.score >= 0.5] == toxic_ids
    )
    assert all(0 <= row.score <= 1 for row in results) and results[-1] == results[-2]
    evidence = {row.doc_id: row.evidence for row in results}
    assert evidence[400] == evidence[401] == []
    assert all(
        neighbour.example_id % 15 == 0 and neighbour.toxic == 1
        for neighbour in evidence[315]
    )
    cosine = reference_cosine_similarity(rows, {"grumblix": stress(6, 20, 60, 300)})
    nearest = evidence[315][0]
    assert nearest.cosine == pytest.approx(cosine(315, nearest.example_id))
    assert (
        len({neighbour.example_id for row in results for neighbour in row.evidence})
        <= max_examples
    )


@pytest.mark.parametrize("toxic", [60, 61])
def test_evidence_matches_brute_force_search(spark, toxic):
    rows = [
        (n, generate_text(n % 60, 30) + (" blorg" if n < 60 else f" {n}"))
        for n in range(300)
    ]
    rows[60] = (60, generate_text(60, 12, "east"))
    rows += [(300 + n, replace_words(text, 3)) for n, text in rows[:70]] + [
        (400, "ka"),
        (401, "blorg"),
    ]
    labels_df = create_labels_df(spark, *((n, int(n < toxic)) for n in range(300)))
    scored_df = score_toxicity(
        documents(spark, *rows), labels_df, k=3, shard_bytes=20_000
    )
    evidence = {row.doc_id: row.evidence for row in scored_df.collect()}
    cosine = reference_cosine_similarity(rows, {"blorg": stress(3, 60, toxic, 300)})
    for doc_id, neighbours in evidence.items():
        nearest = sorted(
            ((cosine(doc_id, example_id), example_id) for example_id in range(300)),
            reverse=True,
        )[:3]
        expected = [similarity for similarity, _ in nearest if similarity > 0]
        has_toxic_neighbour = any(
            similarity > 0 and example_id < toxic for similarity, example_id in nearest
        )
        assert [neighbour.cosine for neighbour in neighbours] == pytest.approx(
            expected if has_toxic_neighbour else []
        )
    assert [neighbour.example_id for neighbour in evidence[360]] == list(
        range(60, toxic)
    )


def test_shard_search_skips_documents_that_cannot_have_toxic_neighbours(
    spark, monkeypatch
):
    searched_texts = []
    original_in_shards = _ExampleSearch._in_shards

    def spy_in_shards(search, queries_df, examples):
        searched_texts.extend(row.text for row in queries_df.collect())
        return original_in_shards(search, queries_df, examples)

    monkeypatch.setattr(_ExampleSearch, "_in_shards", spy_in_shards)
    # Made-up words: an insult, and a word that co-occurs with it but is non-toxic on its own.
    suffixes = [" zib grumblix"] * 40 + [" zib"] * 20 + [""] * 240
    rows = [(n, generate_text(n, 20) + suffix) for n, suffix in enumerate(suffixes)]
    labels_df = create_labels_df(spark, *((n, int(n < 40)) for n in range(300)))
    results = score_toxicity(documents(spark, *rows), labels_df).collect()
    assert sorted(row.doc_id for row in results if row.score >= 0.5) == list(range(40))
    assert sorted(searched_texts) == sorted(text for _, text in rows[:40])


def test_near_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark):
    # Synthetic toxic document: thousands of ordinary words and one insult.
    long_toxic_text = generate_text(1, 5000, "south") + " snarfle"
    rows = [
        (n, generate_text(n, 40) + (f" {INSULTS[n % 3]}" if n < 60 else ""))
        for n in range(900)
    ]
    rows += [(1000 + n, replace_words(long_toxic_text, n)) for n in range(200)]
    labels_df = create_labels_df(
        spark, *((n, int(not 60 <= n < 1000)) for n, _ in rows)
    )
    rows += [
        (2000 + n, f"{generate_text(2000 + n, 40)} {word}")
        for n, word in enumerate([*INSULTS, ""])
    ]
    scored_df = (
        score_toxicity(documents(spark, *rows), labels_df)
        .filter("doc_id >= 2000")
        .sort("doc_id")
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [
        True,
        True,
        True,
        False,
    ]


def test_sharding_terms_and_examples_preserves_cosines_and_scores(spark):
    def make_insult_suffix(n: int) -> str:
        return (
            f" {INSULTS[n % 3]}" * (1 + n % 7) + f" {INSULTS[n % 2]}" if n < 50 else ""
        )

    docs_df = documents(
        spark,
        *((n, generate_text(n, 20) + make_insult_suffix(n)) for n in [0, *range(200)]),
        (-1, None),
    )
    labels_df = create_labels_df(spark, *((n, int(n < 50)) for n in range(5, 200)))
    unsharded, sharded = (
        score_toxicity(docs_df, labels_df, **shard_options).sort("doc_id").collect()
        for shard_options in ({}, {"shard_terms": 10, "shard_bytes": 4000})
    )
    for unsharded_row, sharded_row in zip(unsharded, sharded, strict=True):
        cosines = [neighbour.cosine for neighbour in sharded_row.evidence]
        assert [
            neighbour.cosine for neighbour in unsharded_row.evidence
        ] == pytest.approx(cosines)
        assert (
            unsharded_row.doc_id == sharded_row.doc_id
            and unsharded_row.score == pytest.approx(sharded_row.score)
        )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_empty_or_single_class_labels(spark, labels, toxic):
    scored_df = score_toxicity(
        documents(spark, (1, "a b"), (2, None)), create_labels_df(spark, *labels)
    )
    assert [score >= 0.5 for (score,) in collect_sorted_tuples(scored_df, "score")] == [
        toxic
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert score_toxicity(documents(spark), create_labels_df(spark, (1, 1))).isEmpty()


def test_held_out_precision_and_recall_on_sample_data(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    sums = (
        F.expr(f"sum({expr})") for expr in ("toxic * predicted", "predicted", "toxic")
    )
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        *sums
    ).first()
    assert (
        true_positives >= 0.8 * predicted_positives
        and true_positives >= 0.6 * actual_positives
    )
