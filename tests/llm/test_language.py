from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pitwall.llm import queries
from pitwall.llm.kneser_ney import UNIFORM_BITS, CharacterModel, HashedNgrams
from pitwall.llm.language import (
    LanguageModels,
    identify_language,
    train_language_models,
)
from pitwall.llm.tables import read_table
from tests.llm.corpus import (
    documents,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

KNOWN_LANGUAGES = ("north", "south", "west")


def trigrams(text: str) -> list[tuple]:
    padded = ([0, 0, *map(ord, word), 0] for word in text.split())
    return [
        tuple(word[start : start + 3])
        for word in padded
        for start in range(len(word) - 2)
    ]


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 2**-UNIFORM_BITS
    backoff_prob = reference_probability(
        Counter(other[1:] for other in counts), ngram[1:]
    )
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (language, generate_text(seed, 60, language))
        for language in KNOWN_LANGUAGES
        for seed in range(80)
    ]
    return create_df(
        spark, "lang string, text string", *rows, (None, "x y z"), ("void", None)
    )


@pytest.fixture(scope="module")
def models(labelled):
    return train_language_models(
        with_conflicting_columns(labelled, "calibrating", "gram")
    )


def test_cross_entropy_matches_reference_kneser_ney():
    counts = Counter(trigrams(generate_text(1, 300)))
    model = CharacterModel.estimate(
        np.array(list(counts), np.uint32), np.array([*counts.values()])
    )
    texts = [generate_text(2, 20), generate_text(3, 20, "west")]
    entropies, _ = LanguageModels(3, ("north",), (model,)).cross_entropies(texts)
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in trigrams(text)
            ]
        )
        for text in texts
    ]
    assert entropies[:, 0] == pytest.approx(expected)

    continuations = np.zeros((1 << int(UNIFORM_BITS), 3), np.uint32)
    continuations[:, 1], continuations[:, 2] = ord("k"), np.arange(len(continuations))
    assert np.exp2(-model.bits(HashedNgrams(continuations))).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    assert models.languages == KNOWN_LANGUAGES
    texts = [
        generate_text(seed, 12, KNOWN_LANGUAGES[seed % 3]).title()
        for seed in range(900, 960)
    ]
    texts += [generate_text(1, 30, "east"), "xqzj vvfp gqqx zzjw fxpq"]
    results = (
        identify_language(documents(spark, *enumerate(texts)), models)
        .sort("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in results[:60]] == [*KNOWN_LANGUAGES] * 20
    assert [row.rejected for row in results] == [False] * 60 + [True] * 2
    assert (
        min(row.score for row in results[:60])
        > 0.5
        > max(row.score for row in results[60:])
    )


def test_handles_edge_case_rows(spark, models):
    long_text = generate_text(1, 500, "west") + " " + generate_text(2, 200_000, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, generate_text(1, 9)),
        (4, long_text),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, *rows), "score", "lang_pred", "lang"
    )
    results = identify_language(docs_df, models).sort("doc_id").collect()
    assert [row.lang_pred for row in results] == [
        "north",
        "und",
        "und",
        "und",
        "south",
        "south",
    ]
    assert [(row.score, row.rejected) for row in results[1:4]] == [(0.0, True)] * 3
    assert results[4] == results[5] and all(map(kept_clashes, results))
    assert identify_language(docs_df.limit(0), models).isEmpty()


def test_tie_resolves_to_first_language_alphabetically(spark):
    tied_df = create_df(
        spark, "lang string, text string", ("b", "same words"), ("a", "same words")
    )
    result = identify_language(
        tied_df, train_language_models(tied_df, calibration_fold=1)
    ).first()
    assert result.lang_pred == "a" and result.score <= 0.5


def test_untrained_models_reject_only_texts_without_letters(spark, labelled):
    models = train_language_models(labelled.limit(0))
    result_df = identify_language(
        documents(spark, (1, "word"), (2, None)), models
    ).sort("doc_id")
    assert [(row.lang_pred, row.rejected) for row in result_df.collect()] == [
        ("und", False),
        ("und", True),
    ]


def test_shards_respect_size_limit_and_preserve_all_ngrams(labelled, models):
    shards = train_language_models(labelled, max_grams=900).shards()
    sizes = [
        sum(len(model.orders[-1].grams) for model in shard.models.values())
        for shard in shards
    ]
    assert max(sizes) <= 900
    assert sum(sizes) == sum(len(model.orders[-1].grams) for model in models.models)


def test_sharded_models_match_single_broadcast_results(spark, labelled, models):
    shard_limit = sum(len(model.orders[-1].grams) for model in models.models) // 2
    texts = [
        generate_text(seed, 12, language)
        for language in (*KNOWN_LANGUAGES, "east")
        for seed in (900, 900, 901)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, *enumerate([*texts, None, "", "12", "xqzj kari"]))
    )
    unsharded_rows, sharded_rows = (
        identify_language(docs_df, language_models).sort("doc_id").collect()
        for language_models in (
            models,
            train_language_models(labelled, max_grams=shard_limit),
        )
    )
    for expected, actual in zip(unsharded_rows, sharded_rows, strict=True):
        assert actual.asDict() == pytest.approx(expected.asDict())


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rate_exprs = (
        expr(f"avg(int({condition}))") for condition in ("lang = lang_pred", "rejected")
    )
    accuracy, rejection_rate = joined_df.agg(*rate_exprs).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.01
