"""Language identification using Kneser-Ney character n-gram models, with calibrated rejection.

Each language has a character model trained on its words. A text is assigned to the language with
the lowest cross-entropy (bits per character). The prediction is rejected if that cross-entropy is
more typical of out-of-language text than of in-language text under the same model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    conv,
    count_if,
    get,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    substring,
    xxhash64,
    zip_with,
)

from pitwall.llm.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from pitwall.llm.calibration import Sigmoid, fit_sigmoid
from pitwall.llm.kneser_ney import (
    UNIFORM_BITS,
    CharacterModel,
    SharedModelParams,
    HashedNgrams,
    estimate_discount,
)
from pitwall.llm.tables import store, get_unused_column_name, with_struct_fields
from pitwall.llm.tasks import (
    limit_arrow_batch_size,
    to_list_array,
    per_text,
    share,
    to_struct_array,
    iter_text_chunks,
)
from pitwall.llm.words import TokenizedTexts
from pitwall.operators.joins import union_by_name
from pitwall.session import materialize

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 21
_STEPS_PER_BIT = 10
# Every calibration includes one in-language and one out-of-language point at these cross-entropies.
_CALIBRATION_ANCHORS = (2.0, 12.0)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and curves mapping cross-entropy to acceptance probability."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    acceptance: tuple[Sigmoid, ...] = ()

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its character count."""
        ngrams = _Ngrams(texts, self.order)
        hashes = HashedNgrams(ngrams.distinct)
        char_counts = ngrams.per_text(np.ones(len(ngrams.distinct)))
        bits = np.stack(
            [ngrams.per_text(model.bits(hashes)) for model in self.models], axis=1
        )
        return bits / np.maximum(char_counts, 1)[:, None], char_counts

    def predict(self, texts: list[str], min_acceptance: float) -> pa.Array:
        """Return a struct array of the prediction fields that ``identify_language`` adds."""
        has_no_letters = _has_no_letters(texts)
        if not self.models:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts),
                score=np.zeros(len(texts)),
                cross_entropy=pa.nulls(len(texts), pa.float64()),
                rejected=has_no_letters,
            )
        return _build_predictions(
            self, *self.cross_entropies(texts), has_no_letters, min_acceptance
        )


@dataclass(frozen=True)
class ModelShard:
    """Partial models covering the shard key range ``keys``, looked up by language index.

    An n-gram's shard key combines its language index with the bytes of its penultimate character.
    """

    order: int
    language_count: int
    keys: range
    models: dict[int, CharacterModel]

    def measures(self, texts: list[str]) -> np.ndarray:
        """Return each text's partial cross-entropies, character count and no-letters flag.

        Only the first shard sets the last two, so that results can be summed across shards.
        """
        ngrams = _Ngrams(texts, self.order)
        partial_scores = np.zeros((len(texts), self.language_count + 2))
        char_counts = ngrams.per_text(np.ones(len(ngrams.distinct)))
        prev_chars = (
            np.pad(ngrams.distinct, ((0, 0), (1, 0)))[:, -2].byteswap().astype(np.int64)
        )
        for lang_index, model in self.models.items():
            keys = lang_index << 32 | prev_chars
            bits = np.zeros(len(prev_chars))
            in_shard = (keys >= self.keys.start) & (keys < self.keys.stop)
            bits[in_shard] = model.bits(HashedNgrams(ngrams.distinct[in_shard]))
            partial_scores[:, lang_index] = ngrams.per_text(bits) / np.maximum(
                char_counts, 1
            )
        if not self.keys.start:
            partial_scores[:, -2], partial_scores[:, -1] = char_counts, _has_no_letters(
                texts
            )
        return partial_scores


@dataclass(frozen=True)
class ShardedModels:
    """Models too large for a single broadcast. Their n-gram ``counts`` stay in shared storage."""

    order: int
    languages: tuple[str, ...]
    counts: DataFrame
    bounds: tuple[int, ...]
    common: tuple[SharedModelParams, ...]
    acceptance: tuple[Sigmoid, ...] = ()

    def shards(self) -> Iterator[ModelShard]:
        """Estimate and yield one shard at a time."""
        for low, high in pairwise(self.bounds):
            counts = self.counts.filter(col("key").between(low, high - 1)).toArrow()
            models = {}
            for language in counts["lang"].unique().to_pylist():
                lang_index = self.languages.index(language)
                models[lang_index] = _estimate_model(
                    counts, language, self.order, self.common[lang_index]
                )
            yield ModelShard(self.order, len(self.languages), range(low, high), models)

    def measures(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's ``digest`` and its ``measures`` summed across all shards."""
        shard_dfs = []
        digest = xxhash64("text").alias("digest")
        for shard in self.shards():
            broadcast_shard = share(docs.sparkSession, shard)
            partial_scores = per_text(
                partial(_compute_partial_scores, broadcast_shard),
                "text",
                "array<double>",
                _CHUNK_BYTES,
            )
            shard_df = materialize(docs.select(digest, partial_scores.alias("shares")))
            shard_dfs.append(shard_df.dropDuplicates(["digest"]))
            broadcast_shard.destroy()
        zeros = array_repeat(lit(0.0), len(self.languages) + 2)
        total = aggregate(
            "shares",
            zeros,
            lambda acc, scores: zip_with(acc, scores, lambda x, y: x + y),
        )
        sorted_scores = array_sort(collect_list("shares")).alias("shares")
        grouped_df = union_by_name(shard_dfs).groupBy("digest").agg(sorted_scores)
        return grouped_df.select("digest", total.alias("measures"))


def train_language_models(
    labelled_df: DataFrame,
    order: int = 5,
    max_grams: int = 1_000_000,
    calibration_fold: int = 10,
) -> LanguageModels | ShardedModels:
    """Train one model per language on the rows with non-null ``text`` and ``lang``.

    One text in ``calibration_fold`` is held out to calibrate rejection, selected by hash so that
    duplicates land in the same split. The remaining texts' n-grams are counted on the cluster
    without pruning. Above ``max_grams`` n-grams (under 160 bytes each), the models are broadcast in
    shards of that size and texts are scanned once per shard. A shard exceeds the limit only if one
    language has more n-grams with the same penultimate character. Rows are not deduplicated.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    labelled_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    is_calibration = pmod(xxhash64("text"), lit(calibration_fold)) == 0
    partial_counts = labelled_df.withColumn("calibrating", is_calibration).mapInArrow(
        partial(_count_ngrams, order),
        "lang string, calibrating boolean, gram binary, count long",
    )
    counts = partial_counts.groupBy("lang", "calibrating", "gram").agg(
        F.sum("count").alias("count")
    )
    counts = materialize(counts)
    split_sizes = sorted(
        counts.groupBy("lang", "calibrating").count().collect(), reverse=True
    )
    # Train on calibration texts only if a language has no other texts.
    model_sizes = {language: size for language, _, size in split_sizes}
    training_languages = [row.lang for row in split_sizes if not row.calibrating]
    counts = counts.filter(~col("calibrating") | ~col("lang").isin(training_languages))

    languages = tuple(sorted(model_sizes))
    if sum(model_sizes.values()) > max_grams:
        models = _build_sharded_models(counts, order, languages, max_grams)
    else:
        counts_table = counts.toArrow()
        char_models = tuple(
            _estimate_model(counts_table, language, order) for language in languages
        )
        models = LanguageModels(order, languages, char_models)
    return (
        _calibrate_models(models, labelled_df.filter(is_calibration))
        if languages
        else models
    )


def identify_language(
    docs: DataFrame, models: LanguageModels | ShardedModels, min_acceptance: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on ``text``.

    Acceptance is the calibrated probability that a text with this cross-entropy is in the predicted
    language; texts below ``min_acceptance`` are rejected. ``score`` is the acceptance times the
    language's normalised likelihood. Ties go to the language that sorts first.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. If no models
    were trained, all other texts are also ``und`` but are not rejected. Texts are never truncated.
    Rows are scored independently, so duplicates get identical results and empty input stays empty.
    Other columns pass through, except that any named like an output column is replaced.
    """
    if isinstance(models, ShardedModels):
        return _identify_language_sharded(docs, models, min_acceptance)
    broadcast_models = share(docs.sparkSession, models)

    def predict(texts: list[str]) -> pa.Array:
        return broadcast_models.value.predict(texts, min_acceptance)

    return with_struct_fields(
        docs, per_text(predict, "text", _PREDICTION_SCHEMA, _CHUNK_BYTES)
    )


def _identify_language_sharded(
    docs: DataFrame, models: ShardedModels, min_acceptance: float
) -> DataFrame:
    calibration = LanguageModels(models.order, models.languages, (), models.acceptance)

    def predict(measures: pa.Array) -> pa.Array:
        matrix = (
            measures.flatten().to_numpy().reshape(-1, len(calibration.languages) + 2)
        )
        return _build_predictions(
            calibration,
            matrix[:, :-2],
            matrix[:, -2],
            matrix[:, -1] > 0,
            min_acceptance,
        )

    digest_col = get_unused_column_name(docs, "digest")
    prediction_col = get_unused_column_name(docs, "outcome")
    predictions_df = models.measures(docs).select(
        "digest", arrow_udf(predict, _PREDICTION_SCHEMA)("measures")
    )
    predictions_df = store(predictions_df.toDF(digest_col, prediction_col), 48).for_join
    joined_df = docs.join(predictions_df, xxhash64("text") == col(digest_col), "left")
    return with_struct_fields(joined_df, col(prediction_col)).drop(
        digest_col, prediction_col
    )


def _build_predictions(
    models: LanguageModels,
    entropies: np.ndarray,
    char_counts: np.ndarray,
    has_no_letters: np.ndarray,
    min_acceptance: float,
) -> pa.Array:
    best_indices = entropies.argmin(axis=1)
    min_entropies = entropies.min(axis=1)
    acceptance_by_language = np.stack(
        [curve(min_entropies) for curve in models.acceptance]
    )
    acceptance = acceptance_by_language[best_indices, np.arange(len(best_indices))]
    normaliser = np.exp2(
        (min_entropies[:, None] - entropies) * char_counts[:, None]
    ).sum(axis=1)
    return to_struct_array(
        lang_pred=np.where(
            has_no_letters,
            UNDETERMINED,
            np.array(models.languages, object)[best_indices],
        ),
        score=np.where(has_no_letters, 0.0, acceptance / normaliser),
        cross_entropy=pa.array(min_entropies, mask=has_no_letters),
        rejected=has_no_letters | (acceptance < min_acceptance),
    )


def _has_no_letters(texts: list[str]) -> np.ndarray:
    return np.array([not any(map(str.isalpha, text)) for text in texts])


def _compute_partial_scores(shard: Broadcast[ModelShard], texts: list[str]) -> pa.Array:
    partial_scores = shard.value.measures(texts)
    return to_list_array(
        partial_scores.ravel(),
        np.arange(0, partial_scores.size + 1, partial_scores.shape[1]),
    )


class _Ngrams:
    """The ``distinct`` n-grams in a batch of texts, extracted only once per distinct word."""

    def __init__(self, texts: list[str], order: int) -> None:
        words = TokenizedTexts(texts, str.isalpha)
        self._word_offsets = words.offsets
        self._word_of, unique_indices = _factorise_keys(words.hashes())
        starts = words.starts[unique_indices]
        lengths = words.lengths[unique_indices]

        padded_offsets = lengths_to_offsets(lengths + order)
        padded = np.zeros(padded_offsets[-1] + order, np.uint32)
        char_codes = words.codes[concat_ranges(starts, lengths)]
        padded[concat_ranges(padded_offsets[:-1] + order - 1, lengths)] = char_codes
        windows = sliding_window_view(padded, order)
        positions = concat_ranges(padded_offsets[:-1], lengths + 1)
        keys = sum(
            windows[:, n] * factor
            for n, factor in enumerate(mix64(np.arange(order) + 1))
        )
        self._gram_offsets = lengths_to_offsets(lengths + 1)
        self._gram_of, unique_indices = _factorise_keys(keys[positions])
        self.distinct = windows[positions[unique_indices]]

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct n-gram."""
        weights = np.repeat(np.bincount(self._word_of), np.diff(self._gram_offsets))
        return np.bincount(self._gram_of, weights).astype(np.int64)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per distinct n-gram) over the n-gram occurrences in each text."""
        word_sums = row_sums(values[self._gram_of], self._gram_offsets)
        return row_sums(word_sums[self._word_of], self._word_offsets)


def _factorise_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning each key's code and one input index per code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(int)
    unique_indices = np.empty(len(encoded.dictionary), int)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "calibrating"], use_threads=False)
            .aggregate([])
        )
        for language, is_calibration in zip(*groups.columns, strict=True):
            in_language = pc.equal(batch["lang"], language)
            in_group = pc.and_(
                in_language, pc.equal(batch["calibrating"], is_calibration)
            )
            for _, texts in iter_text_chunks(
                batch["text"].filter(in_group), _CHUNK_BYTES
            ):
                ngrams = _Ngrams(texts, order)
                num_ngrams = len(ngrams.distinct)
                buffers = [None, pa.py_buffer(ngrams.distinct.tobytes())]
                ngram_bytes = pa.Array.from_buffers(
                    pa.binary(4 * order), num_ngrams, buffers
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, num_ngrams),
                        "calibrating": pa.repeat(is_calibration, num_ngrams),
                        "gram": ngram_bytes.cast(pa.binary()),
                        "count": ngrams.counts(),
                    }
                )


def _estimate_model(
    counts: pa.Table,
    language: str,
    order: int,
    shared_params: SharedModelParams | None = None,
) -> CharacterModel:
    language_counts = counts.filter(pc.field("lang") == language)
    ngrams = np.frombuffer(
        b"".join(language_counts["gram"].to_pylist()), np.uint32
    ).reshape(-1, order)
    return CharacterModel.estimate(
        ngrams, language_counts["count"].to_numpy(), shared_params
    )


def _build_sharded_models(
    counts: DataFrame, order: int, languages: tuple[str, ...], max_grams: int
) -> ShardedModels:
    """Plan shard boundaries and compute the shared parameters from all n-grams on the cluster."""
    order_counts = counts
    discounts = {language: {} for language in languages}
    for length in range(order, 1, -1):
        counts_of_counts = (count_if(col("count") == frequency) for frequency in (1, 2))
        for language, singletons, doubletons in (
            order_counts.groupBy("lang").agg(*counts_of_counts).collect()
        ):
            discounts[language][length] = estimate_discount(singletons, doubletons)
        order_counts = order_counts.groupBy(
            "lang", substring("gram", 5, 4 * order).alias("gram")
        ).count()
        order_counts = materialize(order_counts)
    unigrams = order_counts.toArrow()
    shared_params = tuple(
        SharedModelParams(_estimate_model(unigrams, lang, 1), discounts[lang])
        for lang in languages
    )

    prev_char = (
        conv(F.hex(substring("gram", -8, 4)), 16, 10).cast("long") if order > 1 else 0
    )
    lang_index = array_position(lit(list(languages)), col("lang")) - 1
    counts = counts.withColumn("key", shiftleft(lang_index, 32) + prev_char)
    keys, sizes = counts.groupBy("key").count().toArrow().sort_by("key").columns
    start_keys = [
        keys[shard_slice.start].as_py()
        for shard_slice in iter_bounded_slices(sizes.to_numpy(), max_grams)
    ]
    return ShardedModels(
        order,
        languages,
        counts,
        (0, *start_keys[1:], len(languages) << 32),
        shared_params,
    )


def _calibrate_models(
    models: LanguageModels | ShardedModels, holdout_df: DataFrame
) -> LanguageModels | ShardedModels:
    """Fit each acceptance curve to a histogram of in- and out-of-language cross-entropies."""
    scored_df = holdout_df.filter(col("text").rlike(r"\p{L}"))
    if isinstance(models, ShardedModels):
        scored_df = scored_df.withColumn("digest", xxhash64("text")).join(
            models.measures(scored_df), "digest"
        )
        entropies = F.slice("measures", 1, len(models.languages))
    else:
        entropies = _compute_cross_entropies(holdout_df, models)
    scored_df = scored_df.select("lang", entropies.alias("costs"))
    scored_df = scored_df.select(
        "lang", posexplode_outer("costs").alias("model", "bits")
    )
    in_language = col("lang") == get(lit(list(models.languages)), col("model"))
    entropy_bin = (
        F.round(least("bits", lit(UNIFORM_BITS)) * _STEPS_PER_BIT) / _STEPS_PER_BIT
    )
    histogram = (
        scored_df.groupBy("model", entropy_bin)
        .agg(count_if(in_language), count_if(~in_language))
        .collect()
    )

    curves = []
    for model_index in range(len(models.languages)):
        bins = sorted(row[1:] for row in histogram if row.model == model_index)
        curves.append(
            fit_sigmoid(
                *np.array(
                    [
                        (_CALIBRATION_ANCHORS[0], 1, 0),
                        (_CALIBRATION_ANCHORS[1], 0, 1),
                        *bins,
                    ]
                ).T
            )
        )
    return replace(models, acceptance=tuple(curves))


def _compute_cross_entropies(docs: DataFrame, models: LanguageModels) -> Column:
    broadcast_models = share(docs.sparkSession, models)

    def score_texts(texts: list[str]) -> pa.Array:
        entropies = broadcast_models.value.cross_entropies(texts)[0]
        return to_list_array(
            entropies.ravel(), np.arange(0, entropies.size + 1, entropies.shape[1])
        )

    return per_text(score_texts, "text", "array<double>", _CHUNK_BYTES)
