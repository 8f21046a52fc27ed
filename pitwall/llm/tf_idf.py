"""Full-text TF-IDF vectors and an exact cosine similarity index over them.

A text may have a ``vector`` of boosted terms (``stressed``) in addition to its words. After L2
normalisation of the combined vector, the norm of the word component is its word norm (``plain``).
The cosine similarity of two texts is the dot product of their boosted terms, plus at most the
product of their word norms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    get_run_offsets,
)
from pitwall.llm.block_max import BlockMaxIndex, SparseVectors
from pitwall.llm.tasks import iter_text_chunks
from pitwall.llm.words import TokenizedTexts

_TEXT_BITS = 16
_SLOT_BITS = 22
# For terms in more than this fraction of rows, a dense matrix product is faster than postings.
_DENSE_SHARE = 1 / 20
_MAX_DENSE_CELLS = 1 << 23
_MAX_PRODUCTS_PER_BATCH = 1 << 21


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute inverse document frequencies in a fixed-size hash table, as with ``HashingTF``."""
    partial_counts = docs.select("text").mapInArrow(
        _count_document_frequencies, "slot int, count long"
    )
    slots, counts = partial_counts.groupBy("slot").sum("count").toArrow().columns
    doc_frequencies = np.zeros(1 << _SLOT_BITS)
    doc_frequencies[slots.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + docs.count()) / (1 + doc_frequencies))).astype(np.float32)


class TextVectors(NamedTuple):
    """Unit vectors over hashed terms, split into word and boosted components, with word norms."""

    words: SparseVectors
    stressed: SparseVectors
    plain: np.ndarray

    def take(self, rows: np.ndarray) -> TextVectors:
        """Return the vectors at the given row indices."""
        return TextVectors(*(part.take(rows) for part in self))


def build_tfidf_vectors(
    texts: pa.Array, boosted: pa.StructArray, idf: np.ndarray
) -> TextVectors:
    """Build unit vectors, weighting words by sublinear TF and the IDF from ``compute_idf``."""
    bags = [_build_bags_of_words(chunk) for _, chunk in iter_text_chunks(texts)]
    sizes, hashes, counts = map(np.concatenate, zip(*bags, strict=True))
    weights = (1 + np.log(counts)) * idf[hashes & len(idf) - 1]
    parts = SparseVectors(
        lengths_to_offsets(sizes), hashes, weights
    ), _to_sparse_vectors(boosted)
    squared_norms = [row_sums(part.weights**2, part.offsets) for part in parts]
    norms = np.sqrt(np.where(sizes > 0, sum(squared_norms), 1))
    normalised = (
        replace(
            part, weights=part.weights / norms[offsets_to_row_indices(part.offsets)]
        )
        for part in parts
    )
    return TextVectors(*normalised, np.sqrt(squared_norms[0]) / norms)


def build_partial_vectors(
    boosted: pa.StructArray, word_norms: np.ndarray
) -> TextVectors:
    """Rebuild ``build_tfidf_vectors`` output from boosted terms and word norms, omitting words."""
    part = _to_sparse_vectors(boosted)
    squared_norms = row_sums(part.weights**2, part.offsets)
    rows = offsets_to_row_indices(part.offsets)
    normalised = replace(
        part,
        weights=part.weights
        * np.sqrt((1 - word_norms[rows] ** 2) / squared_norms[rows]),
    )
    empty_words = SparseVectors(
        np.zeros_like(part.offsets), part.terms[:0], part.weights[:0]
    )
    return TextVectors(empty_words, normalised, word_norms)


def compute_cosine_bounds(
    queries: TextVectors, corpus: TextVectors, k: int
) -> tuple[np.ndarray, ...]:
    """Return lower bounds on each query's top ``k`` cosines and an upper bound on its highest."""
    vocabulary = np.unique(corpus.stressed.terms)
    query_boosted, corpus_boosted = (
        _known(vectors.stressed, vocabulary) for vectors in (queries, corpus)
    )
    _, lower_bounds = BlockMaxIndex(corpus_boosted, len(vocabulary)).nearest(
        query_boosted, k
    )
    bound_index = BlockMaxIndex(
        _build_bound_vectors(corpus_boosted, corpus.plain, len(vocabulary)),
        len(vocabulary) + 1,
    )
    return (
        lower_bounds,
        bound_index.nearest(
            _build_bound_vectors(query_boosted, queries.plain, len(vocabulary)), 1
        )[1][:, 0],
    )


class CosineIndex:
    """Retrieves candidates from a block-max index of bound vectors, then rescores them exactly.

    A bound vector replaces the word component with its norm, so the dot product of two bound
    vectors is an upper bound on the cosine similarity.
    """

    def __init__(self, vectors: TextVectors) -> None:
        self._words, self._stressed = (np.unique(part.terms) for part in vectors[:2])
        self._vectors, bound_vectors = self._numbered(vectors)
        self._whole = _BruteForceIndex(
            self._vectors, len(self._stressed) + len(self._words)
        )
        self._outlines = BlockMaxIndex(bound_vectors, len(self._stressed) + 1)

    def nearest(
        self, queries: TextVectors, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's ``k`` nearest rows and their cosine similarities.

        Results are exact at or above the query's minimum score. Candidates with the highest upper
        bounds are scored first, with a brute-force fallback if another row could enter the top k.
        """
        full_vectors, bound_vectors = self._numbered(queries)
        if not len(self._stressed):
            return self._whole.nearest(full_vectors, k)
        rows, upper_bounds = self._outlines.nearest(bound_vectors, 3 * k)
        cosines = self._cosines(
            full_vectors, np.where(upper_bounds >= min_scores[:, None], rows, -1)
        )
        top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
        rows, cosines = (
            np.take_along_axis(values, top_k, axis=1) for values in (rows, cosines)
        )
        unresolved = np.flatnonzero(
            upper_bounds[:, -1] > np.maximum(cosines[:, -1], min_scores)
        )
        rows[unresolved], cosines[unresolved] = self._whole.nearest(
            full_vectors.take(unresolved), k
        )
        return rows, cosines

    def _cosines(self, queries: SparseVectors, rows: np.ndarray) -> np.ndarray:
        cosines = np.zeros(rows.shape)
        query_weights = np.zeros(len(self._stressed) + len(self._words))
        for query_index in np.flatnonzero(rows[:, 0] >= 0):
            term_slice = slice(*queries.offsets[query_index : query_index + 2])
            is_candidate = rows[query_index] >= 0
            query_weights[queries.terms[term_slice]] = queries.weights[term_slice]
            candidates = self._vectors.take(rows[query_index, is_candidate])
            products = query_weights[candidates.terms] * candidates.weights
            cosines[query_index, is_candidate] = np.add.reduceat(
                products, candidates.offsets[:-1]
            )
            query_weights[queries.terms[term_slice]] = 0
        return cosines

    def _numbered(self, vectors: TextVectors) -> tuple[SparseVectors, SparseVectors]:
        """Return full vectors and bound vectors, with term hashes mapped to vocabulary ids."""
        boosted = _known(vectors.stressed, self._stressed)
        words = _known(vectors.words, self._words)
        first_word_id = len(self._stressed)
        words = replace(words, terms=words.terms + first_word_id)
        return _concat_vectors(boosted, words), _build_bound_vectors(
            boosted, vectors.plain, first_word_id
        )


class _BruteForceIndex:
    """Computes exact dot products with every row, for queries whose bounds prune too few rows."""

    def __init__(self, vectors: SparseVectors, term_count: int) -> None:
        counts = np.bincount(vectors.terms, minlength=term_count)
        dense_terms = np.argsort(-counts, kind="stable")[
            : _MAX_DENSE_CELLS // len(vectors)
        ]
        dense_terms = dense_terms[counts[dense_terms] > _DENSE_SHARE * len(vectors)]
        self._width = len(dense_terms)
        self._columns = np.full(term_count, -1)
        self._columns[dense_terms], counts[dense_terms] = np.arange(len(dense_terms)), 0
        self._matrix = self._dense(vectors)
        sparse_entries = np.flatnonzero(self._columns[vectors.terms] < 0)
        sparse_entries = sparse_entries[np.argsort(vectors.terms[sparse_entries])]
        rows = offsets_to_row_indices(vectors.offsets)[sparse_entries]
        self._postings = SparseVectors(
            lengths_to_offsets(counts), rows, vectors.weights[sparse_entries]
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Search like ``BlockMaxIndex.nearest``, breaking ties by the lowest row index."""
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        kth = -min(k, len(self._matrix))
        for query_index, products in enumerate(self._products(queries)):
            top_k = np.flatnonzero(
                (products >= np.partition(products, kth)[kth]) & (products > 0)
            )
            top_k = top_k[np.argsort(-products[top_k], kind="stable")[:k]]
            rows[query_index, : len(top_k)], scores[query_index, : len(top_k)] = (
                top_k,
                products[top_k],
            )
        return rows, scores

    def _products(self, queries: SparseVectors) -> Iterator[np.ndarray]:
        batch_size = _MAX_PRODUCTS_PER_BATCH // max(self._matrix.shape) + 1
        for start in range(0, len(queries), batch_size):
            batch = queries.take(
                np.arange(start, min(start + batch_size, len(queries)))
            )
            for query_index, dense_scores in enumerate(
                self._dense(batch) @ self._matrix.T
            ):
                term_slice = slice(*batch.offsets[query_index : query_index + 2])
                postings = self._postings.take(batch.terms[term_slice])
                products = postings.weights * np.repeat(
                    batch.weights[term_slice], np.diff(postings.offsets)
                )
                yield dense_scores + np.bincount(
                    postings.terms, products, len(dense_scores)
                )

    def _dense(self, vectors: SparseVectors) -> np.ndarray:
        columns = self._columns[vectors.terms]
        matrix = np.zeros((len(vectors), self._width))
        is_dense = columns >= 0
        matrix[offsets_to_row_indices(vectors.offsets)[is_dense], columns[is_dense]] = (
            vectors.weights[is_dense]
        )
        return matrix


def _to_sparse_vectors(vectors: pa.StructArray) -> SparseVectors:
    terms, weights = vectors.flatten()
    offsets = lengths_to_offsets(terms.value_lengths().fill_null(0).to_numpy())
    return SparseVectors(
        offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )


def _build_bound_vectors(
    boosted: SparseVectors, word_norms: np.ndarray, norm_term_id: int
) -> SparseVectors:
    norm_vectors = SparseVectors(
        np.arange(len(word_norms) + 1),
        np.full(len(word_norms), norm_term_id),
        word_norms,
    )
    return _concat_vectors(boosted, norm_vectors)


def _known(vectors: SparseVectors, vocabulary: np.ndarray) -> SparseVectors:
    in_vocabulary, term_ids = lookup_sorted(vocabulary, vectors.terms)
    return SparseVectors(
        lengths_to_offsets(in_vocabulary)[vectors.offsets],
        term_ids,
        vectors.weights[in_vocabulary],
    )


def _concat_vectors(first: SparseVectors, second: SparseVectors) -> SparseVectors:
    offsets = first.offsets + second.offsets
    terms = np.empty(offsets[-1], np.int64)
    weights = np.empty(offsets[-1])
    for part, starts in (
        (first, offsets[:-1]),
        (second, offsets[:-1] + np.diff(first.offsets)),
    ):
        indices = concat_ranges(starts, np.diff(part.offsets))
        terms[indices], weights[indices] = part.terms, part.weights
    return SparseVectors(offsets, terms, weights)


def _build_bags_of_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct words per text, with their hashes and term frequencies."""
    words = TokenizedTexts(texts)
    hash_bits = 64 - _TEXT_BITS
    packed_keys = np.sort(
        offsets_to_row_indices(words.offsets).view(np.uint64) << hash_bits
        | words.hashes() >> _TEXT_BITS
    )
    run_offsets = get_run_offsets(packed_keys)
    distinct_keys = packed_keys[run_offsets[:-1]].view(np.int64)
    sizes = np.bincount(distinct_keys >> hash_bits, minlength=len(texts))
    return sizes, distinct_keys & (1 << hash_bits) - 1, np.diff(run_offsets)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        for _, chunk in iter_text_chunks(batch["text"]):
            np.add.at(counts, _build_bags_of_words(chunk)[1] & len(counts) - 1, 1)
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots.astype(np.int32), "count": counts[slots]})
