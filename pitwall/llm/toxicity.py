"""Toxicity scoring by k-nearest-neighbour voting on exact TF-IDF cosine similarity.

The vectors include every word of a text. On their own, they mostly capture topic, whereas toxicity
comes from a few abusive words. Words and stems associated with toxic labels are therefore added as
extra, boosted terms. A text with no boosted terms is scored on its words alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    exists,
    exp,
    lit,
    log,
    nvl,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pitwall.llm.arrays import (
    HashFilter,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    get_run_offsets,
)
from pitwall.llm.calibration import Sigmoid, fit_sigmoid
from pitwall.llm.nearest_examples import find_nearest_examples
from pitwall.llm.tables import (
    SHUFFLE_CLEANUP_SETTINGS,
    MaterialisedTable,
    bounded_sample,
    select_docs_with_digest,
    store,
)
from pitwall.llm.tasks import (
    to_list_array,
    per_text,
    share,
    to_struct_array,
    iter_text_chunks,
    to_uint64,
)
from pitwall.llm.tf_idf import compute_idf
from pitwall.llm.words import TokenizedTexts
from pitwall.session import materialize, session_settings

# Each word also emits its prefixes as stems, so that inflected forms match. A stem is a distinct
# term from a whole word with the same spelling.
STEM_LENGTHS = range(3, 9)

_TEXT_INDEX_BITS = 16
_CHUNK_BYTES = 1 << 21
# Critical value of the G-statistic at the 5% significance level.
_MIN_G_STATISTIC = 3.84
# A significant term is boosted by this factor times the square root of its G-statistic.
_TERM_BOOST = 20
# Prior weight on "not toxic", which limits the influence of a few distant neighbours.
_VOTE_SMOOTHING = 0.5
_VOTE_DIGITS = 4
_EVIDENCE_FIELDS = ("example_id", "cosine", "toxic")
_TERM_COUNTS_SCHEMA = "terms array<int>, counts array<int>"
_VECTOR_SCHEMA = "terms array<long>, weights array<double>"


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int | None = None,
    shard_terms: int = 1_000_000,
    shard_bytes: int = 1 << 25,
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and ``evidence`` examples.

    ``labels`` gives ``toxic`` as 0 or 1 for a subset of ``doc_id`` values. Term boosts use all
    labelled texts, and document frequencies use all documents. Every labelled text is indexed with
    all its words, unless ``max_examples`` limits the index to a sample. The ``k`` nearest
    neighbours vote, weighted by squared cosine similarity, and the vote is calibrated on the
    examples' leave-one-out votes. The neighbours are listed as evidence if any of them is toxic.

    Boosted terms are broadcast in shards of about ``shard_terms``, with one pass per shard. A
    search task holds about ``shard_bytes`` of examples and the same amount of texts. Neither
    setting drops any data.

    Duplicate texts form one example with their mean label, and null labels are ignored. A null or
    empty text, like any text with only non-toxic neighbours, scores roughly the toxicity rate of
    such examples; with no labels at all, every score is 0. Long texts are not truncated. Ties
    between neighbours are broken consistently for identical texts, so duplicate rows get the same
    result. Empty input returns no rows, and other columns are ignored.
    """
    texts = select_docs_with_digest(docs)
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        examples = _build_examples(texts, labels)
        boosted_vectors = _vectors(
            texts, _select_significant_terms(texts, examples), shard_terms
        )
        indexed_examples = (
            examples
            if max_examples is None
            else _sample_examples(examples, boosted_vectors, max_examples)
        )
        texts_with_vectors = texts.join(boosted_vectors.for_join, "digest", "left")
        # Fetch one extra neighbour so that an example can be excluded from its own vote.
        neighbours = find_nearest_examples(
            texts_with_vectors, indexed_examples, compute_idf(texts), k + 1, shard_bytes
        )

    top_k = transform(
        F.slice("neighbours", 1, k),
        lambda neighbour: struct(
            *(neighbour[name].alias(name) for name in _EVIDENCE_FIELDS)
        ),
    )
    evidence = when(
        exists(top_k, lambda neighbour: neighbour.toxic > 0), top_k
    ).otherwise(array())
    score = lit(0.0)
    if examples.count:
        sigmoid = _fit_calibration(neighbours, examples, k)
        score = 1 / (
            1 + exp(-(sigmoid.slope * _weighted_vote(evidence) + sigmoid.intercept))
        )
    scored = texts.join(neighbours.for_join, "digest", "left")
    return scored.select("doc_id", score.alias("score"), evidence.alias("evidence"))


def _build_examples(texts: DataFrame, labels: DataFrame) -> MaterialisedTable:
    """Return each labelled text's ``digest``, ``example_id``, mean label and number of copies."""
    label = avg((col("toxic").cast("double") > 0).cast("double")).alias("toxic")
    labelled = texts.drop("text").join(
        labels.groupBy("doc_id").agg(label), "doc_id", "left"
    )
    examples = labelled.groupBy("digest").agg(
        F.min(when(col("toxic").isNotNull(), col("doc_id"))).alias("example_id"),
        avg("toxic").alias("toxic"),
        count("*").alias("copies"),
    )
    return store(examples.filter("toxic IS NOT NULL"))


def _sample_examples(
    examples: MaterialisedTable, boosted_vectors: MaterialisedTable, limit: int
) -> MaterialisedTable:
    """Sample up to ``limit`` examples, prioritising those with boosted terms."""
    preferred = store(
        examples.rows.join(boosted_vectors.for_join, "digest", "left_semi")
    )
    others = examples.rows.join(boosted_vectors.for_join, "digest", "left_anti")
    sampled = bounded_sample(preferred.rows, limit, ["digest"], preferred.count)
    remaining_limit = max(limit - preferred.count, 0)
    other_count = examples.count - preferred.count
    return store(
        sampled.union(bounded_sample(others, remaining_limit, ["digest"], other_count))
    )


def _count_toxic(examples: MaterialisedTable) -> float:
    return examples.rows.agg(F.sum("toxic")).first()[0] or 0.0


def _select_significant_terms(
    texts: DataFrame, examples: MaterialisedTable
) -> MaterialisedTable:
    """Return each ``term`` significantly associated with toxicity, with its boost as ``stress``.

    The G-statistic threshold rises with the number of terms frequent enough to reach it by chance.
    A term's odds of toxicity must also be several times the baseline odds, because even a weak
    association is significant in a large corpus.
    """
    total = examples.count
    toxic_total = _count_toxic(examples)
    if not 0 < toxic_total < total:
        return store(
            texts.sparkSession.range(0).selectExpr("id AS term", "0D AS stress")
        )
    labelled_texts = texts.join(examples.for_join, "digest").select(
        "text", "toxic", "copies"
    )
    counts = labelled_texts.mapInArrow(
        _count_terms, "term long, toxic double, texts double"
    )
    sums = (F.round(F.sum(name), 6).alias(name) for name in ("toxic", "texts"))
    counts = counts.groupBy("term").agg(*sums)

    toxic = col("toxic")
    non_toxic = col("texts") - col("toxic")
    toxic_rate = toxic_total / total
    without_term = total - col("texts")
    contingency_cells = [
        (toxic, col("texts") * toxic_rate),
        (non_toxic, col("texts") * (1 - toxic_rate)),
        (toxic_total - toxic, without_term * toxic_rate),
        (total - toxic_total - non_toxic, without_term * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        when(observed > 1e-5, observed * log(try_divide(observed, expected))).otherwise(
            0.0
        )
        for observed, expected in contingency_cells
    )
    candidates = store(
        counts.filter("texts >= 2").withColumn("evidence", F.round(g_statistic, 6))
    )
    threshold = max(_MIN_G_STATISTIC, 1.5 * math.log(max(candidates.count, 1)))
    significant_terms = candidates.rows.filter(col("evidence") >= threshold).filter(
        toxic * (1 - toxic_rate) > 4 * non_toxic * toxic_rate
    )
    return store(
        significant_terms.select(
            "term", (_TERM_BOOST * sqrt("evidence")).alias("stress")
        )
    )


def _shards(df: DataFrame, key: str, min_shards: float) -> list[DataFrame]:
    """Hash-partition rows by ``key`` into ``ceil(min_shards)`` shards, and at least one."""
    num_shards = max(math.ceil(min_shards), 1)
    return [
        df.filter(pmod(xxhash64(key), lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    ]


def _vectors(
    texts: DataFrame, terms: MaterialisedTable, shard_terms: int
) -> MaterialisedTable:
    """Return the ``digest`` and boosted-term TF-IDF ``vector`` of each text with boosted terms."""
    first_shard, *other_shards = _shards(terms.rows, "term", terms.count / shard_terms)
    vectors = materialize(_compute_tf_idf(texts, first_shard))
    for shard in other_shards:
        shard_vectors = _compute_tf_idf(texts, shard).select(
            "digest", col("vector").alias("more")
        )
        merged_fields = (
            concat(f"vector.{field}", f"more.{field}").alias(field)
            for field in ("terms", "weights")
        )
        joined = vectors.join(shard_vectors.dropDuplicates(["digest"]), "digest")
        vectors = materialize(
            joined.select("doc_id", "digest", struct(*merged_fields).alias("vector"))
        )
    non_empty_vectors = (
        vectors.filter("size(vector.terms) > 0")
        .drop("doc_id")
        .dropDuplicates(["digest"])
    )
    return store(non_empty_vectors, 16 * size("vector.terms"))


def _compute_tf_idf(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each row's partial ``vector`` for the given terms, using sublinear TF scaling."""
    hashes, boosts = terms.toArrow().columns
    vocabulary, order = np.unique(to_uint64(hashes), return_index=True)
    term_counts = store(
        texts.select(
            "doc_id", "digest", _vectorize_term_counts(texts, vocabulary).alias("bag")
        )
    )
    partial_counts = term_counts.rows.select("bag.terms").mapInArrow(
        _count_document_frequencies, "term int, count long"
    )
    doc_counts = (
        partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    doc_frequencies = np.zeros(len(vocabulary))
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    idf = 1 + np.log((1 + term_counts.count) / (1 + doc_frequencies))
    broadcast_weights = share(
        texts.sparkSession, (vocabulary.view(np.int64), idf * boosts.to_numpy()[order])
    )

    def apply_weights(bags: pa.Array) -> pa.Array:
        (hashes, boosted_idf), (term_indices, counts) = (
            broadcast_weights.value,
            bags.flatten(),
        )
        offsets = lengths_to_offsets(term_indices.value_lengths().to_numpy())
        term_indices = term_indices.flatten().to_numpy()
        weights = (1 + np.log(counts.flatten().to_numpy())) * boosted_idf[term_indices]
        return to_struct_array(
            terms=to_list_array(hashes[term_indices], offsets),
            weights=to_list_array(weights, offsets),
        )

    return term_counts.rows.select(
        "doc_id",
        "digest",
        arrow_udf(apply_weights, _VECTOR_SCHEMA)("bag").alias("vector"),
    )


def _weighted_vote(neighbours: Column) -> Column:
    toxic_weight = aggregate(
        neighbours, lit(0.0), lambda acc, x: acc + x.cosine**2 * x.toxic
    )
    return toxic_weight / aggregate(
        neighbours, lit(_VOTE_SMOOTHING), lambda acc, x: acc + x.cosine**2
    )


def _fit_calibration(
    neighbours: MaterialisedTable, examples: MaterialisedTable, k: int
) -> Sigmoid:
    """Fit a sigmoid to a histogram of the examples' leave-one-out votes."""
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour.digest != col("digest")
    )
    vote = nvl(
        F.round(_weighted_vote(F.slice(other_neighbours, 1, k)), _VOTE_DIGITS), lit(0.0)
    )
    votes = examples.rows.join(neighbours.for_join, "digest", "left").select(
        "toxic", vote.alias("vote")
    )
    class_counts = F.sum("toxic"), F.sum(1 - col("toxic"))
    histogram = sorted(votes.groupBy("vote").agg(*class_counts).collect())
    return fit_sigmoid(*np.array([tuple(row) for row in histogram]).T)


def _iter_term_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of term occurrences as hashes (low bits cleared) and text indices."""
    words = TokenizedTexts(texts)
    text_indices = offsets_to_row_indices(words.offsets)
    lengths = words.lengths
    yield words.hashes() >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS, text_indices
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths > stem_length)
        stems = words.hashes_between(
            words.starts[word_indices], words.starts[word_indices] + stem_length
        )
        yield ~stems >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS, text_indices[word_indices]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the examples containing each term, per chunk. Duplicate texts share a weight of 1."""
    for batch in batches:
        weight = 1 / batch["copies"].to_numpy()
        weights = {"toxic": weight * batch["toxic"].to_numpy(), "texts": weight}
        for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            pairs = np.concatenate(
                [
                    terms | text_indices.view(np.uint64)
                    for terms, text_indices in _iter_term_hashes(texts)
                ]
            )
            pairs.sort()
            pairs = pairs[get_run_offsets(pairs)[:-1]].view(np.int64)
            text_indices = pairs & (1 << _TEXT_INDEX_BITS) - 1
            terms = pairs - text_indices
            run_offsets = get_run_offsets(terms)
            sums = {
                name: row_sums(values[rows][text_indices], run_offsets)
                for name, values in weights.items()
            }
            yield pa.record_batch({"term": terms[run_offsets[:-1]], **sums})


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch["terms"].flatten().value_counts().flatten(), ["term", "count"]
        )


def _vectorize_term_counts(texts: DataFrame, vocabulary: np.ndarray) -> Column:
    """Return the sorted vocabulary indices of each text's terms, and their counts."""
    broadcast_vocabulary = share(
        texts.sparkSession, (vocabulary, HashFilter(vocabulary))
    )

    def vectorize_chunk(chunk: list[str]) -> pa.Array:
        vocabulary_hashes, hash_filter = broadcast_vocabulary.value
        pairs = []
        for terms, text_indices in _iter_term_hashes(chunk):
            candidates = hash_filter.candidates(terms)
            matched, term_indices = lookup_sorted(vocabulary_hashes, terms[candidates])
            pairs.append(text_indices[candidates[matched]] << 32 | term_indices)
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(chunk) + 1))
        return to_struct_array(
            terms=to_list_array(pairs.astype(np.int32), offsets),
            counts=to_list_array(counts.astype(np.int32), offsets),
        )

    return per_text(vectorize_chunk, "text", _TERM_COUNTS_SCHEMA)
