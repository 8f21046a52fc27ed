"""Nearest-neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard, searches it for one block, and emits only the top candidates for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pitwall.llm.arrays import offsets_to_row_indices, get_run_offsets
from pitwall.llm.multi_index import HammingBall, MultiIndex, encode, learn_rotation
from pitwall.llm.tables import bounded_sample

_MIN_QUERIES_PER_BLOCK = 32

# Takes a shard's vectors, the queries and k; yields each query's top-k row indices and scores.
SearchFunction = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 128,
    confidence: float = 0.9,
    max_training_rows: int = 4096,
    shard_values: int = 1 << 22,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id``
    and ``score``, the exact inner product in double precision. Ties go to the smaller id, and a
    query never matches its own id. The binary codes are learned from at most ``max_training_rows``
    vectors, and all vectors are indexed, with about ``shard_values`` elements per shard. Every code
    within a Hamming radius is retrieved and reranked, and the radius grows until a vector that
    outscores the k-th best would lie inside it with probability ``confidence``.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Shorter vectors are zero-padded, and only one row per id is used.
    A query with too few candidates returns fewer rows, and an empty table returns none. Other
    columns are ignored.
    """
    if bits <= 0 or bits % 64:
        raise ValueError(f"bits must be a positive multiple of 64, not {bits}")
    grid = _SearchGrid(vectors, queries, shard_values)
    sample = bounded_sample(
        grid.vectors, max_training_rows, ["vec_id"], grid.vector_count
    ).toArrow()
    rotation = learn_rotation(_matrix(sample, grid.dimensions)[1], bits)
    return grid.search(
        partial(_search_approximate, rotation, NormalDist().inv_cdf(confidence)), k
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shard_values: int = 1 << 22
) -> DataFrame:
    """Run a brute-force version of ``find_nearest_neighbours``, as ground truth for recall."""
    return _SearchGrid(vectors, queries, shard_values).search(_search_exact, k)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(True).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    hit_count, total = joined.agg(count("hit"), count("*")).first()
    return hit_count / total if total else 1.0


class _SearchGrid:
    """Cogroups every vector shard with every query block."""

    def __init__(
        self, vectors: DataFrame, queries: DataFrame, shard_values: int
    ) -> None:
        self.vectors = _filter_valid_vectors(vectors)
        self.queries = _filter_valid_vectors(queries)
        shape_aggs = [count("*"), coalesce(F.max(size("embedding")), lit(1))]
        self.vector_count, vector_dimensions = self.vectors.agg(*shape_aggs).first()
        query_count, query_dimensions = self.queries.agg(*shape_aggs).first()
        self.dimensions = max(vector_dimensions, query_dimensions)
        self._shards = max(
            math.ceil(self.vector_count * self.dimensions / shard_values), 1
        )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        blocks_for_parallelism = min(
            parallelism // self._shards, query_count // _MIN_QUERIES_PER_BLOCK
        )
        blocks_for_memory = math.ceil(query_count * self.dimensions / shard_values)
        self._blocks = max(blocks_for_memory, blocks_for_parallelism, 1)

    def search(self, search_fn: SearchFunction, k: int) -> DataFrame:
        dimensions = self.dimensions
        shards = _partition_and_replicate(
            self.vectors, ("shard", self._shards), ("block", self._blocks)
        )
        blocks = _partition_and_replicate(
            self.queries, ("block", self._blocks), ("shard", self._shards)
        )
        cells = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        candidates = cells.applyInArrow(
            lambda shard, block: _search_cell(shard, block, search_fn, dimensions, k),
            "query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.select(col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _partition_and_replicate(
    df: DataFrame, partition_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition rows along one ``(column, size)`` axis and replicate them along the other."""
    partition_id = (
        pmod(xxhash64("vec_id"), lit(partition_axis[1]))
        .cast("int")
        .alias(partition_axis[0])
    )
    replica_id = explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(
        replica_axis[0]
    )
    # Cells are small but CPU-heavy, so Spark must not coalesce partitions based on their size.
    return df.select("*", partition_id, replica_id).repartition(
        4 * partition_axis[1] * replica_axis[1], "shard", "block"
    )


def _matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a zero-padded matrix of their vectors."""
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(table), dimensions))
    has_value = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, matrix[first_indices]


def _search_cell(
    shard: pa.Table, block: pa.Table, search_fn: SearchFunction, dimensions: int, k: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids, vectors = _matrix(shard, dimensions)
        query_ids, queries = _matrix(block, dimensions)
        candidate_rows = _limit_duplicates(vectors, k + 1)
        ids = ids[candidate_rows]
        vectors = vectors[candidate_rows]
        matches = search_fn(vectors, queries, k + 1)
        for query_id, (rows, scores) in zip(query_ids, matches, strict=True):
            not_self = ids[rows] != query_id
            results.append(
                (
                    np.full(not_self.sum(), query_id),
                    ids[rows][not_self],
                    scores[not_self],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _limit_duplicates(vectors: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of each vector's first ``limit`` copies. Later ones lose every tie."""
    as_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    run_offsets = get_run_offsets(as_bytes[order])
    return np.sort(
        order[
            np.arange(len(order)) - run_offsets[offsets_to_row_indices(run_offsets)]
            < limit
        ]
    )


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _search_exact(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query in queries:
        yield _select_top_k(
            np.arange(len(vectors)), np.einsum("ij,j->i", vectors, query), k
        )


def _search_approximate(
    rotation: np.ndarray,
    deviations: float,
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    index = MultiIndex(encode(vectors, rotation))
    bits = rotation.shape[1]
    norms = np.linalg.norm(vectors, axis=1)
    min_norm, max_norm = norms.min(), norms.max()
    for query, code in zip(queries, encode(queries, rotation), strict=True):
        rows, scores = np.empty(0, np.int64), np.empty(0)
        ball = HammingBall(index, code)
        target_radius = bits
        while ball.radius < target_radius:
            new_rows = ball.widen(min(target_radius, ball.radius + len(index.tables)))
            new_scores = np.einsum("ij,j->i", vectors.take(new_rows, axis=0), query)
            rows, scores = _select_top_k(
                np.concatenate([rows, new_rows]),
                np.concatenate([scores, new_scores]),
                k,
            )
            if len(rows) == k:
                norm_product = np.linalg.norm(query) * (
                    max_norm if scores[-1] > 0 else min_norm
                )
                target_radius = _estimate_hamming_radius(
                    scores[-1] / norm_product, bits, deviations
                )
        yield rows, scores


def _estimate_hamming_radius(cosine: float, bits: int, deviations: float) -> int:
    """Estimate an upper bound on the Hamming distance between codes of vectors with this cosine.

    Each bit differs with a probability of about angle / pi. The estimate is the upper end of the
    Wilson score interval for that probability, which stays positive even for the smallest angles.
    """
    flip_prob = math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
    margin = deviations * math.sqrt(
        bits * flip_prob * (1 - flip_prob) + deviations**2 / 4
    )
    upper = (bits * flip_prob + deviations**2 / 2 + margin) / (1 + deviations**2 / bits)
    return min(math.ceil(upper), bits)
