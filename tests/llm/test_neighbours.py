from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import queries
from pitwall.llm.multi_index import HammingBall, MultiIndex, learn_rotation
from pitwall.llm.neighbours import (
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from pitwall.llm.tables import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import records, collect_sorted_tuples


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist(records("vec_id embedding", *rows), schema)
    return spark.createDataFrame(table)


def test_probing_retrieves_all_codes_within_each_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, (600, 2), np.uint64)
    codes[:200] = codes[0] ^ np.packbits(rng.random((200, 128)) < 0.1, axis=1).view(
        np.uint64
    )
    codes[-1] = ~codes[0]
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for step in (1, 5, 32):
        ball = HammingBall(MultiIndex(codes), codes[0])
        retrieved = []
        for radius in range(0, 129, step):
            retrieved += ball.widen(radius).tolist()
            assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(12, 64))[rng.integers(0, 12, 800)]
    sample += 0.3 * rng.normal(size=sample.shape)
    learned_rotation = learn_rotation(sample, 64)
    random_rotation = learn_rotation(sample[:0], 64)
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.1 * np.abs(sample @ random_rotation).sum()
    )


def test_recall_and_scores_with_varying_norms_duplicate_vectors_and_multiple_shards(
    spark,
):
    rng = np.random.default_rng(5)
    matrix = (rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        "f4"
    )
    matrix[1000:] = matrix[50]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, shard_values=12_000
    )

    dot_products = np.einsum("ik,jk->ij", matrix.astype(float), matrix.astype(float))
    np.fill_diagonal(dot_products, -np.inf)
    top_k = {
        query: np.argsort(-dot_products[query], kind="stable")[:10]
        for query in range(0, 1500, 50)
    }
    rows = collect_sorted_tuples(neighbours_df)
    assert [row[:2] for row in rows] == [
        (query, rank) for query in top_k for rank in range(1, 11)
    ]
    assert all(
        math.isclose(score, dot_products[query, neighbour])
        for query, _, neighbour, score in rows
    )
    assert (
        np.mean([neighbour in top_k[query] for query, _, neighbour, _ in rows]) >= 0.95
    )


def test_recall_on_sample_data(spark, sample_dir):
    vectors_df = read_table(spark, sample_dir, "embeddings")
    exact_df = find_exact_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert (
        compute_recall(queries.embedding_neighbours(spark, sample_dir), exact_df) >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        vectors(spark, rows), "score", "rank", "shard", "block"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_handles_empty_input(spark):
    assert find_nearest_neighbours(
        vectors(spark, []), vectors(spark, [(1, [1.0])]), 5
    ).isEmpty()
