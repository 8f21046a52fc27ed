from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from pitwall.llm.arrays import (
    compute_simhashes,
    lengths_to_offsets,
    find_component_roots,
)
from pitwall.llm.calibration import fit_sigmoid
from pitwall.llm.pigeonhole import plan_blocks
from pitwall.llm.tables import (
    BROADCAST_BYTES_SETTING,
    bounded_sample,
    find_skewed_groups,
    store,
    salt_skewed_groups,
)
from pitwall.llm.tasks import iter_text_chunks
from pitwall.llm.words import TokenizedTexts
from pitwall.session import session_settings
from tests.llm.corpus import brute_force_components


def test_simhash_matches_per_bit_majority_vote():
    rng = np.random.default_rng(1)
    rows = [
        rng.integers(0, 2**64, size, np.uint64)
        for size in (0, 1, 2, 255, 0, 256, 700, 0)
    ]
    rows.append(np.full(600, 2**64 - 1, np.uint64))
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(int(h) >> bit & 1 for h in row) > len(row)
        )
        for row in rows
    ]
    offsets = lengths_to_offsets([len(row) for row in rows])
    assert compute_simhashes(np.concatenate(rows), offsets).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), max_size=30))
def test_component_root_is_smallest_connected_node(edges):
    nodes, roots = find_component_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = brute_force_components(
        {node for edge in edges for node in edge}, lambda *pair: pair in edges
    )
    assert dict(zip(nodes.tolist(), roots.tolist(), strict=True)) == expected


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé7ж漢 ,_\n\0😀", max_size=12), max_size=6))
def test_token_hashes_match_iff_normalised_tokens_match(texts):
    tokenized = TokenizedTexts(texts)
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert tokenized.normalised() == [" ".join(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    assert tokenized.hashes().tolist() == [
        TokenizedTexts([token]).hashes()[0] for token in all_tokens
    ]
    assert len(set(tokenized.hashes())) == len(set(all_tokens))


def test_chunking_limits_size_without_splitting_texts():
    texts = ["a" * 900, None, "", "b" * 5000, "c"]
    chunks = [chunk for _, chunk in iter_text_chunks(pa.array(texts), 2000)]
    assert chunks == [["a" * 900, "", ""], ["b" * 5000], ["c"]]


@pytest.mark.parametrize("count", [10, 10**7, 10**12])
def test_similar_fingerprints_collide_in_some_table_at_any_scale(count):
    blocks = plan_blocks(4, count, 64)
    rng = np.random.default_rng(2)
    assert sum(blocks.masks) == 2**64 - 1
    for _ in range(300):
        diff_mask = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(
            all(not diff_mask & blocks.masks[b] for b in table)
            for table in blocks.tables
        )


def test_sigmoid_recovers_observed_rates_and_stays_finite_when_separable():
    scores = np.array([-1.0, 0.0, 1.0])
    sigmoid = fit_sigmoid(
        scores, np.array([1000, 5000, 9000]), np.array([9000, 5000, 1000])
    )
    assert sigmoid(scores) == pytest.approx([0.1, 0.5, 0.9], abs=1e-3)
    separable_sigmoid = fit_sigmoid(scores, np.array([0, 0, 8]), np.array([8, 0, 0]))
    assert separable_sigmoid(scores) == pytest.approx([0.1, 0.5, 0.9], abs=1e-3)


def test_only_small_tables_are_broadcast(spark):
    stored = store(spark.range(100))
    assert stored.count == 100 and stored.for_join is not stored.rows
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert stored.for_join is stored.rows


def test_only_skewed_groups_are_salted(spark):
    df = spark.range(900).withColumn("group", greatest("id", lit(800)))
    skewed_groups = find_skewed_groups(df, "group", lit(0.01))
    sizes_df = (
        salt_skewed_groups(df, skewed_groups, "id").groupBy("group", "slice").count()
    )
    assert tuple(
        sizes_df.agg(F.count("*"), F.max("count") < 130, F.sum("count")).first()
    ) == (
        99 + 9,
        True,
        900,
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), 40, ["id"], 5000) for n in (1, 7)
    ]
    assert samples[0].collect() == samples[1].collect() and samples[0].count() == 40
