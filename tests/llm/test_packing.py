from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import queries
from pitwall.llm.bin_packing import best_fit_decreasing, pack, reduce_by_dominance
from pitwall.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    build_packing_manifest,
)
from pitwall.llm.tokens import Encoder
from tests.llm.corpus import (
    documents,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_archive_rows, create_df


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def brute_force_min_bins(sizes: list[int], capacity: int, loads: tuple = ()) -> int:
    if not sizes:
        return len(loads)
    choices = {
        tuple(sorted((*loads[:n], load + sizes[-1], *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
        if load + sizes[-1] <= capacity
    }
    return min(brute_force_min_bins(sizes[:-1], capacity, choice) for choice in choices)


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    counts = np.bincount(np.array(sizes, int), minlength=31)
    fixed_bins, remaining_counts = reduce_by_dominance(counts)
    remaining_sizes = np.repeat(np.arange(31), remaining_counts).tolist()
    assert len(fixed_bins) + brute_force_min_bins(
        remaining_sizes, 30
    ) == brute_force_min_bins(sorted(sizes), 30)
    bins = pack(counts)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(bin_items) <= 30 for bin_items in bins
    )


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    sizes = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    assert reduce_by_dominance(np.bincount(sizes, minlength=101))[0] == [[99], [94, 6]]
    assert reduce_by_dominance(np.bincount([40, 30, 25, 25], minlength=101))[0][0] == [
        40,
        30,
        25,
    ]


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.bincount([14, 9, 8, 3], minlength=21)) == [
        [14],
        [9, 8, 3],
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    parts = [
        *"aAsSΣİé́'.,!×÷<=≠̸12 \t\n\v\x1c\x85\xa0\0😀漢",
        "<|endoftext|>",
        "'ll",
        "The",
        "  ",
    ]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1, max_size=4)
    )
    def assert_encodings_match(texts):
        assert encoder(texts) == [encode_token_bytes(tokenizer, text) for text in texts]

    assert_encodings_match()


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "a " * 63), (4, "a " * 64)]
    rows += [(5, generate_text(1, 9000)), *[(6, "repeated row")] * 300]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, *rows)), tokenizer_file(), 64, 1
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 64, pool_pieces=50
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(packed_rows, 64) == len(sequences) and all(
        map(kept_clashes, packed_rows)
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    restored = {}
    expected = {}
    for row in sorted(packed_rows, key=lambda row: row.start):
        token_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        restored[row.doc_id] = restored.get(row.doc_id, b"") + token_bytes
    for doc_id, text in rows:
        expected[doc_id] = expected.get(doc_id, b"") + encode_token_bytes(
            tokenizer, text, 1
        )
    assert restored == expected
    assert sorted(
        (row.doc_id, row.length) for row in packed_rows if row.doc_id in (3, 4)
    ) == [
        (3, 64),
        (4, 1),
        (4, 64),
    ]


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 64"):
        pack_pieces(
            create_df(spark, "doc_id bigint, piece int, length bigint", (1, 0, length)),
            64,
        )


def test_handles_empty_input(spark):
    assert build_packing_manifest(documents(spark)).isEmpty()


def test_sequence_packing_query_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc in read_archive_rows(sample_dir, "documents"):
        token_bytes = encode_token_bytes(tokenizer, doc["text"], 1)
        for piece, start in enumerate(range(0, len(token_bytes) // 4, 4096)):
            piece_bytes = token_bytes[4 * start : 4 * (start + 4096)]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_bytes) // 4,
                    zlib.crc32(piece_bytes),
                )
            )
    rows = queries.sequence_packing(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )
