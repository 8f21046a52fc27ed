from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from pitwall.llm import queries
from pitwall.llm.secret_scan import (
    CHARACTER_CLASSES,
    PATTERN_KINDS,
    scan_secrets,
    iter_window_entropies,
)
from tests.llm.corpus import (
    documents,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_archive_rows

# All keys and passwords in this file are synthetic test data.
HEX_KEY = "9f3a61c07be5d2484c1a0e7f"
MIXED_KEY = "q7Xw2LpZ9vKd4RtB8mYc3NhG"


def reference_regex_scan(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment_pattern}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **scan_options) -> list[list[tuple]]:
    rows = (
        scan_secrets(documents(spark, *enumerate(texts)), **scan_options)
        .sort("doc_id")
        .collect()
    )
    return [[tuple(span)[:3] for span in row.secrets] for row in rows]


def test_sliding_entropy_matches_per_window_recomputation():
    text = bytes(random.Random(1).choices(b"aaabbcdefg01", k=300))
    window_counts = (Counter(text[start : start + 20]).values() for start in range(281))
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
    ]
    assert list(iter_window_entropies(text, 20)) == pytest.approx(expected)


def test_pattern_findings_match_reference_regex_scan(spark):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "\n",
        "AKIA",
        "abc",
    ]
    parts += ["0123456789AB", "0a1b2c3d4e5f", "token="]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    actual = [
        [s for s in spans if s[0] in PATTERN_KINDS]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [reference_regex_scan(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_detects_full_span_of_random_keys_in_every_character_class(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=32))
        for char_class in CHARACTER_CLASSES * 100
    ]
    actual = collect_secret_spans(spark, [f"née {key}." for key in keys])
    assert sum(any(span[1:] == (4, 36) for span in spans) for spans in actual) >= 294


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    ((kind, start, end),) = collect_secret_spans(
        spark, ["x" * 100 + MIXED_KEY + "x" * 100]
    )[0]
    assert kind == "entropy_base64" and 90 <= start <= 100 and 124 <= end <= 134


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "123e4567-e89b-42d3-a456-426614174f0c",
        "AbstractQuickJumpingFoxFactory",
        "docs/v2/quick-brown_foxes/jumping",
        "Zwoelfboxkaempferjagdquartett",
        "8316107434564129057382",
        generate_text(1, 300, "west"),
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)
    assert all(collect_secret_spans(spark, benign_texts[:5], allow_list=()))
    assert collect_secret_spans(spark, [HEX_KEY, MIXED_KEY], allow_list=[".*"]) == [
        [("hex", 0, 24)],
        [],
    ]


def test_handles_edge_case_rows(spark):
    long_prefix = "é " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, HEX_KEY),
        (3, long_prefix + MIXED_KEY),
        (3, long_prefix + MIXED_KEY),
    ]
    docs = with_conflicting_columns(documents(spark, *rows), "secrets")
    actual = scan_secrets(docs).drop("text").sort("doc_id").collect()
    overlapping_spans = [("hex", 0, 24), ("entropy_hex", 0, 24)]
    trailing_spans = [("entropy_base64", len(long_prefix), len(long_prefix) + 24)]
    spans = [[tuple(span)[:3] for span in row.secrets] for row in actual]
    assert spans == [overlapping_spans, [], [], trailing_spans, trailing_spans]
    assert all(map(kept_clashes, actual)) and scan_secrets(docs.limit(0)).isEmpty()


def test_secret_scan_query_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_archive_rows(sample_dir, "documents")
    }
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_regex_scan(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
