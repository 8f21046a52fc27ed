"""Detect credentials in text using known patterns and sliding-window Shannon entropy."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.tasks import per_text


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with its ``window`` size and ``min_entropy`` threshold in bits."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


# About 99% of random windows from each character class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.85),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.35),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.6
    ),
)

# High-entropy false positives. A pattern must match the whole candidate to suppress it.
ALLOW_LIST = (
    r"[0-9_+/-]+",  # numbers and dates
    r"[A-Z_+/-]+",  # uppercase words and constants
    r"(?:[A-Z]?[a-z]{2,}+|[_+/-]++(?:[a-zA-Z](?![a-zA-Z]))?+[0-9]*+)++[0-9]*+",  # names, paths
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?i:.*(?:example|placeholder|changeme|abcdefghij|0123456789).*)",  # placeholders
)

PATTERN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
_ASSIGNMENT_KEYWORDS = (b"passw", b"secret", b"token", b"key")
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{16,}")
_MIN_HEX_KEY_LENGTH = 24

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, entropy: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "entropy": pa.float64(),
    }
)

Span = tuple[str, int, int, float | None]


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan ``text`` and add ``secrets``: each finding's ``kind``, ``start``, ``end``, ``entropy``.

    Offsets are in code points and ends are exclusive. Findings are sorted by start, then by kind:
    first ``PATTERN_KINDS``, then ``char_classes``. Findings of different kinds may overlap.

    A pattern finding spans the whole match, has null entropy, and is never suppressed. An entropy
    finding spans the windows that reach their class's threshold and reports their maximum entropy;
    it is suppressed if ``allow_list`` matches the enclosing candidate string.

    Rows of any length are scanned independently and without a shuffle, so duplicate rows get the
    same results and an empty table stays empty. A null or empty text has no findings. Other columns
    pass through, including nulls; an existing ``secrets`` column is replaced.
    """
    scanner = _SecretScanner(char_classes, allow_list)

    def scan_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts], pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn("secrets", per_text(scan_batch, "text", _SPANS_SCHEMA))


def iter_window_entropies(characters: bytes, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating counts incrementally."""
    terms = [
        count * math.log2(max(count, 1)) / window_size
        for count in range(window_size + 1)
    ]
    counts = [0] * 256
    entropy = math.log2(window_size)
    for position, incoming in enumerate(characters):
        if position >= window_size:
            outgoing = characters[position - window_size]
            counts[outgoing] -= 1
            entropy += terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        counts[incoming] += 1
        entropy -= terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window_size - 1:
            yield entropy


class _AlphabetRunFinder:
    """Finds maximal runs of an alphabet's characters by a literal search in a masked copy."""

    def __init__(self, alphabet: str, min_length: int) -> None:
        self._mask = bytes(
            ord("x" if chr(code) in alphabet else " ") for code in range(256)
        )
        self._run = re.compile(b"x" * min_length + b"x*")

    def within(self, text: bytes) -> Iterator[tuple[int, int]]:
        return (
            match.span() for match in self._run.finditer(text.translate(self._mask))
        )


class _SecretScanner:
    def __init__(
        self, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
    ) -> None:
        self._classes = [
            (char_class, _AlphabetRunFinder(char_class.alphabet, char_class.window))
            for char_class in char_classes
        ]
        min_window = min((char_class.window for char_class in char_classes), default=1)
        self._candidates = _AlphabetRunFinder(
            "".join(char_class.alphabet for char_class in char_classes), min_window
        )
        self._hex_keys = _AlphabetRunFinder("0123456789abcdef", _MIN_HEX_KEY_LENGTH)
        self._allowed = [re.compile(pattern.encode()) for pattern in allow_list]
        self._order = [
            *PATTERN_KINDS,
            *(char_class.kind for char_class in char_classes),
        ]

    def spans(self, text: str) -> list[Span]:
        ascii_text = text.encode(
            "ascii", "replace"
        )  # One byte per code point preserves offsets.
        findings = [*self._by_pattern(ascii_text), *self._by_entropy(ascii_text)]
        return sorted(findings, key=lambda span: (span[1], self._order.index(span[0])))

    def _by_pattern(self, text: bytes) -> Iterator[Span]:
        lower_text = text.lower()
        if any(keyword in lower_text for keyword in _ASSIGNMENT_KEYWORDS):
            for match in _ASSIGNMENT_PATTERN.finditer(lower_text):
                if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                    yield "assign", *match.span(), None
        for match in _ACCESS_KEY_PATTERN.finditer(text):
            yield "access", *match.span(), None
        for start, end in self._hex_keys.within(text):
            yield "hex", start, end, None

    def _by_entropy(self, text: bytes) -> Iterator[Span]:
        for candidate_start, candidate_end in self._candidates.within(text):
            candidate = text[candidate_start:candidate_end]
            if any(pattern.fullmatch(candidate) for pattern in self._allowed):
                continue
            seen_spans = set()
            for char_class, run_finder in self._classes:
                for run_start, run_end in run_finder.within(candidate):
                    for start, end, entropy in _find_high_entropy_spans(
                        candidate[run_start:run_end], char_class
                    ):
                        span = (
                            candidate_start + run_start + start,
                            candidate_start + run_start + end,
                        )
                        if span not in seen_spans:
                            seen_spans.add(span)
                            yield char_class.kind, *span, entropy


def _find_high_entropy_spans(run: bytes, char_class: CharacterClass) -> list[list]:
    """Merge overlapping high-entropy windows, including a prefix or suffix too short to score."""
    spans: list[list] = []
    for start, entropy in enumerate(iter_window_entropies(run, char_class.window)):
        if entropy < char_class.min_entropy:
            continue
        end = (
            start + char_class.window
            if start + 2 * char_class.window <= len(run)
            else len(run)
        )
        if spans and start <= spans[-1][1]:
            spans[-1][1:] = end, max(entropy, spans[-1][2])
        else:
            spans.append([start if start >= char_class.window else 0, end, entropy])
    return spans
