"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

# Synthetic test languages: each builds its words from its own set of syllables.
SYLLABLES = {
    "north": "ka ri to mu sen ha no ki ra yo shi ne".split(),
    "south": "bla cor ven tio que lla os mar des ción ur pe".split(),
    "west": "th ing er ough wh st ly ea ck and ed ow".split(),
    "east": "жи ва ло ст ны ко пр ем да зу ще ть".split(),
}

# Column names that the operators use or add, for testing that name collisions are handled.
CONFLICTING_COLUMNS = """digest _digest _doc_id key _key line lines _lines fingerprint count bucket slice row
    component component_id _fields _repeats _lane _order _before pool bag toxic odd.name""".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate one line of random words."""
    rng = random.Random(f"{language} {seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"zz{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def documents(spark, *rows: tuple) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", *rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as the value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def kept_clashes(row) -> bool:
    """Return whether all ``CONFLICTING_COLUMNS`` from ``with_conflicting_columns`` are unchanged."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a in labels:
        for b in labels:
            if labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels.update(
                    {node: low for node, label in labels.items() if label == high}
                )
    return labels
