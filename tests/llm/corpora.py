"""Small synthetic corpora for the tests."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO",
    "one two",
    "a\x0bb\x0cc\rd e f",
    "Ünïcode Ж 漢字 👩‍👩‍👧 é \x00 end",
    "x" * 5000,
    "la " * 300,
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "node",
    "label",
    "bucket",
    "count",
    "row",
    "key",
    "digest",
    "row_hash",
    "text_hash",
    "host",
    "place",
]


def generate_text(rng: Random, num_words: int, vocabulary: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randrange(1, 3)
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to the given and edge-case texts, then add a duplicate row, a reused id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], 1))
    return [*rows, rows[0], (2, "another text under the same id"), (None, texts[2])]


def documents(spark, rows):
    """Create a multi-partition DataFrame of (doc_id, text) rows, plus columns with conflicting names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return (
        create_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )
