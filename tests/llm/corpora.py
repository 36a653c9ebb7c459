"""Small corpora for tests. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id document key host node label covered fields their_key their_value repeats row count rank "
    "leaks draw a.b"
).split()


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate random words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnprst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with new ones."""
    words = text.split(" ")
    return " ".join(
        f"new{tag}x{index}" if index in positions else word
        for index, word in enumerate(words)
    )


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_literal_df(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(df: DataFrame, exclude: str = "") -> bool:
    return all(
        row[name] == "mine"
        for row in df.collect()
        for name in CONFLICTING_COLUMNS
        if name != exclude
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, generate_text("no id")),
    (None, None),
    (4, generate_text("twice")),
    (4, generate_text("twice")),
    (5, generate_text("one of two")),
    (5, generate_text("two of two")),
    (6, generate_text("long", 150_000)),
    (7, "x" * 20_000),
    (8, "Ünï 漢字 😀 İstanbul e\u0301 \x00 ſ"),
]
