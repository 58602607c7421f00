"""Documents that are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.operators.frames import create_local_frame

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "begin block bucket component_id copies count digest document fingerprint host identity ids kept language "
    "length name offset path payload piece position rank repeat root row rule score size start threshold value words"
).split()


def generate_text(seed: int, word_count: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(word_count))


LONG_TEXT = generate_text(0, 70_000)

# Covers nulls in every column, empty and very long texts, duplicate texts, rows and ids, and min/max 64-bit ids.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "one", "de", "b"),
    (5, "Two  WORDS", "de", "b"),
    (6, "Straße É\u00a0é 👍 漢字\u2003x \x00 <|endoftext|> it's\n\n  done ", "fr", "é"),
    (7, LONG_TEXT, "en", "c"),
    (8, LONG_TEXT, "en", "c"),
    (9, LONG_TEXT[:-1] + "!", "en", "c"),
    *[(10, generate_text(1, 50), "en", "a")] * 2,
    (11, generate_text(2, 50), "en", None),
    (11, generate_text(3, 60), "en", None),
    (None, generate_text(4, 30), None, None),
    (None, None, None, None),
    (-(2**63), generate_text(1, 50), "en", ""),
    (2**63 - 1, generate_text(5, 900), "en", "~"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls and adding all conflicting columns."""
    return with_conflicting_columns(
        create_local_frame(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_without_conflicting_columns(documents: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the collected rows without them."""
    assert documents.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    rows = documents.collect()
    assert all(set(row[4:]) == {"mine"} for row in rows)
    return [row[:4] for row in rows]
