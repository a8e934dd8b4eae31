"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import make_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row row_key size score kept failures spans tree node group bucket shard lot place start epoch trains toxic
    masked measured total length notices leads _block _amount host n_words""".split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic synthetic text with sentence and line breaks."""
    rng = random.Random(str(seed))
    syllables = ["ba", "do", "fi", "gu", "ke", "lo", "mé", "nu", "pa", "ro"]
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, special characters, duplicates and a very long text."""
    return [
        (-1, None, "odd"),
        (-2, "", None),
        (-3, " \t\r\n\x0b\x0c", "odd"),
        (-4, "one", None),
        (-5, "No break here 😀 ÉCOLE \x00 a\x1cb\r\n\r\nend\n", "odd"),
        (-6, generate_text("twice", 80), "odd"),
        (-6, generate_text("twice", 80), "odd"),
        (-6, generate_text("same id", 70), "odd"),
        (None, generate_text("no id", 60), "odd"),
        (None, None, None),
        (-(2**62), generate_text("long", 40_000), "odd"),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, adding extra columns to expose name collisions."""
    documents_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    return documents_df.withColumns(
        {"n_chars": length("text").cast("bigint")}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def assert_no_python_workers(plan: str) -> None:
    """Assert that the query plan has no operators that require a Python worker."""
    assert not re.search("Python|Pandas|InArrow", plan)
