"""Synthetic data and helpers for the text operator tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.frames import create_small_df
from tests.helpers import get_executed_plan

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces \n and\ttabs\r\n",
    "no\u00a0break\u2028line\x1cfile\x85next\x00null",
    "\u2581marks\u2581 \u2581\u2581 \ufeff \ufffd",
    "😀 𝒳 漢字かな e\u0301 İstanbul ΟΔΟΣ ﬁ",
    "<s></s><unk><0x41> <|endoftext|> [INST] \\ \\\\",
    "12345 !!! ... ---",
)

_PYTHON_PLAN_MARKERS = ("Python", "Pandas", "Arrow")


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, records, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add string columns named after operators' internal columns and `extra_cols`, to test for name collisions."""
    internal_cols = ("row", "_salt", "_key_hash", "count", "start", "a.b `c`")
    return df.withColumns(
        {
            name: lit("kept")
            for name in (*internal_cols, *extra_cols)
            if name not in df.columns
        }
    )


def generate_words(rng: Random, count: int, vocabulary: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: Random, words: list[str], num_replacements: int
) -> list[str]:
    replaced_indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        generate_words(rng, 1)[0] if i in replaced_indices else word
        for i, word in enumerate(words)
    ]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(marker in get_executed_plan(df) for marker in _PYTHON_PLAN_MARKERS)
