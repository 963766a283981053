"""Ordinal encoding of text features.

A category's code is its zero-based rank among the feature's distinct values in code point order. Missing
values are treated as the regular category "nan". Categories not seen during fitting share one extra code.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
)

from riskloom.functions.columns import column
from riskloom.functions.values import as_text
from riskloom.operators.frames import explode_records
from riskloom.operators.joins import ROW_OVERHEAD_BYTES, lookup
from riskloom.operators.ordering import with_row_index
from riskloom.sources.scratch import materialize

# Vocabularies up to this size are inlined in the query as literals; larger ones are joined.
INLINE_BYTES = 2_048


@dataclass(frozen=True)
class Vocabulary:
    """A feature's known categories, stored inline in `texts` if small, otherwise in a dictionary table."""

    size: int
    texts: Sequence[str] | None = None
    table_bytes: int = 0

    @classmethod
    def listing(cls, categories: Sequence[str]) -> "Vocabulary":
        return cls(len(categories), list(categories))


@dataclass(frozen=True)
class TextEncoder:
    """A fitted ordinal encoder with one vocabulary per feature. Large vocabularies are stored in `dictionary`."""

    vocabularies: Mapping[str, Vocabulary]
    dictionary: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "TextEncoder":
        if not features:
            return cls({})
        counts_df = materialize(_count_categories(df, features))
        sizes = (
            counts_df.groupBy("feature")
            .agg(count("*"), F.sum(entry_bytes(col("text_value"))))
            .collect()
        )
        large_vocabularies = {
            name: Vocabulary(size, None, num_bytes)
            for name, size, num_bytes in sizes
            if num_bytes > INLINE_BYTES
        }
        is_large = col("feature").isin(list(large_vocabularies))
        inline_rows = (
            counts_df.filter(~is_large).select("feature", "text_value").collect()
        )
        vocabularies = {
            name: large_vocabularies.get(name)
            or Vocabulary.listing(
                sorted(text for feature, text in inline_rows if feature == name)
            )
            for name in features
        }
        return cls(
            vocabularies,
            (
                materialize(_with_codes(counts_df.filter(is_large)))
                if large_vocabularies
                else None
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each text feature with its bigint code."""
        joined_df, code_exprs = self.code_expressions(df)
        return joined_df.withColumns(code_exprs).select(*map(column, df.columns))

    def code_expressions(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` joined to the large vocabularies, and each feature's code expression for that result."""
        joined_df, code_exprs = df, {}
        for name, vocabulary in self.vocabularies.items():
            text = as_text(column(name))
            if vocabulary.texts is not None:
                code_exprs[name] = _lookup_code(text, vocabulary.texts)
                continue
            code_col = f"_code_{len(code_exprs)}"
            entries_df = self.dictionary.filter(col("feature") == name)
            joined_df = lookup(
                joined_df.withColumn("_text", text),
                entries_df.select(
                    col("text_value").alias("_text"), col("code").alias(code_col)
                ),
                ["_text"],
                "left",
                table_bytes=vocabulary.table_bytes,
                key_source=df.select(text.alias("_text")),
            )
            code_exprs[name] = coalesce(code_col, lit(vocabulary.size))
        return joined_df, code_exprs


def entry_bytes(text: Column) -> Column:
    """Estimate the size of a vocabulary entry in bytes, including row overhead."""
    return coalesce(octet_length(text), lit(0)) + ROW_OVERHEAD_BYTES


def dictionaries(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct values of each feature with their `code` and `row_count`."""
    return _with_codes(_count_categories(df, features))


def _count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    unpivot_expr = explode_records(
        {"feature": name, "text_value": as_text(column(name))} for name in features
    )
    return (
        df.select(unpivot_expr)
        .groupBy("feature", "text_value")
        .agg(count("*").alias("row_count"))
    )


def _with_codes(counts_df: DataFrame) -> DataFrame:
    ranked_df = with_row_index(counts_df, ["feature"], "text_value", "code")
    return ranked_df.select("feature", "code", "text_value", "row_count")


def _lookup_code(text: Column, categories: Sequence[str]) -> Column:
    # array_position is 1-based and returns 0 for unseen values, which wraps around to len(categories).
    position = array_position(lit(list(categories)).cast("array<string>"), text)
    return pmod(position - 1, lit(len(categories) + 1))
