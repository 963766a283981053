"""Counts that tell prose from junk, as built-in expressions over one row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.columns import let, null_to_empty, split_words

REPEAT_WINDOW = 8


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over the whole text; all 0 for null.

    `n_words`, and `word_chars` in them. `n_symbols`: characters of `#*$%&|<>`. `n_capitals`: upper-case
    letters. `n_lines`: lines with a word, of which `n_dup_lines` equal an earlier one. `n_repeat_words`:
    words in a window of `REPEAT_WINDOW` that occurs twice or more, its first occurrence included.
    """
    text = null_to_empty(text)
    worded_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: counted(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together. It is skipped where their hashes already show that none are equal."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def window_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def repeated_starts(windows: Column) -> Column:
        def equals_neighbor(window: Column, at: Column) -> Column:
            return (window.words == get(windows, at - 1).words) | (
                window.words == get(windows, at + 1).words
            )

        return sort_array(F.filter(windows, equals_neighbor)["start"])

    def covered(found: Column) -> Column:
        own_words = transform(
            found,
            lambda start, at: least(get(found, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(own_words, lit(0), lambda total, count: total + count)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(sort_array(transform(starts, window_at)), repeated_starts), covered)
        )
    )
