"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from riskloom.functions.columns import column

# Language code for text whose language is missing or unknown.
UNDETERMINED = "und"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride at each step keeps the cost at O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def pack_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols`, avoiding name collisions."""
    row_struct = struct(*map(column, rows.columns)).alias("row")
    return rows.select(
        row_struct, *(value.alias(name) for name, value in temp_cols.items())
    )


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `pack_row` and add `result_cols`, replacing columns of the same name."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            original_cols
            | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )
