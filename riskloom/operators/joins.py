"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom.functions.columns import column
from riskloom.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 48
ROWS_PER_SALT = 1_000_000

# Pass as `table_bytes` to skip size estimation for a table that scales with the left side of the join.
LARGE_SIZE_BYTES = 2**63

# Hot keys are broadcast. Above this limit, the rows per salt are increased to keep the list small.
MAX_HOT_KEYS = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    key_source: DataFrame | None = None,
    counted_in: str | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join `rows` to a lookup `table` with unique join keys, using an "inner" or "left" join.

    The table is scanned first to estimate its size, so it should be materialized. A small table is
    broadcast. Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.

    Args:
        table_bytes: A known upper bound on the table's size, used to skip size estimation.
        key_source: A DataFrame with the join keys of `rows` that is cheaper to count than `rows` itself.
        counted_in: A column of `table` with the precomputed count of `rows` for each key.
        strategy: The join hint for a shuffle join, "merge" or "shuffle_hash".
    """
    if (measure(table) if table_bytes is None else table_bytes) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), list(keys), how)
    key_hash = xxhash64(*map(column, keys))
    if counted_in:
        key_counts_df = (
            table.filter(column(counted_in) > ROWS_PER_SALT)
            .groupBy(key_hash)
            .sum(counted_in)
        )
    else:
        key_counts_df = (
            (rows if key_source is None else key_source).groupBy(key_hash).count()
        )
    hot_keys_df = _find_hot_keys(key_counts_df.toDF("_key_hash", "_rows"))
    if hot_keys_df is None:
        return rows.join(table.hint(strategy), list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(broadcast(hot_keys_df), key_hash == col("_key_hash"), "left")
        return df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # Salting by input partition ID also distributes exact duplicate rows.
    salted_df = add_salt(rows, pmod(spark_partition_id(), num_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def measure(table: DataFrame) -> int:
    """Estimate the table's in-memory size in bytes."""
    column_sizes = (
        _estimate_value_bytes(column(field.name), field.dataType)
        for field in table.schema
    )
    return table.agg(F.sum(sum(column_sizes, lit(ROW_OVERHEAD_BYTES)))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return 16 + coalesce(element_bytes, lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(16),
        )
    return lit(8)


def _find_hot_keys(counts: DataFrame) -> DataFrame | None:
    """Return the hash and salt count of each key with too many rows for one task, or None if there are none."""
    hot_keys_df = materialize(counts.filter(col("_rows") > ROWS_PER_SALT))
    num_keys, num_rows = hot_keys_df.agg(count("*"), F.sum("_rows")).first()
    if not num_keys:
        return None
    rows_per_salt = (
        ROWS_PER_SALT
        if num_keys <= MAX_HOT_KEYS
        else math.ceil(num_rows / MAX_HOT_KEYS)
    )
    num_salts = ceil(col("_rows") / rows_per_salt)
    return hot_keys_df.filter(num_salts > 1).select(
        "_key_hash", num_salts.alias("_salts")
    )
