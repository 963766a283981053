"""Running sums and ranks within groups of any size.

A standard window function processes each group in a single task. These operators first range-partition rows
into similarly sized slices, so a large group spans many tasks and only its per-slice totals are combined.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from riskloom.functions.hashing import seeded_uniform
from riskloom.operators.frames import task_count
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Approximate limit on the rows a task sorts or aggregates, regardless of the session's shuffle partition count.
ROWS_PER_TASK = 500_000

_SAMPLE_PER_SLICE = 50


def bounded_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a shuffle task count that respects `ROWS_PER_TASK`, or None if all rows fit in one task."""
    return (
        max(task_count(spark), math.ceil(row_count / ROWS_PER_TASK))
        if row_count > ROWS_PER_TASK
        else None
    )


def sum_by_key(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], row_count: int
) -> DataFrame:
    """Compute additive aggregates over potentially high-cardinality `keys` with a bounded task size.

    A standard aggregation first builds a hash table of all keys in each input partition. For a large `row_count`,
    rows are therefore repartitioned first, salted with their input partition ID to spread each key across tasks.
    """
    if not (num_tasks := bounded_task_count(df.sparkSession, row_count)):
        return df.groupBy(*keys).agg(*agg_exprs)
    salted_df = df.withColumn("_origin", spark_partition_id()).repartition(
        num_tasks, *keys, "_origin"
    )
    partial_df = salted_df.groupBy(*keys, "_origin").agg(*agg_exprs).drop("_origin")
    total_exprs = (F.sum(name).alias(name) for name in partial_df.columns[len(keys) :])
    return partial_df.repartition(num_tasks, *keys).groupBy(*keys).agg(*total_exprs)


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, descending: bool = False
) -> DataFrame:
    """Materialize `df` and add `SLICE_COLUMN`, which is non-decreasing in each group's sort order.

    Rows must be unique on `keys` and `order_by`. Slices are assigned by binary search over sampled
    boundaries, so rows are shuffled only once, by a later window over `SLICE_COLUMN`.
    """
    return slice_and_repartition(df, keys, order_by, descending)[0]


def slice_and_repartition(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, descending: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the `assign_slices` result and a version for windowing, with one partition per slice if large."""
    df = materialize(df)
    sort_key = struct(*keys, order_by)
    row_count = df.count()
    num_tasks = bounded_task_count(df.sparkSession, row_count)
    num_slices = num_tasks or task_count(df.sparkSession)
    sample_df = df.filter(
        seeded_uniform(SEED, "slices", sort_key) * row_count
        < _SAMPLE_PER_SLICE * num_slices
    )
    stride = ceil(size("keys") / num_slices)
    keys_df = sample_df.agg(sort_array(collect_list(sort_key)).alias("keys"))
    boundaries = materialize(
        keys_df.select(F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0)))
    ).scalar()
    df = df.withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range((num_slices - 1).bit_length())):
        in_upper_half = get(boundaries, col(SLICE_COLUMN) + (2**bit - 1)) <= sort_key
        df = df.withColumn(
            SLICE_COLUMN, col(SLICE_COLUMN) + when(in_upper_half, 2**bit).otherwise(0)
        )
    df = df.withColumn(SLICE_COLUMN, -col(SLICE_COLUMN)) if descending else df
    return df, df.repartitionById(num_tasks, SLICE_COLUMN) if num_tasks else df


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Sum `value_col` over the preceding rows in the window, returning 0 for the first row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(running_window) - col(value_col)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add `<name>_before` and `<name>_total` for each integer column in `value_cols`.

    `<name>_before` is the group's exclusive running sum by `order_by`, and `<name>_total` is the group total.
    `order_by` must be unique within each group; aggregate ties first.
    """
    df, partitioned_df = slice_and_repartition(df, keys, order_by, descending)
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(
        desc(order_by) if descending else order_by
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_exprs = {}
    for name in value_cols:
        total_exprs[f"{name}_before"] = sum_before(name, slice_window) + coalesce(
            f"_{name}_earlier", lit(0)
        )
        total_exprs[f"{name}_total"] = coalesce(
            f"_{name}_overall", F.sum(name).over(full_slice_window)
        )
    # Safe to broadcast: only a slice's first and last groups can span slices, giving at most two rows per slice.
    offsets_df = broadcast(_compute_slice_offsets(df, keys, value_cols))
    return (
        partitioned_df.join(
            offsets_df, struct(SLICE_COLUMN, *keys) == col("_piece"), "left"
        )
        .withColumns(total_exprs)
        .select(*(name for name in df.columns if name != SLICE_COLUMN), *total_exprs)
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, output_col: str
) -> DataFrame:
    """Add a zero-based row index per group, sorted by `order_by`, which must be unique within the group."""
    indexed_df = running_totals(df.withColumn("_row", lit(1)), keys, order_by, ["_row"])
    return indexed_df.withColumnRenamed("_row_before", output_col).drop(
        "_row", "_row_total"
    )


def _compute_slice_offsets(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the sums over preceding slices and the group totals for each slice of a multi-slice group."""
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(SLICE_COLUMN, *keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            struct(SLICE_COLUMN, *keys).alias("_piece"),
            count("*").over(full_group_window).alias("_pieces"),
            *(
                sum_before(name, group_window).alias(f"_{name}_earlier")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_group_window).alias(f"_{name}_overall")
                for name in value_cols
            ),
        )
        .filter(col("_pieces") > 1)
    )
