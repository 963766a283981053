"""Evaluate a boosted ensemble after each boosting iteration."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, row_number

from riskloom.functions.arrays import to_matrix
from riskloom.models.trees import ROWS_PER_BATCH, TreeEnsemble, Trees
from riskloom.sources.scratch import materialize, materialize_as_parquet

_STAGE_SUMS_SCHEMA = "trees_used bigint, loss double, correct_rows bigint, rows bigint"


def staged_loss(booster: TreeEnsemble, prepared_df: DataFrame) -> DataFrame:
    """Compute `log_loss` and `correct_rows` on labelled rows for each value of `trees_used`, starting at 0.

    `is_best` marks the lowest loss, with ties going to fewer trees. A booster that can be broadcast takes one scan.
    A larger one takes two passes regardless of its shard count, and its nodes are never collected to the driver.
    """
    partial_sums = (_sums_in_one_scan if booster.is_one_part else _sums_by_shard)(
        booster, prepared_df.select("label", "features")
    )
    by_stage = partial_sums.groupBy(col("trees_used").cast("int").alias("trees_used"))
    totals = by_stage.agg(
        *(F.sum(name).alias(name) for name in ("loss", "correct_rows", "rows"))
    )
    loss_window = Window.partitionBy("rows").orderBy("loss", "trees_used")
    return totals.select(
        "trees_used",
        (col("loss") / col("rows")).alias("log_loss"),
        "correct_rows",
        (row_number().over(loss_window) == 1).alias("is_best"),
    )


def _sums_in_one_scan(booster: TreeEnsemble, rows: DataFrame) -> DataFrame:
    broadcast_trees = booster.whole
    base_margin_df = rows.withColumn("margin", lit(float(booster.intercept)))
    return base_margin_df.mapInArrow(
        lambda batches: _sums_by_stage(broadcast_trees.value, 0, batches),
        _STAGE_SUMS_SCHEMA,
    )


def _sums_by_shard(booster: TreeEnsemble, rows: DataFrame) -> DataFrame:
    """Compute each row's starting margin per shard in a first pass, then evaluate all shards in parallel."""

    def evaluate_shard(trees: Trees, tree_offset: int, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _sums_by_stage(trees, tree_offset, block.to_batches(ROWS_PER_BATCH))
        )

    rows = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    # Materialize as Parquet so that the two sides of the second pass share no column lineage.
    return booster.apply_shares(
        materialize_as_parquet(booster.with_share_margins(rows)),
        rows.count(),
        evaluate_shard,
        _STAGE_SUMS_SCHEMA,
    )


def _sums_by_stage(
    trees: Trees, tree_offset: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_positive = batch["label"].to_numpy() == 1
        margin = batch["margin"].to_numpy()
        stages = [] if tree_offset else [_stage_sums(0, margin, is_positive)]
        for trees_used, leaf_values in enumerate(
            trees.leaf_values(to_matrix(batch["features"])), tree_offset + 1
        ):
            margin = margin + leaf_values
            stages.append(_stage_sums(trees_used, margin, is_positive))
        yield pa.RecordBatch.from_pylist(stages)


def _stage_sums(trees_used: int, margin: np.ndarray, is_positive: np.ndarray) -> dict:
    wrong_class_margin = np.where(is_positive, -margin, margin)
    loss = np.maximum(wrong_class_margin, 0.0) + np.log1p(np.exp(-np.abs(margin)))
    with np.errstate(over="ignore"):
        is_correct = (1 / (1 + np.exp(-margin)) > 0.5) == is_positive
    return {
        "trees_used": trees_used,
        "loss": loss.sum(),
        "correct_rows": is_correct.sum(),
        "rows": len(margin),
    }
