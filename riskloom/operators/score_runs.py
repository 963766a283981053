"""Exact ROC-AUCs for rows with many scores each, without exploding to one Spark row per score.

Each task sorts a batch's scores and splits them at shared boundaries into sorted runs, each shuffled as one value.
Runs are then grouped by score range to count the pairs in each range where a positive outranks a negative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.operators.frames import task_count
from riskloom.operators.metrics import auc_of_ranges

RUN_SCHEMA = (
    "variant bigint, range_no bigint, label bigint, scores binary, copies binary"
)

# Approximate number of scores per range. A task holds one range in memory at a time.
RANGE_SCORES = 1_000_000

_RANGES_PER_TASK = 8


def build_score_runs(
    variant: int, scores: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's distinct scores and their counts, per label and range defined by the sorted `bounds`."""
    for label in (0, 1):
        unique_scores, score_counts = np.unique(
            scores[labels == label], return_counts=True
        )
        offsets = unique_scores.searchsorted(bounds)
        chunks = enumerate(
            zip(
                np.split(unique_scores, offsets),
                np.split(score_counts.astype(np.int32), offsets),
            )
        )
        runs = [
            (variant, i, label, values.tobytes(), counts.tobytes())
            for i, (values, counts) in chunks
            if len(values)
        ]
        if runs:
            yield pa.record_batch(
                list(map(list, zip(*runs))),
                ["variant", "range_no", "label", "scores", "copies"],
            )


def auc_from_runs(runs: DataFrame, num_variants: int, num_ranges: int) -> DataFrame:
    """Compute the `roc_auc` of each `variant` from all its `build_score_runs` output."""
    num_tasks = max(
        task_count(runs.sparkSession), num_variants * num_ranges // _RANGES_PER_TASK
    )
    range_counts_df = (
        runs.withColumn(
            "unit", (col("variant") * num_ranges + col("range_no")).cast("int")
        )
        .repartitionById(num_tasks, "unit")
        .groupBy("unit")
        .applyInArrow(
            _range_wins,
            "variant bigint, range_no bigint, wins double, positives bigint, negatives bigint",
        )
    )
    return auc_of_ranges(range_counts_df, ["variant"], "range_no")


def _range_wins(runs: pa.Table) -> pa.Table:
    def merge_runs(label: int) -> tuple[np.ndarray, np.ndarray]:
        subset = runs.filter(runs["label"].to_numpy() == label)
        scores = np.frombuffer(b"".join(subset["scores"].to_pylist()))
        order = scores.argsort()
        return scores[order], np.frombuffer(
            b"".join(subset["copies"].to_pylist()), np.int32
        )[order].astype(np.int64)

    (negative_scores, negatives), (positive_scores, positives) = merge_runs(
        0
    ), merge_runs(1)
    prefix_sums = np.append(0, negatives.cumsum())
    placements = (
        sum(
            prefix_sums[negative_scores.searchsorted(positive_scores, side)]
            for side in ("left", "right")
        )
        / 2
    )
    counts = {
        "wins": [placements @ positives],
        "positives": [positives.sum()],
        "negatives": [negatives.sum()],
    }
    return pa.table(
        {"variant": runs["variant"][:1], "range_no": runs["range_no"][:1], **counts}
    )
