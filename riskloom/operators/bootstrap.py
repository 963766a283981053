"""Percentile confidence intervals for leaderboard metrics, using a bootstrap stratified by label.

Resamples are never materialized as rows. Confusion counts come from two binomial draws. For ROC-AUC,
each group's sorted scores are split into blocks: draws are first allocated across the blocks, then each
block is resampled in its own task. Together, the two stages are exactly equivalent to uniform sampling.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, sqrt
from pyspark.sql.types import StructType

from riskloom.functions.arrays import split_into_chunks, to_list_array, to_matrix
from riskloom.functions.hashing import seeded_hash
from riskloom.operators.frames import task_count
from riskloom.operators.metrics import counts_by_score
from riskloom.operators.ordering import running_totals
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize_as_parquet

_LABEL_COUNT_COLUMNS = ("positives", "negatives")
_SUM_COLUMNS = (*_LABEL_COUNT_COLUMNS, "tp", "tn")
_INTERVAL_SCHEMA = "metric string, positives bigint, negatives bigint, estimate double, lower_bound double, upper_bound double"

# Number of resampled counts held in memory at a time for each block.
_CELLS_PER_BATCH = 1_000_000


def metric_intervals(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    level: float = 0.95,
    resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per group and `metric`, with label counts, `estimate`, `lower_bound` and `upper_bound`.

    Each resample is drawn with replacement and preserves the group's label counts. Groups missing either
    label are omitted. A group's bounds depend only on the seed, the group key and the group's own rows.
    """
    if not 0 < level < 1 or resamples < 1:
        raise ValueError(
            "An interval needs a level between 0 and 1, and at least one resample"
        )
    block_keys = [*group_cols, "block"]
    num_tasks = task_count(scored_df.sparkSession)
    scores_df = materialize_as_parquet(
        _assign_score_blocks(scored_df, group_cols, resamples).select(
            *block_keys, "score", *_SUM_COLUMNS
        )
    )
    blocks_df = scores_df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    blocks_df = blocks_df.withColumn(
        "seed", seeded_hash(seed, "bootstrap", *block_keys)
    )

    allocations_df = blocks_df.groupBy(*group_cols).applyInArrow(
        lambda blocks: _allocate_draws(blocks, resamples),
        _extend_schema(
            blocks_df, "drawn_positives array<bigint>, drawn_negatives array<bigint>"
        ),
    )
    block_scores_df = scores_df.select(*block_keys, "score", *_LABEL_COUNT_COLUMNS)
    left, right = (
        df.repartition(num_tasks, *block_keys).groupBy(*block_keys)
        for df in (allocations_df, block_scores_df)
    )
    resampled_df = left.cogroup(right).applyInArrow(
        _resample_block,
        _extend_schema(allocations_df, "wins double, drawn_wins array<double>"),
    )
    return resampled_df.groupBy(*group_cols).applyInArrow(
        lambda blocks: _compute_group_intervals(blocks, group_cols, level),
        _extend_schema(blocks_df.select(*group_cols), _INTERVAL_SCHEMA),
    )


def _assign_score_blocks(
    scored_df: DataFrame, group_cols: Sequence[str], resamples: int
) -> DataFrame:
    """Aggregate counts per distinct score and assign each score a `block` number.

    One task holds a block's scores, while another holds a count per resample for every block in a group.
    The square-root block size balances the two: about 30 million values each for a trillion distinct scores.
    """
    score_counts_df = counts_by_score(scored_df, group_cols).withColumn(
        "scores", lit(1)
    )
    ranked_df = running_totals(score_counts_df, group_cols, "score", ["scores"])
    block_size = ceil(sqrt(col("scores_total") * resamples))
    return ranked_df.withColumn("block", floor(col("scores_before") / block_size))


def _allocate_draws(blocks: pa.Table, resamples: int) -> pa.Table:
    """Append the number of rows to draw from each of a group's blocks, per label and resample."""
    blocks = blocks.sort_by("block")
    rng = _make_rng(blocks, "deal")
    for label in _LABEL_COUNT_COLUMNS:
        counts = blocks[label].to_numpy()
        allocations = _resample_counts(rng, counts, np.full(resamples, counts.sum()))
        blocks = blocks.append_column(f"drawn_{label}", to_list_array(allocations.T))
    return blocks


def _resample_block(block: pa.Table, scores: pa.Table) -> pa.Table:
    """Append the observed and resampled within-block concordant pair counts to the single-row `block` table."""
    scores, rng = scores.sort_by("score"), _make_rng(block, "draw")
    positives, negatives = _merge_runs(
        *(scores[label].to_numpy() for label in _LABEL_COUNT_COLUMNS)
    )
    allocations = np.column_stack(
        [to_matrix(block[f"drawn_{label}"])[0] for label in _LABEL_COUNT_COLUMNS]
    )
    pair_counts = [
        _count_concordant_pairs(
            _resample_counts(rng, positives, batch[:, 0]),
            _resample_counts(rng, negatives, batch[:, 1]),
        )
        for batch in split_into_chunks(allocations, _CELLS_PER_BATCH // len(positives))
    ]
    block = block.append_column(
        "wins", pa.array([_count_concordant_pairs(positives, negatives)])
    )
    return block.append_column(
        "drawn_wins", to_list_array(np.concatenate(pair_counts)[None])
    )


def _compute_group_intervals(
    blocks: pa.Table, group_cols: Sequence[str], level: float
) -> pa.Table:
    """Compute one group's intervals. In the arrays below, index 0 is the observed sample and the rest are resamples."""
    blocks = blocks.sort_by("block")
    rng = _make_rng(blocks, "confusion")
    positives, negatives, tp, tn = (
        int(blocks[name].to_numpy().sum()) for name in _SUM_COLUMNS
    )
    if not positives or not negatives:
        return pa.table({})
    tp = np.append(
        tp, rng.binomial(positives, tp / positives, len(blocks["drawn_wins"][0]))
    )
    tn = np.append(tn, rng.binomial(negatives, tn / negatives, len(tp) - 1))
    block_positives, block_negatives, block_concordant_pairs = (
        np.vstack([blocks[name].to_numpy(), to_matrix(blocks[f"drawn_{name}"]).T])
        for name in (*_LABEL_COUNT_COLUMNS, "wins")
    )
    concordant_pairs = block_concordant_pairs.sum(axis=1) + _count_concordant_pairs(
        block_positives, block_negatives, tie=0.0
    )
    metrics = {
        "accuracy": (tp + tn) / (positives + negatives),
        "roc_auc": concordant_pairs / (float(positives) * negatives),
        "f1": 2 * tp / (tp + positives + negatives - tn),
        "sensitivity": tp / positives,
        "specificity": tn / negatives,
    }
    values = np.array(list(metrics.values()))
    lower, upper = np.quantile(
        values[:, 1:], [(1 - level) / 2, (1 + level) / 2], axis=1, method="inverted_cdf"
    )
    group_values = {name: blocks[name][0] for name in group_cols} | {
        "positives": positives,
        "negatives": negatives,
    }
    intervals = {
        "metric": list(metrics),
        "estimate": values[:, 0],
        "lower_bound": lower,
        "upper_bound": upper,
    }
    return pa.table(
        {name: pa.repeat(value, len(metrics)) for name, value in group_values.items()}
        | intervals
    )


def _merge_runs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of adjacent scores that contain a single label. This preserves concordant pair counts."""
    label_sign = np.sign(positives) - np.sign(negatives)
    run_starts = np.flatnonzero(
        (label_sign == 0) | (np.diff(label_sign, prepend=0) != 0)
    )
    return np.add.reduceat(positives, run_starts), np.add.reduceat(
        negatives, run_starts
    )


def _resample_counts(
    rng: np.random.Generator, counts: np.ndarray, sample_sizes: np.ndarray
) -> np.ndarray:
    """Draw one multinomial sample per sample size, with probabilities proportional to `counts`."""
    sampled_counts = np.zeros((len(sample_sizes), len(counts)), np.int64)
    is_nonempty = counts > 0
    if is_nonempty.any():
        sampled_counts[:, is_nonempty] = rng.multinomial(
            sample_sizes, counts[is_nonempty] / counts.sum()
        )
    return sampled_counts


def _count_concordant_pairs(
    positives: np.ndarray, negatives: np.ndarray, tie: float = 0.5
) -> np.ndarray:
    """Count concordant pairs from label counts in ascending score order. Pairs in the same bin have weight `tie`."""
    return (positives * (negatives.cumsum(axis=-1) - (1 - tie) * negatives)).sum(
        axis=-1
    )


def _make_rng(blocks: pa.Table, salt: str) -> np.random.Generator:
    return np.random.default_rng([blocks["seed"][0].as_py() % 2**64, *salt.encode()])


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)]).toNullable()
