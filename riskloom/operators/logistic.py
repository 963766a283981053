"""Logistic regression solved to full precision, for a whole DataFrame or per group.

MLlib fits one model at a time and accepts only 0/1 labels. Here each row has `features`, a target
`goal` in [0, 1] and a `weight`. A fit minimises the weighted cross-entropy plus `penalty / 2` times the
squared L2 norm of the coefficients; the intercept is not penalised. Newton's method needs about ten
passes over the data, and each pass only aggregates a few values per group.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from riskloom.functions.arrays import group_indices_by_value, to_list_array, to_matrix
from riskloom.functions.values import zero_if_negligible
from riskloom.operators.frames import create_small_df, union_all, task_count
from riskloom.operators.joins import lookup
from riskloom.operators.labels import label_counts
from riskloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000

# Fitted values below this magnitude are reported as 0.
NEGLIGIBLE_THRESHOLD = 1e-6

# Groups up to this size are fitted in a single task; larger groups use the distributed solver.
MAX_TASK_ROWS = 200_000

# Large groups are fitted in batches of this size to limit the coefficients sent to each task.
_GROUPS_PER_WAVE = 10_000
_STEP_TOLERANCE = 1e-8


def balanced_coefficients_per_group(
    df: DataFrame, group_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Fit a class-weighted model with an L2 penalty of 1 for each non-null group that has both classes."""
    negatives = col("negatives")
    positives = col("positives")
    counts_df = df.groupBy(group_col).agg(
        *label_counts(), count("*").alias("group_rows")
    )
    group_sizes_df = materialize(counts_df.filter((negatives > 0) & (positives > 0)))
    class_count = when(col("label") == 1, positives).otherwise(negatives)
    weighted_df = lookup(df, group_sizes_df, [group_col]).withColumns(
        {
            "goal": col("label").cast("double"),
            "weight": col("group_rows") / (2 * class_count),
        }
    )
    coefficients_by_term = map_from_arrays(
        lit([*feature_names, "intercept"]), "coefficients"
    )
    return (
        fit_logistic_per_group(
            weighted_df, group_sizes_df, [group_col], len(feature_names), penalty=1.0
        )
        .join(group_sizes_df, group_col)
        .select(
            group_col,
            "group_rows",
            explode(coefficients_by_term).alias("term", "coefficient"),
        )
        .withColumn(
            "coefficient", zero_if_negligible(col("coefficient"), NEGLIGIBLE_THRESHOLD)
        )
    )


def fit_logistic(
    df: DataFrame, width: int, penalty: float, start: ArrayLike = 0.0
) -> list[float]:
    """Return `width` fitted coefficients followed by the intercept. A warm `start` saves iterations."""
    return _solve_distributed(
        df.withColumn("problem", lit(0)), 1, width, penalty, start
    )[0].tolist()


def fit_logistic_per_group(
    df: DataFrame,
    group_sizes_df: DataFrame,
    group_cols: Sequence[str],
    width: int,
    penalty: float,
) -> DataFrame:
    """Fit one model per group and return its `coefficients`, with the intercept last.

    `group_sizes_df` has one row per group. Both it and `df` must include the group's row count as `group_rows`.
    """
    spark = df.sparkSession
    is_small = col("group_rows") <= MAX_TASK_ROWS
    key_schema = df.select(*group_cols).schema.toDDL()
    schema = f"{key_schema}, coefficients array<double>"

    def fit_small_group(group: pa.Table) -> pa.Table:
        arrays = _to_design_arrays(group)
        start = np.zeros((1, width + 1))
        solution = _minimize_newton(
            lambda _, trials: np.array([_compute_loss_terms(*arrays, trials[0])]),
            start,
            penalty,
        )
        return (
            group.select(group_cols)
            .slice(0, 1)
            .append_column("coefficients", to_list_array(solution))
        )

    def fit_large_groups(keys: Sequence[Row]) -> DataFrame:
        problem_ids_df = create_small_df(
            spark,
            [(*key, i) for i, key in enumerate(keys)],
            f"{key_schema}, problem int",
        )
        batch_df = df.filter(~is_small).join(
            broadcast(problem_ids_df), list(group_cols)
        )
        solutions = _solve_distributed(
            batch_df, len(keys), width, penalty, 0.0
        ).tolist()
        return create_small_df(
            spark, [(*key, solution) for key, solution in zip(keys, solutions)], schema
        )

    small_fits_df = (
        df.filter(is_small)
        .select(*group_cols, "features", "goal", "weight")
        .repartition(task_count(spark), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(fit_small_group, schema)
    )
    large_group_keys = (
        group_sizes_df.filter(~is_small)
        .select(*group_cols)
        .toLocalIterator(prefetchPartitions=True)
    )
    return union_all(
        [
            small_fits_df,
            *map(fit_large_groups, batched(large_group_keys, _GROUPS_PER_WAVE)),
        ]
    )


def _solve_distributed(
    df: DataFrame, num_problems: int, width: int, penalty: float, start: ArrayLike
) -> np.ndarray:
    """Fit one model per `problem` ID without shuffling the input rows."""
    df = materialize(df.select("problem", "features", "goal", "weight"))

    def aggregate_loss_terms(active_ids: np.ndarray, trials: np.ndarray) -> np.ndarray:
        trials_by_id = dict(zip(active_ids.tolist(), trials))
        totals = (
            df.mapInArrow(
                lambda batches: _partition_loss_terms(batches, trials_by_id),
                "problem bigint, sums array<double>",
            )
            .select("problem", posexplode("sums").alias("moment", "value"))
            .groupBy("problem", "moment")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by([("problem", "ascending"), ("moment", "ascending")])
        )
        return totals["value"].to_numpy().reshape(len(active_ids), -1)

    return _minimize_newton(
        aggregate_loss_terms, np.full((num_problems, width + 1), start), penalty
    )


def _partition_loss_terms(
    batches: Iterator[pa.RecordBatch], trials_by_id: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        design, target, weight = _to_design_arrays(batch)
        for problem_id, indices in group_indices_by_value(batch["problem"].to_numpy()):
            if problem_id in trials_by_id:
                loss_terms = _compute_loss_terms(
                    design[indices],
                    target[indices],
                    weight[indices],
                    trials_by_id[problem_id],
                )
                sums[problem_id] = sums.get(problem_id, 0.0) + loss_terms
    if sums:
        yield pa.record_batch(
            {
                "problem": list(sums),
                "sums": to_list_array(np.array(list(sums.values()))),
            }
        )


def _to_design_arrays(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the design matrix (with a trailing intercept column of ones), the targets and the weights."""
    design = np.column_stack([to_matrix(batch["features"]), np.ones(len(batch))])
    return design, batch["goal"].to_numpy(), batch["weight"].to_numpy()


def _compute_loss_terms(
    design: np.ndarray, target: np.ndarray, weight: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian as one vector that can be summed across batches."""
    margin = design @ coefficients
    softplus = np.logaddexp(0.0, margin)
    probability = np.exp(margin - softplus)
    complement = np.exp(-softplus)
    loss = weight @ (softplus - target * margin)
    gradient = (weight * (probability - target)) @ design
    hessian = (design.T * (weight * probability * complement)) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _minimize_newton(
    loss_terms_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Run Newton's method on a batch of problems, halving any step that increases the loss.

    `loss_terms_fn` takes the IDs of the unconverged problems and a trial solution for each.
    """
    num_problems, num_params = start.shape
    ridge = np.append(np.full(num_params - 1, float(penalty)), 0.0)
    solution = start.copy()
    step = np.zeros((num_problems, num_params))
    best_loss = np.full(num_problems, np.inf)
    active_ids = np.arange(num_problems)
    for _ in range(MAX_ITERATIONS):
        trial = solution[active_ids] + step[active_ids]
        loss_terms = loss_terms_fn(active_ids, trial)
        loss = loss_terms[:, 0] + 0.5 * trial**2 @ ridge
        gradient = loss_terms[:, 1 : num_params + 1] + ridge * trial
        hessian = loss_terms[:, num_params + 1 :].reshape(
            -1, num_params, num_params
        ) + np.diag(ridge)

        improved = loss <= best_loss[active_ids] * (1 + 1e-9)
        improved_ids = active_ids[improved]
        solution[improved_ids], best_loss[improved_ids] = (
            trial[improved],
            loss[improved],
        )
        step[improved_ids] = -np.einsum(
            "pij,pj->pi", np.linalg.pinv(hessian[improved]), gradient[improved]
        )
        step[active_ids[~improved]] /= 2

        unconverged = np.abs(step[active_ids]) > _STEP_TOLERANCE * (
            1 + np.abs(solution[active_ids])
        )
        active_ids = active_ids[unconverged.any(axis=1)]
        if not len(active_ids):
            return solution + step
    logger.warning(
        "%d logistic fits did not converge in %d iterations",
        len(active_ids),
        MAX_ITERATIONS,
    )
    return solution
