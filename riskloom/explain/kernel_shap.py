"""Shapley values of an RBF kernel classifier's margin.

A feature outside the coalition is marginalized over the background rows, independently of the others.
The kernel is a product over features, so no coalitions or background rows have to be sampled.
Each factor depends on a single feature value, so it can be reused across rows with that value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.explain.quadrature import quadrature
from riskloom.explain.summaries import per_feature
from riskloom.functions.arrays import array_per_row, split_into_chunks, to_matrix
from riskloom.models.kernel import KernelModel

# Cell budget for precomputed lookup tables, which are built for the lowest-cardinality features first.
_TABLE_CELLS = 2**22

# Number of cells of the (features, rows, points, landmarks) array that a task processes at a time.
_CELLS_PER_CHUNK = 262_144


def explain_margins(
    model: KernelModel,
    prepared_df: DataFrame,
    background_df: DataFrame,
    names: Sequence[str],
) -> DataFrame:
    """Return one row per input row and feature. `base_value` plus a row's `shap` values equals its margin."""
    centres = np.ascontiguousarray(np.transpose(model.landmarks))
    weights = np.array(model.weights)
    gamma = model.gamma
    # The lower bound avoids division by zero when a landmark is far from all background rows.
    mean_factors = np.maximum(
        _compute_mean_factors(background_df, centres, gamma), 1e-150
    )
    base_value = model.intercept + float(mean_factors.prod(axis=0) @ weights)

    def compute_attributions(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                _compute_shap_values(matrix, centres, gamma, weights, mean_factors),
                np.full(len(matrix), base_value),
            ]
        )

    return per_feature(
        prepared_df.withColumn(
            "attributions", array_per_row(compute_attributions, "features")
        ),
        names,
    )


def _compute_shap_values(
    matrix: np.ndarray,
    centres: np.ndarray,
    gamma: float,
    weights: np.ndarray,
    mean_factors: np.ndarray,
) -> np.ndarray:
    """Return Shapley values of shape (rows, features). `centres` and `mean_factors` are (features, landmarks)."""
    quad_points, quad_weights = quadrature(len(centres))
    term_weights = np.outer(quad_weights, weights).ravel()
    unique_values, inverse_indices = zip(
        *(np.unique(column, return_inverse=True) for column in matrix.T)
    )

    def interpolate_factors(
        feature: int, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the factors and their relative gains from including the feature, each (values, points * landmarks)."""
        delta = (_factors(values, centres[feature], gamma) - mean_factors[feature])[
            :, None
        ]
        factors = mean_factors[feature] + quad_points[:, None] * delta
        return factors.reshape(len(values), -1), (delta / factors).reshape(
            len(values), -1
        )

    lookup_tables = {}
    capacity = _TABLE_CELLS // len(term_weights)
    for feature, values in sorted(
        enumerate(unique_values), key=lambda item: len(item[1])
    ):
        if (capacity := capacity - len(values)) >= 0:
            lookup_tables[feature] = interpolate_factors(feature, values)

    def get_factors_and_gains(
        feature: int, row_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if feature in lookup_tables:
            return tuple(
                table[inverse_indices[feature][row_indices]]
                for table in lookup_tables[feature]
            )
        return interpolate_factors(feature, matrix[row_indices, feature])

    def explain_chunk(row_indices: np.ndarray) -> np.ndarray:
        terms, gains = np.tile(term_weights, (len(row_indices), 1)), []
        for feature in range(len(centres)):
            factors, gain = get_factors_and_gains(feature, row_indices)
            terms *= factors
            gains.append(gain)
        return np.column_stack([np.vecdot(gain, terms) for gain in gains])

    chunk_size = _CELLS_PER_CHUNK // (len(centres) * len(term_weights))
    return np.vstack(
        [
            explain_chunk(row_indices)
            for row_indices in split_into_chunks(np.arange(len(matrix)), chunk_size)
        ]
    )


def _factors(values: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute one feature's RBF kernel factor for each (value, landmark) pair."""
    return np.exp(-gamma * (values[:, None] - landmarks) ** 2)


def _compute_mean_factors(
    background_df: DataFrame, centres: np.ndarray, gamma: float
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(centres.shape)
            for chunk in split_into_chunks(
                to_matrix(batch["features"]), _TABLE_CELLS // centres.shape[1]
            ):
                for feature_sums, column, landmarks in zip(sums, chunk.T, centres):
                    values, counts = np.unique(column, return_counts=True)
                    feature_sums += counts @ _factors(values, landmarks, gamma)
            cells = np.arange(sums.size)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "total": sums.ravel(),
                    "rows": np.full_like(cells, len(batch)),
                }
            )

    means = (
        background_df.select("features")
        .mapInArrow(compute_partial_sums, "cell bigint, total double, rows bigint")
        .groupBy("cell")
        .agg((F.sum("total") / F.sum("rows")).alias("mean"))
        .toArrow()
    )
    return means.sort_by("cell")["mean"].to_numpy().reshape(centres.shape)
