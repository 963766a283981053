"""Exact equal-average nearest neighbour search (Guan and Kamel, 1992) for batches of integer vectors.

If two vectors' component sums differ by `gap`, their squared distance is at least gap ** 2 / dimension.
Codebook entries are sorted by sum. The search starts at entries with sums close to the query vector's
and expands in both directions until this lower bound strictly exceeds the best distance found.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.functions.arrays import split_into_chunks, group_indices_by_value

# Codebook entries per search step, compared with a batch of vectors in one matrix multiplication.
STRIDE = 16


@dataclass(frozen=True)
class Matches:
    """Nearest `entry` and `squared` distance per vector. `measured` is the total number of distances computed."""

    entry: np.ndarray
    squared: np.ndarray
    measured: int


def _select_exact_dtype(max_value: int) -> type:
    """Return the fastest dtype that represents integers up to `max_value` exactly."""
    return (
        np.float64 if max_value < 2**53 else np.int64 if max_value < 2**63 else object
    )


def nearest_entries(vectors: np.ndarray, codebook: np.ndarray) -> Matches:
    """Find the nearest entry of a non-empty `codebook` for each row of `vectors`. Ties go to the lower index."""
    dimension = codebook.shape[1]
    max_abs = max(int(np.abs(values).max(initial=0)) for values in (vectors, codebook))
    dtype = _select_exact_dtype((2 * max_abs * dimension) ** 2 + dimension)
    vectors, codebook = vectors.astype(dtype), codebook.astype(dtype)
    sums = vectors.sum(axis=1)
    entry_sums = codebook.sum(axis=1)
    norms = (vectors * vectors).sum(axis=1)
    entry_norms = (codebook * codebook).sum(axis=1)

    chunks = [
        np.sort(entries)
        for entries in split_into_chunks(np.argsort(entry_sums, kind="stable"), STRIDE)
    ]
    min_sums, max_sums = (
        np.array([agg(entry_sums[entries]) for entries in chunks], dtype)
        for agg in (min, max)
    )
    best_entry = np.zeros(len(vectors), np.int64)
    best_dist = np.full(len(vectors), dimension * (2 * max_abs) ** 2 + 1, dtype)
    num_distances = 0
    for start, vector_indices in group_indices_by_value(
        np.minimum(max_sums.searchsorted(sums), len(chunks) - 1)
    ):
        active_rows = {"down": vector_indices, "up": vector_indices}
        for chunk_index in sorted(range(len(chunks)), key=lambda i: abs(i - start)):
            direction = "down" if chunk_index < start else "up"
            rows = active_rows[direction]
            gap = np.maximum(
                np.maximum(
                    min_sums[chunk_index] - sums[rows],
                    sums[rows] - max_sums[chunk_index],
                ),
                0,
            )
            rows = active_rows[direction] = rows[
                gap * gap <= dimension * best_dist[rows]
            ]
            if not len(rows):
                continue
            entries = chunks[chunk_index]
            squared_dists = (
                norms[rows, None]
                - 2 * (vectors[rows] @ codebook[entries].T)
                + entry_norms[entries]
            )
            entry = entries[squared_dists.argmin(axis=1)]
            min_dist = squared_dists.min(axis=1)
            is_better = (min_dist < best_dist[rows]) | (
                (min_dist == best_dist[rows]) & (entry < best_entry[rows])
            )
            best_dist[rows[is_better]], best_entry[rows[is_better]] = (
                min_dist[is_better],
                entry[is_better],
            )
            num_distances += squared_dists.size
    return Matches(
        best_entry,
        best_dist if dtype is object else best_dist.astype(np.int64),
        num_distances,
    )
