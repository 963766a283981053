"""Lossless signatures for dense clusters of sets that pivots cannot separate, such as pages from one template.

Similar sets differ in few shingles. If the shingles are split into more partitions than that, two similar sets
match exactly on at least one partition (Arasu et al., 2006), so only sets with a matching partition need to be
compared. Any partitioning avoids false negatives. This one evenly distributes the shingles on which the pivots
differ, so that every partition is selective.
"""

from collections.abc import Sequence

import numpy as np

from riskloom.llm.hashing import mix64
from riskloom.llm.shingles import Similarity


def compute_partition_signatures(
    sets: Sequence[np.ndarray],
    pivots: Sequence[np.ndarray],
    max_set_size: int,
    similarity: Similarity,
) -> np.ndarray:
    """Return one hash per set (row) and shingle partition (column), for sets of up to `max_set_size` shingles."""
    num_partitions = (
        2 * max_set_size * (100 - similarity.percent) // (100 + similarity.percent) + 1
    )
    vocabulary, inverse, pivot_counts = np.unique(
        np.concatenate(pivots), return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(pivots), len(vocabulary)), bool)
    membership[_get_set_indices(pivots), inverse] = True
    # Co-occurring shingles get consecutive ranks, so they are assigned to different partitions.
    ranks = np.lexsort([*membership, np.abs(2 * pivot_counts - len(pivots))]).argsort()

    shingles = np.concatenate(sets)
    vocab_indices = np.minimum(vocabulary.searchsorted(shingles), len(vocabulary) - 1)
    partition_ids = (
        np.where(vocabulary[vocab_indices] == shingles, ranks[vocab_indices], shingles)
        % num_partitions
    )
    signatures = np.tile(np.arange(num_partitions, dtype=np.uint64), (len(sets), 1))
    np.add.at(
        signatures,
        (_get_set_indices(sets), partition_ids),
        mix64(shingles.view(np.uint64)),
    )
    return signatures.view(np.int64)


def _get_set_indices(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
