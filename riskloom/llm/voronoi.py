"""Voronoi partitioning of sets by Jaccard distance, within a single task.

A region holds home members and replicas from other regions, and must emit every link (similar pair) of a home
member. A split assigns each home member to its nearest pivot's cell. By the triangle inequality, its matches are
at most two radii further from that pivot than from their own nearest pivot, so all members in that window are
replicated to the cell.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from riskloom.functions.arrays import split_into_chunks
from riskloom.llm.batches import lengths_to_offsets, iter_chunk_slices
from riskloom.llm.shingles import Similarity

PIVOTS = 16

# Split a region only if at most this fraction of its pairs would remain to be compared.
MAX_SPLIT_COST = 0.7

_SHINGLES_PER_CHUNK = 2**16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotDistances:
    """Jaccard `distance` from each set (row) to each pivot (column); `linked` marks pairs that meet the threshold."""

    distance: np.ndarray
    linked: np.ndarray
    radius: float

    @classmethod
    def between(
        cls,
        sets: Sequence[np.ndarray],
        pivots: Sequence[np.ndarray],
        similarity: Similarity,
    ) -> Self:
        """Compute exact Jaccard distances between sets and pivots. All sets must be non-empty."""
        vocabulary, inverse_indices = np.unique(
            np.concatenate(pivots), return_inverse=True
        )
        pivot_sizes = np.array([len(pivot) for pivot in pivots])
        membership = np.zeros((len(pivots), len(vocabulary) + 1), np.uint8)
        membership[np.repeat(np.arange(len(pivots)), pivot_sizes), inverse_indices] = 1
        overlaps = []
        for chunk in iter_chunk_slices(sets, _SHINGLES_PER_CHUNK):
            shingles = np.concatenate(sets[chunk])
            starts = lengths_to_offsets(map(len, sets[chunk]))[:-1]
            indices = vocabulary.searchsorted(shingles)
            indices[vocabulary.take(indices, mode="clip") != shingles] = len(vocabulary)
            overlaps.append(
                np.add.reduceat(
                    membership.take(indices, axis=1), starts, axis=1, dtype=np.int32
                ).T
            )
        intersection = np.concatenate(overlaps).astype(np.int64)
        union = (
            np.array([len(shingle_set) for shingle_set in sets])[:, None]
            + pivot_sizes
            - intersection
        )
        return cls(
            1 - intersection / union,
            100 * intersection >= similarity.percent * union,
            similarity.radius,
        )

    def nearest(self) -> np.ndarray:
        return self.distance.argmin(axis=1)

    def windows(self) -> np.ndarray:
        """Return a set-by-pivot mask that is true where the set could match a home member of the pivot's cell."""
        return (
            self.distance
            <= self.distance.min(axis=1, keepdims=True)
            + 2 * self.radius
            + _ROUNDING_TOLERANCE
        )


def estimate_pair_count[T](home_count: T, member_count: T) -> T:
    """Estimate a region's comparisons. Pairs of home members are compared once, and pairs of replicas are skipped."""
    return home_count * (member_count - home_count / 2)


def find_region_links(
    sets: Sequence[np.ndarray],
    is_home: np.ndarray,
    similarity: Similarity,
    only_across: bool = False,
) -> Iterator[np.ndarray]:
    """Yield the links of a region's home members as arrays of index pairs, possibly with duplicates.

    Comparing against a pivot finds all its links, so pivots are then removed and every iteration makes progress.
    With `only_across`, another region is responsible for the links between two home members.
    """
    pending = [(np.arange(len(sets)), is_home)]
    while pending:
        members, home_mask = pending.pop()
        pivots = np.flatnonzero(home_mask)[: min(PIVOTS, len(members) // 2)]
        if not len(pivots) or (only_across and home_mask.all()):
            continue
        member_sets = [sets[member] for member in members]
        pivot_distances = PivotDistances.between(
            member_sets, [member_sets[pivot] for pivot in pivots], similarity
        )
        rows, columns = np.nonzero(pivot_distances.linked)
        yield np.stack([members[rows], members[pivots[columns]]], axis=1)
        remaining = np.ones(len(members), bool)
        remaining[pivots] = False
        cells = (
            _assign_cells(pivot_distances, remaining, home_mask)
            if remaining.sum() > 1
            else []
        )
        if only_across and len(cells) == 1:
            yield from _find_cross_region_links(
                sets, members[remaining & home_mask], members[~home_mask], similarity
            )
        else:
            pending += [
                (members[in_cell], is_cell_home[in_cell])
                for in_cell, is_cell_home in cells
            ]


def _find_cross_region_links(
    sets: Sequence[np.ndarray],
    home_indices: np.ndarray,
    replica_indices: np.ndarray,
    similarity: Similarity,
) -> Iterator[np.ndarray]:
    """Yield the links between replicas and home members, using every home member as a pivot."""
    replica_sets = [sets[replica] for replica in replica_indices]
    for pivots in split_into_chunks(home_indices, PIVOTS):
        rows, columns = np.nonzero(
            PivotDistances.between(
                replica_sets, [sets[pivot] for pivot in pivots], similarity
            ).linked
        )
        yield np.stack([replica_indices[rows], pivots[columns]], axis=1)


def _assign_cells(
    pivot_distances: PivotDistances, remaining: np.ndarray, home_mask: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the membership and home masks of each cell, or a single cell if the windows overlap too much."""
    distance = pivot_distances.distance
    is_cell_home = (
        pivot_distances.nearest()[:, None] == np.arange(distance.shape[1])
    ) & (home_mask & remaining)[:, None]
    # A matching set's distance to the pivot also differs from the home member's by at most one radius.
    margin = pivot_distances.radius + _ROUNDING_TOLERANCE
    closest = distance.min(0, where=is_cell_home, initial=np.inf)
    farthest = distance.max(0, where=is_cell_home, initial=0)
    in_cell = (
        pivot_distances.windows()
        & (distance >= closest - margin)
        & (distance <= farthest + margin)
        & remaining[:, None]
    )
    split_cost = estimate_pair_count(
        is_cell_home.sum(axis=0), in_cell.sum(axis=0)
    ).sum()
    if split_cost > MAX_SPLIT_COST * estimate_pair_count(
        is_cell_home.sum(), remaining.sum()
    ):
        return [(remaining, home_mask)]
    return list(zip(in_cell.T, is_cell_home.T))
