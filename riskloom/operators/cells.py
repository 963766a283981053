"""Partition feature space into k-d tree cells for nearest neighbour search."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.functions.arrays import (
    split_into_chunks,
    group_indices_by_value,
    rank_within_groups,
)

# Maximum points per block when a task compares queries against the points in its cell.
BLOCK_POINTS = 512

# Shrinks computed lower bounds by more than their rounding error, so no true neighbour is pruned.
SAFETY_FACTOR = 1 - 1e-12

# Bounds task memory even if every point's search radius overlaps every cell.
_PAIRS_PER_BATCH = 4_000_000

# Sized so a batch of distances fits in the CPU cache.
_DISTANCES_PER_BATCH = 131_072

# Minimum number of point groups. Per-group minimum distances give a cheap upper bound on neighbour distances.
_GROUPS = 128


@dataclass(frozen=True)
class Cells:
    """A k-d tree with median splits. Node n splits on `axis[n]` into `first_child[n]` and `first_child[n] + 1`.

    Leaves have `first_child` 0. They are the cells, and `cell_no` holds their zero-based index.
    `low` and `high` are a node's bounds along its split axis.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray
    cell_no: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Split on the highest-variance feature until each leaf has at most `leaf_size` points or only duplicates."""
        unbounded = np.full(points.shape[1], np.inf)
        queue = deque([(points, -unbounded, unbounded)])
        nodes = []
        while queue:
            node_points, low, high = queue.popleft()
            has_variance = (node_points != node_points[:1]).any(axis=0)
            if len(node_points) <= leaf_size or not has_variance.any():
                nodes.append((0, 0.0, 0.0, 0.0, 0))
                continue
            axis = int(np.where(has_variance, node_points.var(axis=0), -1.0).argmax())
            is_below, threshold = _split_at_median(node_points[:, axis])
            nodes.append(
                (axis, threshold, low[axis], high[axis], len(nodes) + len(queue) + 1)
            )
            axis_mask = np.arange(len(low)) == axis
            queue.append(
                (node_points[is_below], low, np.where(axis_mask, threshold, high))
            )
            queue.append(
                (node_points[~is_below], np.where(axis_mask, threshold, low), high)
            )
        *split_arrays, first_child = map(np.array, zip(*nodes))
        return cls(*split_arrays, first_child, cell_no=np.cumsum(first_child == 0) - 1)

    def __len__(self) -> int:
        return int(self.cell_no[-1]) + 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        node = np.zeros(len(points), int)
        while len(active_idx := np.flatnonzero(self.first_child[node])):
            parent = node[active_idx]
            node[active_idx] = self.first_child[parent] + (
                points[active_idx, self.axis[parent]] > self.cut[parent]
            )
        return self.cell_no[node]

    def others_within(
        self,
        points: np.ndarray,
        squared_radius: np.ndarray,
        beam_width: int | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point index, cell) pairs for cells within each point's radius, excluding its own cell.

        If `beam_width` is set, only that many nearest nodes are explored per point at each level (beam search).
        """
        containing_cell = self.home(points)
        for batch in split_into_chunks(
            np.arange(len(points)), _PAIRS_PER_BATCH // len(self)
        ):
            point_idx, cell = self._within(
                points[batch], squared_radius[batch], beam_width
            )
            is_other_cell = cell != containing_cell[batch[point_idx]]
            yield batch[point_idx[is_other_cell]], cell[is_other_cell]

    def _within(
        self, points: np.ndarray, squared_radius: np.ndarray, beam_width: int | None
    ) -> tuple[np.ndarray, ...]:
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), int)
        squared_dist = np.zeros(len(points))
        matches = []
        while len(point_idx):
            is_leaf = self.first_child[node] == 0
            matches.append((point_idx[is_leaf], node[is_leaf]))
            point_idx = point_idx[~is_leaf]
            node = node[~is_leaf]
            squared_dist = squared_dist[~is_leaf]

            # The distance to the far child differs from the distance to its parent only along the split axis.
            value = points[point_idx, self.axis[node]]
            axis_offset = value - np.clip(value, self.low[node], self.high[node])
            far_squared_dist = (
                squared_dist - axis_offset**2 + (value - self.cut[node]) ** 2
            )
            crosses_split = (
                far_squared_dist * SAFETY_FACTOR <= squared_radius[point_idx]
            )

            is_above = value > self.cut[node]
            near_child = self.first_child[node] + is_above
            far_child = self.first_child[node] + ~is_above
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            squared_dist = np.concatenate(
                [squared_dist, far_squared_dist[crosses_split]]
            )
            if beam_width:
                in_beam = rank_within_groups(point_idx, squared_dist, node) < beam_width
                point_idx = point_idx[in_beam]
                node = node[in_beam]
                squared_dist = squared_dist[in_beam]
        point_idx, node = map(np.concatenate, zip(*matches))
        return point_idx, self.cell_no[node]


class Candidates:
    """The `ids` and `squared` distances of the nearest neighbours found so far for each query.

    Each list is sorted by distance, then id. Empty slots have infinite distance.
    """

    def __init__(self, squared_radius: np.ndarray, count: int):
        self.squared_radius = squared_radius
        self.ids = np.zeros((len(squared_radius), count), np.int64)
        self.squared = np.full((len(squared_radius), count), np.inf)

    def bound(self, query_idx: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the squared distance beyond which points can be pruned for the given queries."""
        return np.minimum(self.squared[query_idx, -1], self.squared_radius[query_idx])

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, squared_dist: np.ndarray
    ) -> None:
        """Insert one candidate into each given query's sorted list and drop the farthest entry."""
        ids = ids[:, None]
        squared_dist = squared_dist[:, None]
        slots = np.arange(self.ids.shape[1])
        old_ids = self.ids[query_idx]
        old_squared_dist = self.squared[query_idx]
        precedes_new = (old_squared_dist < squared_dist) | (
            (old_squared_dist == squared_dist) & (old_ids < ids)
        )
        is_new = slots == precedes_new.sum(axis=1, keepdims=True)
        self.ids[query_idx] = np.where(
            precedes_new, old_ids, np.where(is_new, ids, old_ids[:, slots - 1])
        )
        self.squared[query_idx] = np.where(
            precedes_new,
            old_squared_dist,
            np.where(is_new, squared_dist, old_squared_dist[:, slots - 1]),
        )


class CellSearch:
    """Nearest neighbour search within one cell, pruning blocks that are too far from a query."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, count: int, radius_factor: float
    ):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.points = points[id_order]
        self.count = count
        self.reach = radius_factor
        self.blocks = Cells.fit(self.points, BLOCK_POINTS)
        self.members = dict(group_indices_by_value(self.blocks.home(self.points)))

    def nearest(self, queries: np.ndarray, squared_radius: np.ndarray) -> Candidates:
        candidates = Candidates(squared_radius, self.count)
        for block, query_idx in group_indices_by_value(self.blocks.home(queries)):
            self._compare(block, queries, query_idx, candidates)
        for query_idx, blocks in self.blocks.others_within(
            queries, candidates.bound() * self.reach**2
        ):
            for block, pair_idx in group_indices_by_value(blocks):
                self._compare(block, queries, query_idx[pair_idx], candidates)
        return candidates

    def _compare(
        self,
        block: int,
        queries: np.ndarray,
        query_idx: np.ndarray,
        candidates: Candidates,
    ) -> None:
        """Update `candidates` for the queries at `query_idx` with a block's points, nearest first."""
        members = self.members.get(block, [])
        ids = self.ids[members]
        points = self.points[members]
        lower_bounds = _distance_lower_bounds(queries[query_idx], points)
        for _ in members:
            closest = lower_bounds.argmin(axis=1)
            within_bound = lower_bounds[
                np.arange(len(query_idx)), closest
            ] <= candidates.bound(query_idx)
            if not within_bound.any():
                return
            if not within_bound.all():
                query_idx = query_idx[within_bound]
                lower_bounds = lower_bounds[within_bound]
                closest = closest[within_bound]
            lower_bounds[np.arange(len(query_idx)), closest] = np.inf
            candidates.offer(
                query_idx,
                ids[closest],
                ((queries[query_idx] - points[closest]) ** 2).sum(axis=1),
            )


def brute_force_neighbors(
    ids: np.ndarray, points: np.ndarray, count: int
) -> Candidates:
    """Find the same neighbours as `CellSearch`, for small, high-dimensional inputs where no block can be pruned."""
    candidates = Candidates(np.full(len(ids), np.inf), count)
    num_groups = max(_GROUPS, count)
    centred = points - points[0]
    squared_norms = (centred**2).sum(axis=1)
    ones = np.ones(len(ids))
    left = np.column_stack([centred, squared_norms, ones])
    right = np.vstack([-2 * centred.T, ones, squared_norms])
    right = np.pad(right, ((0, 0), (0, -len(ids) % num_groups)))
    rounding_error = (1 - SAFETY_FACTOR) * (squared_norms + squared_norms.max())
    for batch in split_into_chunks(
        np.arange(len(ids)), _DISTANCES_PER_BATCH // right.shape[1]
    ):
        approx_dist = left[batch] @ right
        approx_dist[:, len(ids) :] = np.inf
        grouped_dist = approx_dist.reshape(len(batch), -1, num_groups)
        group_min = grouped_dist.min(axis=1)
        upper_bound = (
            np.partition(group_min, count - 1)[:, count - 1] + 2 * rounding_error[batch]
        )
        query_idx, group_idx = np.nonzero(group_min <= upper_bound[:, None])
        member_dist = grouped_dist[query_idx, :, group_idx]
        pair_idx, member_idx = np.nonzero(
            (member_dist <= upper_bound[query_idx, None]) & (member_dist < np.inf)
        )
        query_idx = query_idx[pair_idx]
        neighbor_idx = member_idx * num_groups + group_idx[pair_idx]
        squared_dist = ((points[batch[query_idx]] - points[neighbor_idx]) ** 2).sum(
            axis=1
        )
        rank = rank_within_groups(query_idx, squared_dist, ids[neighbor_idx])
        is_top_k = rank < count
        output_idx = batch[query_idx[is_top_k]], rank[is_top_k]
        candidates.ids[output_idx], candidates.squared[output_idx] = (
            ids[neighbor_idx[is_top_k]],
            squared_dist[is_top_k],
        )
    return candidates


def _split_at_median(values: np.ndarray) -> tuple[np.ndarray, float]:
    """Return a mask of the lower half and the split threshold, keeping equal values on the same side."""
    median = np.median(values)
    is_below = (
        values < median
        if (values < median).sum() > (values > median).sum()
        else values <= median
    )
    return is_below, values[is_below].max() / 2 + values[~is_below].min() / 2


def _distance_lower_bounds(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, which is fast but may slightly underestimate."""
    queries, points = queries - queries[0], points - queries[0]
    left = np.column_stack(
        [queries, SAFETY_FACTOR * (queries**2).sum(axis=1), np.ones(len(queries))]
    )
    right = np.column_stack(
        [-2 * points, np.ones(len(points)), SAFETY_FACTOR * (points**2).sum(axis=1)]
    )
    return left @ right.T
