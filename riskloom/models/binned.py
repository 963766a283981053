"""Feature binning for tree learners, with training rows packed into blocks for per-task processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD

from riskloom.functions.arrays import to_matrix
from riskloom.functions.hashing import seeded_hash
from riskloom.models.training_data import TrainingData
from riskloom.operators.splitting import sample_rows
from riskloom.sources.scratch import materialize

# Approximate number of rows per block, chosen so that its working arrays fit in the CPU cache.
BLOCK_ROWS = 60_000

NODE_SCHEMA = (
    "tree_no int, node_no int, is_leaf boolean, feature_no int, threshold double, "
    "left_no int, right_no int, cover double, leaf_value double"
)

# Up to this many nodes, one pass over all rows per split is faster than traversing the tree for each row.
_SWEPT_NODES = 255


def compute_bin_thresholds(data: TrainingData, num_bins: int) -> np.ndarray:
    """Return a features-by-bins matrix of bin upper bounds from sample quantiles. The last bin is unbounded."""
    sample = to_matrix(
        sample_rows(data.rows, max(num_bins**2, 10_000), data.seed)
        .select("features")
        .toArrow()[0]
    )
    thresholds = np.full((data.width, num_bins), np.inf)
    steps = np.arange(1, num_bins)
    for feature_thresholds, column in zip(thresholds, sample.T):
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(midpoints) >= num_bins:
            # When several quantiles fall on the same frequent value, shift them to the following midpoints.
            indices = (
                np.maximum.accumulate(
                    counts.cumsum().searchsorted(steps * len(column) / num_bins) - steps
                )
                + steps
            )
            midpoints = np.unique(midpoints.take(indices, mode="clip"))
        feature_thresholds[: len(midpoints)] = midpoints
    return thresholds


def build_binned_blocks(
    data: TrainingData, thresholds: np.ndarray, num_tasks: int
) -> RDD:
    """Bin all rows and return an RDD of (matrix, keys) blocks, with a random 64-bit key per row.

    The matrix has one column per training row, holding the bin index of each feature followed by the label.
    """
    dtype = np.min_scalar_type(thresholds.shape[1] - 1)

    def serialize_block(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [[np.hstack(arrays).tobytes()] for arrays in zip(*chunks)],
            ["cells", "keys"],
        )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_rows = [], 0
        for batch in batches:
            bins = [
                bounds.searchsorted(values)
                for bounds, values in zip(thresholds, to_matrix(batch["features"]).T)
            ]
            chunks.append(
                (
                    np.array([*bins, batch["label"].to_numpy()], dtype),
                    batch["key"].to_numpy(),
                )
            )
            buffered_rows += len(batch)
            if buffered_rows >= BLOCK_ROWS:
                yield serialize_block(chunks)
                chunks, buffered_rows = [], 0
        if chunks:
            yield serialize_block(chunks)

    def deserialize_block(
        serialized: tuple[bytes, bytes],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(serialized[1], np.uint64)
        return np.frombuffer(serialized[0], dtype).reshape(-1, len(keys)), keys

    keyed = data.rows.select(
        "features",
        "label",
        seeded_hash(data.seed, "bagging", "is_synthetic", "row_id").alias("key"),
    )
    return materialize(
        keyed.repartition(num_tasks, "key").mapInArrow(
            bin_partition, "cells binary, keys binary"
        )
    ).rdd.map(deserialize_block)


def get_or_create_binning(
    data: TrainingData, num_bins: int, num_tasks: int
) -> tuple[np.ndarray, RDD]:
    """Return the bin thresholds and binned blocks, cached for all learners with the same bin and task counts."""
    with data.binning_lock:
        if (num_bins, num_tasks) not in data.binnings:
            thresholds = compute_bin_thresholds(data, num_bins)
            data.binnings[num_bins, num_tasks] = thresholds, build_binned_blocks(
                data, thresholds, num_tasks
            )
    return data.binnings[num_bins, num_tasks]


@dataclass(frozen=True)
class GrowingTree:
    """A decision tree under construction, with nodes numbered in insertion order.

    A row goes to node `left` if its bin for `feature` is at most `cut`, otherwise to node `left + 1`.
    A leaf's `left` points to itself, and its `cut` exceeds every bin index.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    levels: int = 0

    @classmethod
    def leaves(cls, count: int = 1, levels: int = 0) -> Self:
        return cls(
            np.zeros(count, int), np.full(count, 2**31), np.arange(count), levels
        )

    def __len__(self) -> int:
        return len(self.left)

    def split(
        self, nodes: np.ndarray, split_features: np.ndarray, split_bins: np.ndarray
    ) -> Self:
        """Return a tree one level deeper, with two new leaves under each of `nodes`, in the given order."""
        num_nodes = len(self)
        tree = self.leaves(num_nodes + 2 * len(nodes), self.levels + 1)
        tree.feature[:num_nodes], tree.cut[:num_nodes], tree.left[:num_nodes] = (
            self.feature,
            self.cut,
            self.left,
        )
        tree.feature[nodes], tree.cut[nodes], tree.left[nodes] = (
            split_features,
            split_bins,
            np.arange(num_nodes, len(tree), 2),
        )
        return tree

    def reached(self, bin_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each training row in a block."""
        num_rows = bin_matrix.shape[1]
        if len(self) <= _SWEPT_NODES:
            return (
                self._swept(bin_matrix, 0)
                if len(self) > 1
                else np.zeros(num_rows, np.uint8)
            )
        node = np.zeros(num_rows, int)
        row = np.arange(num_rows)
        feature_offsets = self.feature * num_rows
        for _ in range(self.levels):
            node = self.left.take(node) + (
                bin_matrix.take(feature_offsets.take(node) + row) > self.cut.take(node)
            )
        return node

    def _swept(self, bin_matrix: np.ndarray, node: int) -> np.ndarray | int:
        """Return the leaf each row would reach from `node`. Node index differences rely on uint8 wraparound."""
        if (left := int(self.left[node])) == node:
            return node
        left_leaf = self._swept(bin_matrix, left)
        right_leaf = self._swept(bin_matrix, left + 1)
        leaf = (bin_matrix[self.feature[node]] > int(self.cut[node])).view(np.uint8)
        if not (isinstance(left_leaf, int) and isinstance(right_leaf, int)):
            leaf *= right_leaf - left_leaf
        leaf += left_leaf
        return leaf
