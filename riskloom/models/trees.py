"""Random forests and boosted trees, stored as a DataFrame with one row per node."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from riskloom.errors import StorageError
from riskloom.functions.arrays import (
    Scorer,
    BroadcastArrays,
    array_per_row,
    split_into_chunks,
    number_per_row,
    serialize_table,
    log_odds_to_probabilities,
    to_list_array,
    to_matrix,
    unpacked,
)
from riskloom.functions.rates import predicted_label, sigmoid
from riskloom.models.families import RANDOM_FOREST
from riskloom.models.leaf_masks import LeafMasks
from riskloom.operators.frames import task_count
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import with_row_index
from riskloom.sources.folders import Location
from riskloom.sources.scratch import materialize

# A row goes to the left child when its feature value is <= the threshold. `cover` is the node's training weight.
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "is_leaf",
    "feature_no",
    "threshold",
    "left_no",
    "right_no",
    "cover",
    "leaf_value",
)

# About 200 MB. Larger models are split into shards of trees, each cogrouped with blocks of `BLOCK_ROWS` rows.
MAX_BROADCAST_NODES = 4_000_000
BLOCK_ROWS = 1_000_000

# Broadcasting creates several copies on the driver, and experiments apply several models concurrently,
# so models above this node count are shuffled even if they fit in a single shard.
MAX_COLLECTED_NODES = 500_000

ROWS_PER_BATCH = 10_000

# Rows per lookup batch, sized so their leaf masks fit in the CPU cache.
_LOOKUP_ROWS = 4_096

# Number of tree levels to traverse between checks for whether all rows have reached a leaf.
_LEVELS_PER_CHECK = 3


@dataclass(frozen=True)
class Trees:
    """Complete trees stored as flat arrays for use on executors. Both child pointers of a leaf point to itself."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Trees":
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in NODE_COLUMNS}
        tree_key = columns["tree_no"].astype(np.int64) << 32
        node_key = tree_key + columns["node_no"]
        child_keys = np.column_stack(
            [
                np.where(columns["is_leaf"], node_key, tree_key + columns[side])
                for side in ("left_no", "right_no")
            ]
        )
        children = np.searchsorted(node_key, child_keys)
        if (node_key.take(children, mode="clip") != child_keys).any():
            raise StorageError(
                "A tree is incomplete: one of its splits leads to an absent node"
            )
        return cls(
            roots=np.flatnonzero(columns["node_no"] == 0),
            children=children,
            feature=np.where(columns["is_leaf"], 0, columns["feature_no"]).astype(
                np.intp
            ),
            threshold=columns["threshold"],
            cover=columns["cover"],
            value=columns["leaf_value"],
        )

    def leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value for each row."""
        flat_matrix = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        feature, threshold, child_slot = self._by_side
        for root in self.roots:
            goes_right = matrix[:, self.feature[root]] > self.threshold[root]
            slot = child_slot[2 * root : 2 * root + 2].take(goes_right)
            while (child_slot.take(slot) != slot).any():
                for _ in range(_LEVELS_PER_CHECK):
                    flat_idx = feature.take(slot, mode="wrap")
                    flat_idx += row_offsets
                    slot += flat_matrix.take(flat_idx) > threshold.take(
                        slot, mode="wrap"
                    )
                    slot = child_slot.take(slot, mode="wrap")
            yield self.value.take(slot >> 1)

    @cached_property
    def _by_side(self) -> tuple[np.ndarray, ...]:
        """Feature, threshold and child's first slot for each branch. Node n has slots 2n (left) and 2n + 1 (right)."""
        return (
            self.feature.repeat(2),
            self.threshold.repeat(2),
            2 * self.children.ravel(),
        )


# Returns a scalar or a vector for each row of a feature matrix.
TreeKernel = Callable[[Trees, np.ndarray], np.ndarray]

# Builds a table from a shard of trees, the number of trees preceding the shard, and a block of rows.
ShardKernel = Callable[[Trees, int, pa.Table], pa.Table]


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest (outputs the mean leaf value, a probability) or booster (intercept plus leaf sum, in log-odds)."""

    family: str
    nodes: DataFrame
    node_count: int
    tree_count: int
    intercept: float = 0.0

    @property
    def is_forest(self) -> bool:
        return self.family == RANDOM_FOREST

    @property
    def divisor(self) -> int:
        """Divisor for the summed tree outputs: the tree count for forests, otherwise 1."""
        return self.tree_count if self.is_forest else 1

    def with_output(self, features_df: DataFrame) -> DataFrame:
        """Add `model_output`, the quantity that Shapley values explain."""
        if self.is_one_part:
            summed_df = features_df.withColumn(
                "model_output", number_per_row(self._summed_leaves, "features")
            )
        else:
            summed_df = self.sum_over_trees(features_df, "model_output", _leaf_sums)
        return summed_df.withColumn(
            "model_output", self.intercept + col("model_output") / self.divisor
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        output = col("model_output")
        scored_df = self.with_output(features_df).withColumn(
            "score", output if self.is_forest else sigmoid(output)
        )
        return scored_df.withColumn("prediction", predicted_label(col("score"))).drop(
            "model_output"
        )

    def scorer(self) -> Scorer | None:
        """Return a scoring function for use on executors, or None if the model is too large to broadcast."""
        if not self.is_one_part:
            return None
        sum_leaves = self._summed_leaves
        intercept = self.intercept
        divisor = self.divisor
        is_forest = self.is_forest

        def score(matrix: np.ndarray) -> np.ndarray:
            output = intercept + sum_leaves(matrix) / divisor
            return output if is_forest else log_odds_to_probabilities(output)

        return score

    def sum_over_trees(
        self, df: DataFrame, output_col: str, kernel: TreeKernel, as_array: bool = False
    ) -> DataFrame:
        """Apply `kernel` to each row's `features` and add the sum across tree shards as `output_col`.

        Small models are broadcast. Larger models are shuffled and never collected to the driver.
        """
        if self.is_one_part:
            broadcast_trees = self.whole
            map_rows = array_per_row if as_array else number_per_row
            return df.withColumn(
                output_col,
                map_rows(
                    lambda matrix: kernel(broadcast_trees.value, matrix), "features"
                ),
            )
        df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
        # Sum in shard order so identical rows produce bitwise-identical results.
        partial_sums = sort_array(collect_list(struct("share", "values")))["values"]
        total = aggregate(
            partial_sums,
            array().cast("array<double>"),
            lambda acc, values: zip_with(
                acc, values, lambda x, y: coalesce(x, lit(0.0)) + y
            ),
        )
        sums_df = (
            self._by_share(df, kernel)
            .groupBy("_serial")
            .agg((total if as_array else total[0]).alias(output_col))
        )
        return df.drop(output_col).join(sums_df, "_serial").drop("_serial")

    def with_share_margins(self, df: DataFrame) -> DataFrame:
        """Repeat each row per shard, with the cumulative `margin` of preceding shards. `_serial` must be unique."""
        preceding_window = (
            Window.partitionBy("_serial")
            .orderBy("share")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        margin = self.intercept + coalesce(
            F.sum(col("values")[0]).over(preceding_window), lit(0.0)
        )
        return df.join(
            self._by_share(df, _leaf_sums).select(
                "_serial", "share", margin.alias("margin")
            ),
            "_serial",
        )

    def apply_shares(
        self, row_shards_df: DataFrame, row_count: int, kernel: ShardKernel, schema: str
    ) -> DataFrame:
        """Apply `kernel` to each tree shard and the rows assigned to it by the `share` column.

        `row_count` is the number of distinct `_serial` values. A task holds one row block and one shard at a time.
        """

        def apply_kernel(shard: pa.Table, block: pa.Table) -> pa.Table:
            nodes = pa.concat_tables(map(unpacked, shard["tree"]))
            return kernel(Trees.from_nodes(nodes), shard["place"][0].as_py(), block)

        return self._tiles(row_shards_df, row_count, apply_kernel, schema)

    def _tiles(
        self,
        row_shards_df: DataFrame,
        row_count: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard's serialized trees, in tree order, with each of its row blocks and apply `func`."""
        parallelism = row_shards_df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(row_count / BLOCK_ROWS), 2 * parallelism // self.share_count, 1
        )

        def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return (
                func(shard.sort_by("place"), block)
                if len(block) and len(shard)
                else pa.table({})
            )

        def group_by_tile(df: DataFrame, block_id: Column) -> GroupedData:
            tiled_df = df.withColumn("block", block_id).withColumn(
                "tile", col("share") * num_blocks + col("block")
            )
            return tiled_df.repartitionById(
                num_blocks * self.share_count, "tile"
            ).groupBy("tile")

        row_tiles = group_by_tile(
            row_shards_df, pmod(F.hash("_serial"), lit(num_blocks))
        )
        return row_tiles.cogroup(
            group_by_tile(self._shared_out, _explode_range(num_blocks))
        ).applyInArrow(process_tile, schema)

    def _by_share(self, df: DataFrame, kernel: TreeKernel) -> DataFrame:
        """Return the summed kernel output, `values`, for each row (`_serial`) and shard (`share`)."""

        def evaluate_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            batches = split_into_chunks(to_matrix(block["features"]), ROWS_PER_BATCH)
            tree_iter = (Trees.from_nodes(unpacked(tree)) for tree in shard["tree"])
            values = sum(
                np.concatenate([kernel(tree, batch) for batch in batches])
                for tree in tree_iter
            )
            return block.select(["_serial", "share"]).append_column(
                "values", to_list_array(values.reshape(len(block), -1))
            )

        row_shards_df = df.select(
            "_serial", "features", _explode_range(self.share_count).alias("share")
        )
        return self._tiles(
            row_shards_df,
            df.count(),
            evaluate_shard,
            "_serial bigint, share int, values array<double>",
        )

    @property
    def is_one_part(self) -> bool:
        return self.node_count <= min(MAX_COLLECTED_NODES, MAX_BROADCAST_NODES)

    @property
    def share_count(self) -> int:
        return min(math.ceil(self.node_count / MAX_BROADCAST_NODES), self.tree_count)

    @cached_property
    def _shared_out(self) -> DataFrame:
        """Each serialized `tree` with its zero-based index (`place`) and its shard of consecutive trees (`share`)."""
        roots_df = self.nodes.filter(col("node_no") == 0).select(
            "tree_no", lit(0).alias("all")
        )
        tree_index_df = materialize(
            with_row_index(roots_df, ["all"], "tree_no", "place").select(
                "tree_no", "place"
            )
        )
        shard_id = floor(col("place") * self.share_count / self.tree_count).cast("int")
        num_tasks = min(task_count(self.nodes.sparkSession), self.tree_count)
        nodes_df = lookup(
            self.nodes.select(*NODE_COLUMNS), tree_index_df, ["tree_no"]
        ).repartition(num_tasks, "place")
        trees_df = nodes_df.groupBy("place").applyInArrow(
            _pack_tree, "place bigint, tree binary"
        )
        return materialize(trees_df.withColumn("share", shard_id))

    @cached_property
    def whole(self) -> BroadcastArrays[Trees]:
        """Broadcast of all trees. Only for models where `is_one_part` is true."""
        return BroadcastArrays(
            self.nodes.sparkSession, Trees.from_nodes(self.nodes.toArrow())
        )

    @cached_property
    def _summed_leaves(self) -> Scorer:
        """Scorer that sums leaf values for an `is_one_part` model. Shallow trees use leaf masks, not traversal."""
        masks = LeafMasks.of(self.whole.value)
        trees = BroadcastArrays(self.nodes.sparkSession, masks) if masks else self.whole
        return lambda matrix: np.concatenate(
            [
                _leaf_sums(trees.value, batch)
                for batch in split_into_chunks(matrix, _LOOKUP_ROWS)
            ]
        )

    def save(self, folder: Location) -> None:
        (folder / "nodes").write_parquet(self.nodes)
        metadata_fields = ("family", "node_count", "tree_count", "intercept")
        (folder / "model.json").write_json(
            {name: getattr(self, name) for name in metadata_fields}
        )

    @classmethod
    def load(cls, folder: Location, metadata: dict) -> "TreeEnsemble":
        model = cls(nodes=(folder / "nodes").read_parquet(), **metadata)
        if model.nodes.count() != model.node_count:
            raise StorageError(f"The trees in {folder.path} are incomplete")
        return model


def _pack_tree(nodes: pa.Table) -> pa.Table:
    return pa.table(
        {
            "place": nodes["place"][:1],
            "tree": [serialize_table(nodes.select(NODE_COLUMNS).sort_by("node_no"))],
        }
    )


def _leaf_sums(trees: Trees | LeafMasks, matrix: np.ndarray) -> np.ndarray:
    return sum(trees.leaf_values(matrix))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
