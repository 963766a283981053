"""Approximate nearest neighbours in high dimensions, using locality-sensitive hashing with random projections.

Beyond about twenty features, exact search prunes few cells and approaches an all-pairs comparison. Instead,
each hash table projects rows onto random directions and recursively splits them at the median until buckets
are small enough (Dasgupta and Freund, 2008). Rows are compared only within buckets. Unlike fixed-width bins,
median splits keep buckets small regardless of data skew, so the cost per row does not grow with the dataset.
Neighbours separated in one hash table are likely to share a bucket in another.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from riskloom.functions.arrays import (
    BroadcastArrays,
    group_indices_by_value,
    to_list_array,
    to_matrix,
)
from riskloom.functions.hashing import seeded_uniform
from riskloom.operators.cells import Cells, brute_force_neighbors
from riskloom.operators.frames import union_all, task_count
from riskloom.operators.neighbor_audit import audit_recall
from riskloom.operators.neighbors import (
    CANDIDATE_SCHEMA,
    DEFAULT_NEIGHBORS,
    SearchInput,
)
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

DIRECTIONS = 16

# Top-level splits are fitted on a sample and yield regions of about this many rows, which tasks split further.
REGION_ROWS = 32_768

# Limits that sample to half a million rows and the broadcast splits to 2 MB per hash table. If regions
# would then exceed `MAX_REGION_ROWS`, each is randomly subdivided into parts of that size.
MAX_REGIONS = 2**14
MAX_REGION_ROWS = 250_000
_SAMPLE_PER_REGION = 32


@dataclass(frozen=True)
class SearchReport:
    """Search results: the `neighbors` found, number of hash `tables`, mean `comparisons` per row and `recall`."""

    neighbors: DataFrame
    tables: int
    comparisons: float
    recall: float


@dataclass(frozen=True)
class ProjectionSearch:
    """Compares each row with at most `tables` times `bucket_rows` others, then audits the recall.

    Attributes:
        min_recall: Target fraction of neighbours that are as close as the exact ones, measured on `audit_rows`
            sampled rows. The number of hash tables grows by 25% until it is met, up to `max_tables`.
    """

    tables: int = 16
    bucket_rows: int = 2_048
    min_recall: float = 0.92
    audit_rows: int = 2_000
    max_tables: int = 256
    seed: int = SEED

    def neighbors(self, df: DataFrame, k: int = DEFAULT_NEIGHBORS) -> DataFrame:
        return self.search(df, k).neighbors

    def search(self, df: DataFrame, k: int = DEFAULT_NEIGHBORS) -> SearchReport:
        """Search rows with a unique `row_id` and finite `features`. The result is independent of partitioning."""
        inputs, previous = SearchInput.of(df, k), []
        # If all rows fit in one bucket, every hash table yields the same candidates, so one is enough.
        start = 0
        num_tables = self.tables if inputs.size > self.bucket_rows else 1
        while True:
            merged_df = materialize(
                _merged(
                    union_all(
                        [
                            *previous,
                            self._bucket_lists(inputs, range(start, num_tables)),
                        ]
                    ),
                    k + 1,
                )
            )
            neighbors_df = materialize(inputs.neighbors(merged_df))
            recall = audit_recall(
                inputs.rows, neighbors_df, k, self.audit_rows, self.seed + num_tables
            )
            if recall >= self.min_recall or num_tables >= self.max_tables:
                break
            previous = [merged_df]
            start = num_tables
            num_tables = min(math.ceil(1.25 * num_tables), self.max_tables)
        if recall < self.min_recall:
            logger.warning(
                "Neighbour recall is only %.3f after %d hash tables", recall, num_tables
            )
        comparisons = merged_df.agg(avg("comparisons")).first()[0] or 0.0
        logger.info(
            "%d hash tables, %.0f comparisons a row, neighbour recall %.3f",
            num_tables,
            comparisons,
            recall,
        )
        return SearchReport(neighbors_df, num_tables, comparisons, recall)

    def _bucket_lists(self, inputs: SearchInput, table_ids: range) -> DataFrame:
        """Find each row's nearest neighbours within its bucket in each hash table. Rows are shuffled once per table."""
        points_df, top_k = inputs.points, inputs.k + 1
        region_rows = max(REGION_ROWS, 4 * self.bucket_rows, inputs.size // MAX_REGIONS)
        in_sample = (
            seeded_uniform(self.seed, "regions", "row_id")
            < _SAMPLE_PER_REGION / region_rows
        )
        sample_features = (
            points_df.filter(in_sample).toArrow().sort_by("row_id")["features"]
        )
        sample = (
            to_matrix(sample_features) if len(sample_features) else np.zeros((0, 1))
        )
        trees = {
            table_id: Cells.fit(self._projected(sample, table_id), _SAMPLE_PER_REGION)
            for table_id in table_ids
        }
        broadcast_trees = {
            table_id: BroadcastArrays(points_df.sparkSession, tree)
            for table_id, tree in trees.items()
        }

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for table_id, tree in broadcast_trees.items():
                    region = pa.array(
                        tree.value.home(
                            self._projected(to_matrix(batch["features"]), table_id)
                        )
                    )
                    yield batch.append_column(
                        "table", pa.repeat(table_id, len(batch))
                    ).append_column("region", region)

        num_salts = math.ceil(region_rows / MAX_REGION_ROWS)
        num_tasks = max(
            task_count(points_df.sparkSession),
            len(table_ids) * inputs.size // MAX_REGION_ROWS,
        )
        salt = pmod(xxhash64("table", "row_id"), lit(num_salts))
        partition_key = (col("region") * num_salts + salt) * len(table_ids) + col(
            "table"
        )
        return (
            points_df.mapInArrow(
                assign_regions,
                f"{points_df.schema.toDDL()}, table bigint, region bigint",
            )
            .withColumn("unit", partition_key.cast("int"))
            .repartitionById(num_tasks, "unit")
            .groupBy("unit")
            .applyInArrow(
                lambda region: self._search_region(region, top_k),
                f"{CANDIDATE_SCHEMA}, comparisons bigint",
            )
        )

    def _projected(self, points: np.ndarray, table_id: int) -> np.ndarray:
        directions = np.random.default_rng([self.seed, table_id]).normal(
            size=(points.shape[1], DIRECTIONS)
        )
        return points @ np.linalg.qr(directions).Q

    def _search_region(self, region: pa.Table, top_k: int) -> pa.Table:
        region = region.sort_by("row_id")
        ids = region["row_id"].to_numpy()
        points = to_matrix(region["features"])
        projected = self._projected(points, region["table"][0].as_py())
        buckets = Cells.fit(projected, self.bucket_rows).home(projected)
        neighbor_ids = np.zeros((len(ids), top_k), np.int64)
        squared_distances = np.zeros((len(ids), top_k))
        for _, indices in group_indices_by_value(buckets):
            nearest = brute_force_neighbors(ids[indices], points[indices], top_k)
            neighbor_ids[indices], squared_distances[indices] = (
                nearest.ids,
                nearest.squared,
            )
        candidates = {
            "neighbor_ids": to_list_array(neighbor_ids),
            "squared": to_list_array(squared_distances),
        }
        return pa.table(
            {
                "row_id": ids.astype(np.int64),
                **candidates,
                "comparisons": np.bincount(buckets)[buckets],
            }
        )


def _merged(candidates_df: DataFrame, top_k: int) -> DataFrame:
    """Merge and deduplicate each row's candidate lists, keeping the `top_k` nearest neighbours."""
    candidates = array_distinct(
        flatten(collect_list(arrays_zip("squared", "neighbor_ids")))
    )
    nearest = F.slice(sort_array(candidates), 1, top_k).alias("nearest")
    merged_df = candidates_df.groupBy("row_id").agg(
        nearest, F.sum("comparisons").alias("comparisons")
    )
    return merged_df.select(
        "row_id", "nearest.neighbor_ids", "nearest.squared", "comparisons"
    )
