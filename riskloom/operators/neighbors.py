"""Distributed k-nearest neighbour search by Euclidean distance, without an all-pairs comparison.

1. Cap rows with duplicate feature vectors at the size of a candidate list.
2. Use a sample to partition feature space into cells of similar size, and search each row's own cell.
   This gives an upper bound on the distance to its neighbours.
3. Probe the nearest other cells whose bounding boxes are within this bound, and tighten the bound.
4. Probe only the remaining cells that are still within the bound, then merge the candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    try_divide,
)

from riskloom.functions.arrays import (
    BroadcastArrays,
    split_into_chunks,
    group_indices_by_value,
    rank_within_groups,
    to_list_array,
    to_matrix,
)
from riskloom.functions.columns import array_of
from riskloom.functions.hashing import seeded_uniform
from riskloom.operators.cells import SAFETY_FACTOR, Cells, CellSearch
from riskloom.operators.frames import task_count
from riskloom.operators.joins import lookup
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize

DEFAULT_NEIGHBORS = 5

# Search radius for probing other cells, as a fraction of a row's distance bound.
EXACT_REACH = 1.0
APPROXIMATE_REACH = 0.5

# Maximum other cells probed per row: in the first round of an exact search, and in total in an approximate one.
INITIAL_PROBES = 16
APPROXIMATE_PROBES = 24

MIN_CELL_ROWS = 1_024
MAX_CELL_ROWS = 250_000

# Together these cap the sample collected to choose cell boundaries at about two million rows.
# If cells then exceed `MAX_CELL_ROWS`, each is split into shards of that size.
MAX_CELLS = 2**16
_SAMPLE_PER_CELL = 32

_QUERIES_PER_BATCH = 10_000

# One row's candidate neighbours and their squared distances. Unused slots have infinite distance.
CANDIDATE_SCHEMA = "row_id bigint, neighbor_ids array<bigint>, squared array<double>"


def nearest_neighbors(
    df: DataFrame, k: int = DEFAULT_NEIGHBORS, reach: float = EXACT_REACH
) -> DataFrame:
    """Return `neighbor_id` and `distance` for each `row_id` and rank (`place`, 1 to `k`). Ties go to lower IDs.

    `df` must have a unique `row_id` and finite `features`. With `reach` below 1, each row probes fewer cells,
    at most `APPROXIMATE_PROBES`. Distances remain exact, but neighbours may be missed; see `compute_recall`.
    """
    search_input = SearchInput.of(df, k)
    # Search for k + 1 neighbours because each row also matches itself.
    return search_input.neighbors(
        _search_candidates(search_input.points, search_input.size, k + 1, reach)
    )


class NeighborSearch(Protocol):
    def neighbors(self, df: DataFrame, k: int) -> DataFrame:
        """Return neighbours in the same format as `nearest_neighbors`."""


@dataclass(frozen=True)
class ReachSearch:
    """A `NeighborSearch` that runs `nearest_neighbors` with a fixed `reach`."""

    reach: float = EXACT_REACH

    def neighbors(self, df: DataFrame, k: int) -> DataFrame:
        return nearest_neighbors(df, k, self.reach)


@dataclass(frozen=True)
class SearchInput:
    """The input `rows` and a materialized subset of `size` `points`, capped at `k` + 1 per feature vector."""

    rows: DataFrame
    points: DataFrame
    size: int
    k: int
    has_surplus: bool

    @classmethod
    def of(cls, df: DataFrame, k: int) -> Self:
        df = df.select("row_id", "features")
        duplicate_rank = row_number().over(
            Window.partitionBy("features").orderBy("row_id")
        )
        points_df = materialize(
            df.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k + 1)
        )
        num_points, max_duplicates = points_df.agg(
            F.count("*"), F.max("copy_no")
        ).first()
        return cls(
            df, points_df.drop("copy_no"), num_points, k, max_duplicates == k + 1
        )

    def neighbors(self, candidates_df: DataFrame) -> DataFrame:
        """Select every row's top `k` neighbours from the points' candidates, which must have no duplicate pairs."""
        distance_window = Window.partitionBy("row_id").orderBy("squared", "neighbor_id")
        neighbors_df = (
            candidates_df.select(
                "row_id",
                inline(arrays_zip("neighbor_ids", "squared")).alias(
                    "neighbor_id", "squared"
                ),
            )
            .filter((col("neighbor_id") != col("row_id")) & (col("squared") < math.inf))
            .withColumn("place", row_number().over(distance_window))
            .filter(col("place") <= self.k)
            .select("row_id", "place", "neighbor_id", sqrt("squared").alias("distance"))
        )
        return (
            neighbors_df.unionByName(
                _excess_duplicate_neighbors(self.rows, self.points, self.k)
            )
            if self.has_surplus
            else neighbors_df
        )


def compute_recall(
    df: DataFrame, reach: float, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Compute recall per `place`: the fraction of neighbours found with `reach` within the exact k-th distance.

    `worst_stretch` is the maximum ratio of approximate to exact distance at that rank.
    """
    exact_df = nearest_neighbors(df, k).select(
        "row_id",
        "place",
        col("distance").alias("exact"),
        F.max("distance").over(Window.partitionBy("row_id")).alias("farthest"),
    )
    approx_distance = col("distance")
    return (
        nearest_neighbors(df, k, reach)
        .join(exact_df, ["row_id", "place"])
        .groupBy("place")
        .agg(
            F.count("*").alias("pairs"),
            avg((approx_distance <= col("farthest")).cast("int")).alias("recall"),
            coalesce(F.max(try_divide(approx_distance, "exact")), lit(1.0)).alias(
                "worst_stretch"
            ),
        )
    )


def _excess_duplicate_neighbors(
    df: DataFrame, points_df: DataFrame, k: int
) -> DataFrame:
    """Assign each row excluded from the search its first `k` duplicates as neighbours."""
    grouped_ids_df = points_df.groupBy("features").agg(
        sort_array(collect_list("row_id")).alias("ids")
    )
    return (
        lookup(df, materialize(grouped_ids_df.filter(F.size("ids") > k)), ["features"])
        .filter(col("row_id") > col("ids")[k])
        .select(
            "row_id", posexplode(F.slice("ids", 1, k)).alias("place", "neighbor_id")
        )
        .withColumns({"place": col("place") + 1, "distance": lit(0.0)})
    )


def _fit_cells(points_df: DataFrame, num_points: int) -> tuple[Cells, int]:
    """Fit cells to a sample and return them with the number of shards each needs to fit in a task."""
    rows_per_cell = max(
        min(16 * math.isqrt(num_points), MAX_CELL_ROWS),
        MIN_CELL_ROWS,
        num_points // MAX_CELLS,
    )
    sample = points_df.filter(
        seeded_uniform(SEED, "cells", "row_id") < _SAMPLE_PER_CELL / rows_per_cell
    ).toArrow()
    sample_matrix = (
        to_matrix(sample.sort_by("row_id")["features"])
        if len(sample)
        else np.zeros((0, 1))
    )
    return Cells.fit(sample_matrix, _SAMPLE_PER_CELL), math.ceil(
        rows_per_cell / MAX_CELL_ROWS
    )


def _search_candidates(
    points_df: DataFrame, num_points: int, num_candidates: int, reach: float
) -> DataFrame:
    """Return lists of up to `num_candidates` candidates: one from each row's own cell and one per probed cell."""
    spark = points_df.sparkSession
    cells, num_shards = _fit_cells(points_df, num_points)
    worker = _CellSearchWorker(
        BroadcastArrays(spark, cells), num_candidates, reach, num_shards
    )
    num_partitions = min(
        len(cells) * num_shards, max(task_count(spark), num_points // MAX_CELL_ROWS)
    )

    # From here on, the `cell` column holds a shard ID that is unique across all cells.
    shard_id = arrow_udf(worker.home_cell, "int")("features") * num_shards + pmod(
        F.hash("row_id"), lit(num_shards)
    )
    local_results_df = materialize(
        points_df.withColumn("cell", shard_id)
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda shard: worker.search_home(shard),
            f"{CANDIDATE_SCHEMA}, features array<double>, cell int",
        )
    )
    candidates_df = local_results_df.select("row_id", "neighbor_ids", "squared")
    if len(cells) * num_shards == 1:
        return candidates_df
    indexed_df = local_results_df.select(
        "row_id", "features", element_at("squared", -1).alias("bound"), "cell"
    )
    extents = BroadcastArrays(
        spark, _Extents.measure(indexed_df, len(cells), num_shards)
    )

    def probe_cells(queries_df: DataFrame, ranks: range) -> DataFrame:
        probes_df = queries_df.mapInArrow(
            partial(worker.send_visitors, extents, ranks), indexed_df.schema
        )
        combined_df = indexed_df.withColumn("visiting", lit(0)).unionByName(
            probes_df.withColumn("visiting", lit(1))
        )
        partitioned_df = combined_df.repartitionById(
            num_partitions, "cell"
        ).sortWithinPartitions("cell", "visiting")
        return partitioned_df.mapInArrow(worker.search_visited, CANDIDATE_SCHEMA)

    first_round_df = probe_cells(
        indexed_df,
        range(INITIAL_PROBES if reach == EXACT_REACH else APPROXIMATE_PROBES),
    )
    if reach != EXACT_REACH or len(cells) <= INITIAL_PROBES + 1:
        return candidates_df.unionByName(first_round_df)
    candidates_df = candidates_df.unionByName(materialize(first_round_df))
    tightened_bound = element_at(
        sort_array(flatten(collect_list("squared"))), num_candidates
    ).alias("bound")
    queries_df = indexed_df.drop("bound").join(
        candidates_df.groupBy("row_id").agg(tightened_bound), "row_id"
    )
    return candidates_df.unionByName(
        probe_cells(
            queries_df.select(indexed_df.columns), range(INITIAL_PROBES, len(cells))
        )
    )


@dataclass(frozen=True)
class _Extents:
    """The minimum bounding box of each cell's rows. Unlike the cell, it is bounded in every dimension."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def measure(
        cls, indexed_df: DataFrame, num_cells: int, num_shards: int
    ) -> "_Extents":
        num_features = len(indexed_df.first().features)
        corner_exprs = (
            array_of(f"{agg}(features[{i}])" for i in range(num_features)).alias(agg)
            for agg in ("min", "max")
        )
        bounds_table = (
            indexed_df.groupBy(expr(f"cell div {num_shards}").alias("whole"))
            .agg(*corner_exprs)
            .toArrow()
        )
        low, high = np.full((2, num_cells, num_features), np.inf)
        for corner, agg in ((low, "min"), (high, "max")):
            corner[bounds_table["whole"].to_numpy()] = to_matrix(bounds_table[agg])
        return cls(low, high)

    def squared_gaps(
        self, points: np.ndarray, row_indices: np.ndarray, cell_ids: np.ndarray
    ) -> np.ndarray:
        sq_distances = np.zeros(len(cell_ids))
        for values, low, high in zip(points.T, self.low.T, self.high.T):
            sq_distances += (
                values[row_indices]
                - np.clip(values[row_indices], low[cell_ids], high[cell_ids])
            ) ** 2
        return sq_distances * SAFETY_FACTOR


@dataclass(frozen=True)
class _CellSearchWorker:
    """Executor-side steps of the neighbour search."""

    cells: BroadcastArrays[Cells]
    count: int
    reach: float
    parts: int

    def home_cell(self, features: pa.Array) -> pa.Array:
        return pa.array(self.cells.value.home(to_matrix(features)), pa.int32())

    def search_home(self, shard: pa.Table) -> pa.Table:
        search = self._search_among(shard)
        matrix = to_matrix(shard["features"])
        results = [
            search.nearest(chunk, np.full(len(chunk), np.inf))
            for chunk in split_into_chunks(matrix, _QUERIES_PER_BATCH)
        ]
        ids = np.vstack([result.ids for result in results])
        sq_distances = np.vstack([result.squared for result in results])
        return shard.append_column("neighbor_ids", to_list_array(ids)).append_column(
            "squared", to_list_array(sq_distances)
        )

    def send_visitors(
        self,
        extents: BroadcastArrays[_Extents],
        ranks: range,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each row to the other cells within its bound whose distance rank is in `ranks`."""
        for batch in batches:
            for row_indices, cell_ids in self._routes(batch, extents.value, ranks):
                for chunk in split_into_chunks(
                    np.arange(len(cell_ids) * self.parts), _QUERIES_PER_BATCH
                ):
                    route_indices, shard_offsets = np.divmod(chunk, self.parts)
                    probes = batch.take(row_indices[route_indices])
                    target_shards = cell_ids[route_indices] * self.parts + shard_offsets
                    is_other_shard = target_shards != probes["cell"].to_numpy()
                    yield probes.drop_columns("cell").append_column(
                        "cell", pa.array(target_shards, pa.int32())
                    ).filter(is_other_shard)

    def _routes(
        self, batch: pa.RecordBatch, extents: _Extents, ranks: range
    ) -> Iterator[tuple[np.ndarray, ...]]:
        points = to_matrix(batch["features"])
        bound = batch["bound"].to_numpy()
        if self.parts > 1 and ranks.start == 0:
            yield np.arange(len(points)), batch["cell"].to_numpy() // self.parts
        beam_width = None if self.reach == EXACT_REACH else 2 * ranks.stop
        for row_indices, cell_ids in self.cells.value.others_within(
            points, bound * self.reach**2, beam_width
        ):
            sq_distances = extents.squared_gaps(points, row_indices, cell_ids)
            rank = rank_within_groups(row_indices, sq_distances, cell_ids)
            should_probe = (
                (sq_distances <= bound[row_indices])
                & (rank >= ranks.start)
                & (rank < ranks.stop)
            )
            yield row_indices[should_probe], cell_ids[should_probe]

    def search_visited(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer each cell's indexed rows and stream its probes to limit memory. Input must be sorted by cell, probes last."""
        keyed_batches = (
            (divmod(key, 2), batch.take(indices))
            for batch in batches
            for key, indices in group_indices_by_value(
                2 * batch["cell"].to_numpy() + batch["visiting"].to_numpy()
            )
        )
        current_cell, search = None, None
        for (cell, is_probe), group in groupby(keyed_batches, key=itemgetter(0)):
            if not is_probe:
                current_cell, search = cell, self._search_among(
                    pa.Table.from_batches(rows for _, rows in group)
                )
            elif cell == current_cell:
                yield from (_search_probes(search, probes) for _, probes in group)

    def _search_among(self, shard: pa.Table) -> CellSearch:
        return CellSearch(
            shard["row_id"].to_numpy(),
            to_matrix(shard["features"]),
            self.count,
            self.reach,
        )


def _search_probes(search: CellSearch, probes: pa.RecordBatch) -> pa.RecordBatch:
    """Return candidate lists for the probes that have at least one match within their distance bound."""
    result = search.nearest(to_matrix(probes["features"]), probes["bound"].to_numpy())
    columns = {
        "row_id": probes["row_id"],
        "neighbor_ids": to_list_array(result.ids),
        "squared": to_list_array(result.squared),
    }
    return pa.record_batch(columns).filter(np.isfinite(result.squared[:, 0]))
