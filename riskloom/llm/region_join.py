"""Similarity join within regions of any size, recursively partitioned until each fits in one task.

A region is split into Voronoi cells if that saves enough comparisons, or else by `pigeonhole` signatures
if those do. Any other region falls back to a tiled all-pairs comparison, which is quadratic in its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.arrays import to_list_array
from riskloom.llm import voronoi
from riskloom.llm.batches import (
    build_list_array,
    flatten_list_array,
    lengths_to_offsets,
)
from riskloom.llm.components import find_local_roots
from riskloom.llm.pigeonhole import compute_partition_signatures
from riskloom.llm.shingles import Similarity
from riskloom.llm.voronoi import PivotDistances, find_region_links
from riskloom.operators.frames import union_all
from riskloom.operators.joins import LARGE_SIZE_BYTES, lookup
from riskloom.sources.scratch import Workspace

# Maximum weight of a region joined in a single task. Weight is the shingle count plus `MEMBER_WEIGHT` per member.
TASK_WEIGHT = 2**20
MEMBER_WEIGHT = 1024

# Approximate cost, in comparisons, of replicating a shingle set to one more region.
VISIT_COST = 16

_MEMBER_COLUMNS = ("region", "doc_id", "size", "oddity", "home")
_MEMBER_SCHEMA = "region long, doc_id long, size long, oddity long, home boolean"
_ASSIGNED_SCHEMA = f"{_MEMBER_SCHEMA}, nearest long, cells array<long>, core_pivot long"
_LINK_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class RegionJoin:
    """Finds links (pairs of similar documents) within each region.

    Attributes:
        sets: `doc_id` and `shingles` of all members.
        every_link: Whether to return all links. If False, returns only enough to preserve the connected
            components, which avoids comparing or listing all pairs in a large group of near-duplicates.
    """

    sets: DataFrame
    similarity: Similarity
    every_link: bool
    work: Workspace

    def links(self, members: DataFrame) -> DataFrame:
        """Return the linked (`doc_id`, `other_id`) pairs within each region of `members` from `seed_regions`.

        The result may contain duplicates.
        """
        members = members.withColumn("home", lit(True))
        leaves = []
        tiles = []
        core_links = []
        while True:
            is_oversized = (col("weight") > TASK_WEIGHT) & (col("members") > 2)
            oversized = self.work.store(
                _aggregate_member_stats(members, "region").filter(is_oversized)
            )
            if oversized.isEmpty():
                untiled = union_all([*leaves, members]).withColumn(
                    "only_across", lit(False)
                )
                return union_all(
                    [*core_links, self._join_leaves(union_all([untiled, *tiles]))]
                )
            with_stats = lookup(
                members, oversized, ["region"], "left", counted_in="members"
            )
            leaves.append(with_stats.filter(isnull("weight")).select(members.columns))
            assigned = self._against_pivots(
                with_stats.filter(col("homes") > 0), _assign_to_pivots, _ASSIGNED_SCHEMA
            )
            members, dense = self._split(assigned, oversized)
            if not self.every_link:
                core_links.append(
                    dense.select("doc_id", col("core_pivot").alias("other_id")).dropna()
                )
                dense = dense.withColumn("home", isnull("core_pivot"))
            split_members, unsplit_members = self._split_by_signatures(
                dense.select(members.columns)
            )
            members = union_all([members, *split_members])
            tiles.append(_tiles(unsplit_members))

    def _with_sets(self, members: DataFrame) -> DataFrame:
        return lookup(members, self.sets, ["doc_id"], table_bytes=LARGE_SIZE_BYTES)

    def _against_pivots(
        self, members: DataFrame, shard_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply `shard_fn` to each task-sized shard of a large region and its pivots, and materialize the result."""
        similarity = self.similarity
        row_hash = xxhash64("region", "doc_id")
        members = members.select(
            *_MEMBER_COLUMNS, "largest", _shard_count(col("weight")).alias("shares")
        )
        pivot_buckets = members.filter("home").groupBy(
            "region", "shares", pmod(row_hash, lit(voronoi.PIVOTS))
        )
        representative = min_by("doc_id", struct("oddity", row_hash)).alias("doc_id")
        pivots = self._with_sets(pivot_buckets.agg(representative)).select(
            "region", _explode_range(col("shares")).alias("share"), "doc_id", "shingles"
        )
        sharded = self._with_sets(members).withColumn("share", pmod(row_hash, "shares"))
        # Materialize the pivots so that the two sides of the cogroup share no column lineage.
        cogrouped = sharded.groupBy("region", "share").cogroup(
            self.work.store(pivots).groupBy("region", "share")
        )
        result = cogrouped.applyInArrow(
            lambda share, pivot_rows: (
                shard_fn(share, pivot_rows, similarity) if len(share) else pa.table({})
            ),
            schema,
        )
        return self.work.store(result)

    def _split(
        self, assigned: DataFrame, regions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split regions into Voronoi cells where cost-effective. Return the cell members and the unsplit rows."""

        def explode_cells(df: DataFrame) -> DataFrame:
            replicas = df.withColumn("cell", explode("cells"))
            return replicas.withColumn(
                "home", col("home") & (col("cell") == col("nearest"))
            )

        pair_cost = _unsplit_pair_cost()
        costs = (
            _aggregate_member_stats(explode_cells(assigned), "region", "cell")
            .groupBy("region")
            .agg(F.sum(pair_cost).alias("cost"))
        )
        should_split = (col("cost") <= voronoi.MAX_SPLIT_COST * pair_cost).alias(
            "worthwhile"
        )
        decisions = self.work.store(
            costs.join(regions, "region").select("region", "members", should_split)
        )
        flagged = lookup(assigned, decisions, ["region"], counted_in="members")
        cells = explode_cells(flagged.filter("worthwhile"))
        members = cells.withColumn("region", xxhash64("region", "cell")).select(
            *_MEMBER_COLUMNS
        )
        return members.distinct(), flagged.filter(~col("worthwhile"))

    def _split_by_signatures(
        self, members: DataFrame
    ) -> tuple[list[DataFrame], DataFrame]:
        """Split regions into one new region per shared signature where cost-effective.

        Returns the members of the new regions, and the unsplit members joined with their region statistics.
        """
        region_stats = self.work.store(
            _aggregate_member_stats(members, "region").filter(col("homes") > 0)
        )
        with_stats = lookup(members, region_stats, ["region"], counted_in="members")
        # If its home members fit in one shard, a region is a single row of tiles, so its cost is already linear.
        is_multi_shard = _shard_count(col("home_weight")) > 1
        if region_stats.filter(is_multi_shard).isEmpty():
            return [], with_stats
        signatures = self._against_pivots(
            with_stats.filter(is_multi_shard),
            _add_signatures,
            f"{_MEMBER_SCHEMA}, cells array<long>",
        )
        replicas = signatures.select(*_MEMBER_COLUMNS, explode("cells").alias("cell"))
        cells = self.work.store(
            _aggregate_member_stats(replicas, "region", "cell").filter(
                "members > 1 AND homes > 0"
            )
        )
        costs = cells.groupBy("region").agg(
            F.sum(_unsplit_pair_cost() + VISIT_COST * col("members")).alias("cost")
        )
        reduces_cost = (
            coalesce("cost", lit(0)) <= voronoi.MAX_SPLIT_COST * _unsplit_pair_cost()
        )
        flagged = region_stats.join(costs, "region", "left").withColumn(
            "worthwhile", is_multi_shard & reduces_cost
        )
        decisions = self.work.store(flagged.drop("cost"))
        selected = cells.join(
            decisions.filter("worthwhile"), "region", "left_semi"
        ).select("region", "cell", "members")
        split_members = lookup(
            replicas,
            self.work.store(selected),
            ["region", "cell"],
            counted_in="members",
        )
        split_members = (
            split_members.withColumn("region", xxhash64("region", "cell"))
            .select(*_MEMBER_COLUMNS)
            .distinct()
        )
        unsplit_members = lookup(
            members,
            decisions.filter(~col("worthwhile")),
            ["region"],
            counted_in="members",
        )
        return [self.work.store(split_members)], unsplit_members

    def _join_leaves(self, members: DataFrame) -> DataFrame:
        similarity = self.similarity
        every_link = self.every_link

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = zip(batch["members"], batch["only_across"].to_pylist())
                leaf_links = [
                    _find_leaf_links(leaf.values, cross_only, similarity, every_link)
                    for leaf, cross_only in leaves
                ]
                links = np.concatenate(leaf_links)
                yield pa.record_batch({"doc_id": links[:, 0], "other_id": links[:, 1]})

        partitioned = self._with_sets(
            members.select("region", "only_across", "doc_id", "home")
        ).repartition("region")
        member_list = collect_list(struct("doc_id", "home", "shingles")).alias(
            "members"
        )
        return (
            partitioned.groupBy("region", "only_across")
            .agg(member_list)
            .drop("region")
            .mapInArrow(join_partition, _LINK_SCHEMA)
        )


def _aggregate_member_stats(members: DataFrame, *keys: str) -> DataFrame:
    weight = col("size") + MEMBER_WEIGHT
    return members.groupBy(*keys).agg(
        F.count("*").alias("members"),
        count_if("home").alias("homes"),
        F.max("size").alias("largest"),
        F.sum(weight).alias("weight"),
        F.sum(when(col("home"), weight)).alias("home_weight"),
    )


def _unsplit_pair_cost() -> Column:
    """Estimate the comparisons needed to join a group from `_aggregate_member_stats` without splitting it."""
    return voronoi.estimate_pair_count(col("homes"), col("members"))


def _tiles(df: DataFrame) -> DataFrame:
    """Split regions into task-sized tiles, pairing each shard of home members with itself and each later shard."""
    home_shards = _shard_count(col("home_weight"))
    replica_shards = _shard_count(col("weight") - col("home_weight"))
    doc_hash = xxhash64("doc_id")
    shard = col("share")
    df = df.withColumn(
        "share",
        when(col("home"), pmod(doc_hash, home_shards)).otherwise(
            home_shards + pmod(doc_hash, replica_shards)
        ),
    )
    paired_shard = explode(sequence(shard, home_shards + replica_shards - 1))
    home_members = df.filter("home").select(
        *_MEMBER_COLUMNS, shard.alias("i"), paired_shard.alias("j")
    )
    earlier_shard = _explode_range(least(shard, home_shards))
    replicas = df.filter(shard > 0).select(
        *_MEMBER_COLUMNS, earlier_shard.alias("i"), shard.alias("j")
    )
    tiled = home_members.unionByName(replicas.withColumn("home", lit(False)))
    tile_columns = {
        "region": xxhash64("region", "i", "j"),
        "only_across": col("i") != col("j"),
    }
    return tiled.withColumns(tile_columns).drop("i", "j")


def _shard_count(weight: Column) -> Column:
    return ceil(2 * weight / TASK_WEIGHT)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _to_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    values, offsets = flatten_list_array(column)
    return np.split(values, offsets[1:-1])


def _find_leaf_links(
    members: pa.StructArray, cross_only: bool, similarity: Similarity, every_link: bool
) -> np.ndarray:
    doc_ids = members.field("doc_id").to_numpy()
    is_home = members.field("home").to_numpy(zero_copy_only=False)
    link_batches = find_region_links(
        _to_shingle_sets(members.field("shingles")), is_home, similarity, cross_only
    )
    links = np.concatenate([np.empty((0, 2), np.int64), *link_batches])
    if not every_link:
        links = np.stack(
            [np.arange(len(doc_ids)), find_local_roots(len(doc_ids), links)], axis=1
        )
    links = doc_ids[links]
    return links[links[:, 0] != links[:, 1]]


def _sort_pivots(pivots: pa.Table) -> tuple[list[int], list[np.ndarray]]:
    """Return the pivot ids and shingle sets, sorted so that all shards of a region use the same order."""
    sorted_pivots = sorted(
        zip(
            pivots["doc_id"].to_pylist(),
            map(bytes, _to_shingle_sets(pivots["shingles"].combine_chunks())),
        )
    )
    return [doc_id for doc_id, _ in sorted_pivots], [
        np.frombuffer(shingles, np.int64) for _, shingles in sorted_pivots
    ]


def _add_signatures(
    share: pa.Table, pivots: pa.Table, similarity: Similarity
) -> pa.Table:
    """Add a `cells` column containing each member's signatures."""
    shingle_sets, (_, pivot_sets) = _to_shingle_sets(
        share["shingles"].combine_chunks()
    ), _sort_pivots(pivots)
    signatures = compute_partition_signatures(
        shingle_sets, pivot_sets, share["largest"][0].as_py(), similarity
    )
    return share.select(_MEMBER_COLUMNS).append_column(
        "cells", to_list_array(signatures)
    )


def _assign_to_pivots(
    share: pa.Table, pivots: pa.Table, similarity: Similarity
) -> pa.Table:
    """Add each member's `nearest` pivot, its assigned `cells`, and a `core_pivot` if it is linked to the core.

    The core is the largest connected component of pivots, so all members linked to it are connected.
    """
    pivot_ids, pivot_sets = _sort_pivots(pivots)
    pivot_distances = PivotDistances.between(pivot_sets, pivot_sets, similarity)
    roots = find_local_roots(len(pivot_sets), np.argwhere(pivot_distances.linked))
    core_root = np.bincount(roots).argmax()
    distances = PivotDistances.between(
        _to_shingle_sets(share["shingles"].combine_chunks()), pivot_sets, similarity
    )
    cell_mask = distances.windows()
    in_core = distances.linked[:, roots == core_root].any(axis=1)
    return pa.table(
        {
            **{name: share[name] for name in _MEMBER_COLUMNS},
            "nearest": distances.nearest(),
            "cells": build_list_array(
                np.nonzero(cell_mask)[1].copy(),
                lengths_to_offsets(cell_mask.sum(axis=1)),
            ),
            "core_pivot": pa.array(
                np.full(len(share), pivot_ids[core_root]), mask=~in_core
            ),
        }
    )
