"""SMOTE: oversample the minority class by interpolating between nearest neighbours (Chawla et al., 2002)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.functions.columns import array_of
from riskloom.functions.hashing import seeded_randint, seeded_uniform
from riskloom.operators.labels import ClassCounts
from riskloom.operators.neighbors import (
    APPROXIMATE_REACH,
    DEFAULT_NEIGHBORS,
    NeighborSearch,
    ReachSearch,
)
from riskloom.operators.ordering import with_row_index
from riskloom.operators.projections import ProjectionSearch
from riskloom.presets import SEED
from riskloom.session import run_in_threads

# Neighbour search strategies by name. The strategy is chosen by the caller, never inferred from the input size.
NEIGHBOR_SEARCHES = {
    "exact": ReachSearch(),
    "nearby": ReachSearch(APPROXIMATE_REACH),
    "projections": ProjectionSearch(),
}

_DRAWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Smote:
    """Balances the classes of a DataFrame with `row_id`, `label` and `width` preprocessed `features`.

    Attributes:
        code_positions: Indices of integer-encoded features, which are truncated after interpolation.
        search: Neighbour search strategy, such as one of `NEIGHBOR_SEARCHES`.
    """

    width: int
    code_positions: Sequence[int] = ()
    neighbors: int = DEFAULT_NEIGHBORS
    search: NeighborSearch = ReachSearch()
    seed: int = SEED

    def balance(self, df: DataFrame, class_counts: ClassCounts) -> DataFrame:
        """Union the original rows with synthetic rows, which are assigned `row_id` -1, -2 and so on."""
        original_df = df.select(
            lit(False).alias("is_synthetic"), "row_id", "label", "features"
        )
        synthetic_df = self.synthesize(df, class_counts).withColumns(
            {"is_synthetic": lit(True), "row_id": -col("sample_no")}
        )
        return original_df.unionByName(
            synthetic_df.drop("sample_no"), allowMissingColumns=True
        )

    def synthesize(self, df: DataFrame, class_counts: ClassCounts) -> DataFrame:
        """Generate enough minority samples to balance the classes, with `sample_no` starting at 1.

        Each sample is interpolated at a random fraction, `gap`, between a random minority row,
        `parent_id`, and one of its nearest minority neighbours, `neighbor_id`.
        """
        num_samples = max(class_counts) - min(class_counts)
        if num_samples:
            class_counts.require(
                self.neighbors + 1, f"oversampling with {self.neighbors} neighbours"
            )
        is_parent = (col("label") == class_counts.minority) & lit(num_samples > 0)
        minority_df = df.filter(is_parent).select("row_id", "label", "features")
        indexed_df, neighbors_df = run_in_threads(
            df.sparkSession,
            lambda: with_row_index(minority_df, ["label"], "row_id", "parent_no"),
            lambda: self.search.neighbors(minority_df, self.neighbors),
        )
        parents_df = indexed_df.withColumnsRenamed(
            {"row_id": "parent_id", "features": "parent"}
        )
        edges_df = neighbors_df.withColumnRenamed("row_id", "parent_id")
        endpoints_df = minority_df.select(
            col("row_id").alias("end_id"), col("features").alias("neighbor")
        )
        # Duplicate rows all reference the same few neighbours, which would skew the join. At distance 0
        # the parent has the same features as its neighbour, so use the parent's ID as the join key.
        join_key = when(col("distance") == 0, col("parent_id")).otherwise(
            col("neighbor_id")
        )
        return (
            self._draws(df.sparkSession, num_samples, max(min(class_counts), 1))
            .join(parents_df, "parent_no")
            .join(edges_df, ["parent_id", "place"])
            .join(endpoints_df, join_key == col("end_id"))
            .select(
                "sample_no",
                "label",
                "parent_id",
                "neighbor_id",
                "gap",
                self._interpolated().alias("features"),
            )
        )

    def _draws(
        self, spark: SparkSession, num_samples: int, minority_count: int
    ) -> DataFrame:
        num_tasks = max(
            spark.sparkContext.defaultParallelism, num_samples // _DRAWS_PER_TASK
        )
        return spark.range(1, num_samples + 1, numPartitions=num_tasks).select(
            col("id").alias("sample_no"),
            seeded_randint(minority_count, self.seed, "parent", "id").alias(
                "parent_no"
            ),
            (seeded_randint(self.neighbors, self.seed, "neighbor", "id") + 1)
            .cast("int")
            .alias("place"),
            seeded_uniform(self.seed, "gap", "id").alias("gap"),
        )

    def _interpolated(self) -> Column:
        def interpolate_feature(i: int) -> str:
            expr = f"parent[{i}] + gap * (neighbor[{i}] - parent[{i}])"
            return f"double(bigint({expr}))" if i in self.code_positions else expr

        return array_of(map(interpolate_feature, range(self.width)))
