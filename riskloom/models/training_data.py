"""Training data for model fitting, with sample weights and deterministic partitioning."""

import math
import threading
from dataclasses import dataclass, field
from typing import Literal

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, transform

from riskloom.operators.labels import ClassCounts, balanced_weight, cost_weight
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize

Weighting = Literal["none", "balanced", "cost"]

# Spark config key and default for the bytes of training data per task.
TASK_BYTES_SETTING = "spark.riskloom.trainingTaskBytes"
DEFAULT_TASK_BYTES = 128 * 2**20

# Minimum number of values per row in size estimates. In addition to the features, a tree learner stores
# a binned copy of each row, plus its weight and node in every tree being trained.
LEAST_WIDTH = 64


def get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


@dataclass(frozen=True)
class TrainingData:
    """Materialized rows with `is_synthetic`, `row_id`, `label` and preprocessed `features` of length `width`.

    Attributes:
        positive_weight: Positive class weight for cost-sensitive learning: the ratio of negatives to
            positives across all labelled rows, before any split or oversampling.
        layouts: Cache of repartitioned `rows`, keyed by task count and shared by copies of this object.
        binnings: Cache of bin thresholds and stored blocks of `rows`, keyed by bin and task count. Also shared.
    """

    rows: DataFrame
    counts: ClassCounts
    width: int
    positive_weight: float = 1.0
    seed: int = SEED
    layouts: dict[int, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    lock: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )
    binnings: dict[tuple[int, int], tuple[np.ndarray, RDD]] = field(
        default_factory=dict, repr=False, compare=False
    )
    binning_lock: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    def weight(self, weighting: Weighting) -> Column:
        if weighting == "balanced":
            return balanced_weight(self.counts)
        return cost_weight(self.positive_weight if weighting == "cost" else 1.0)

    def label_weights(self, weighting: Weighting) -> tuple[float, float]:
        """Return the class weights for labels 0 and 1."""
        labels_df = self.rows.sparkSession.range(0, 2, numPartitions=1).toDF("label")
        return tuple(
            float(weight)
            for (weight,) in labels_df.select(self.weight(weighting)).collect()
        )

    def tasks(self, expanded_width: int = 0) -> int:
        """Return a task count proportional to the data size after rows are expanded to `expanded_width` values."""
        estimated_bytes = (
            8 * max(self.width, expanded_width, LEAST_WIDTH) * self.counts.total
        )
        return max(
            2, math.ceil(estimated_bytes / get_task_bytes(self.rows.sparkSession))
        )

    def laid_out(self, weighting: Weighting, expanded_width: int = 0) -> DataFrame:
        """Return repartitioned, sorted rows with a `weight` column, materializing one layout per task count.

        MLlib samples by partition and row position. Both depend only on the data and the task size,
        not on the core count, so training is reproducible on any cluster.
        """
        num_tasks = self.tasks(expanded_width)
        with self.lock:
            if num_tasks not in self.layouts:
                # Similar rows reach the same tree nodes, so sorting them together reduces cache misses.
                region = transform("features", lambda value: floor(value))
                partitioned_df = self.rows.repartition(num_tasks, "row_id").withColumn(
                    "region", region
                )
                sorted_df = partitioned_df.sortWithinPartitions(
                    "region", "row_id", "is_synthetic"
                )
                self.layouts[num_tasks] = materialize(
                    sorted_df.select("is_synthetic", "row_id", "label", "features")
                )
        return self.layouts[num_tasks].withColumn("weight", self.weight(weighting))

    def vectors(self, weighting: Weighting) -> DataFrame:
        """Return the `laid_out` rows with `features` converted to an MLlib vector."""
        return self.laid_out(weighting).withColumn(
            "features", array_to_vector("features")
        )
