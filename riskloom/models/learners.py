"""Learners for the six classifiers compared in a training run."""

import logging
import math
import threading
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, var_pop

from riskloom.functions.arrays import to_matrix
from riskloom.functions.hashing import seeded_hash
from riskloom.models import families
from riskloom.models.bagged_trees import grow_forest
from riskloom.models.boosted_trees import MAX_DEPTH, HistogramBooster
from riskloom.models.families import Classifier
from riskloom.models.hinge import HingeProblem, fit_hinges
from riskloom.models.kernel import KernelBasis, KernelModel
from riskloom.models.linear import LinearModel
from riskloom.models.training_data import TrainingData, Weighting
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.calibration import smoothed_target
from riskloom.operators.frames import union_all
from riskloom.operators.labels import ClassCounts
from riskloom.operators.logistic import fit_logistic
from riskloom.operators.splitting import (
    assign_stratified_parts,
    balanced_fold_counts,
    sample_rows,
)
from riskloom.session import map_concurrently
from riskloom.sources.scratch import materialize_as_parquet, scratch_path

logger = logging.getLogger(__name__)

# MLlib has less startup overhead per pass but costs more per row, so it handles boosting up to this many rows.
MLLIB_BOOSTING_ROWS = 500_000

# MLlib builds a forest on the driver, and its trees are only guaranteed to be small up to this many rows.
MLLIB_FOREST_ROWS = 20_000

# Each MLlib subforest holds its nodes in the driver JVM, so cap the number of concurrent fits
# regardless of how many forests an experiment trains.
_SUBFOREST_SEMAPHORE = threading.Semaphore(8)


class Learner(Protocol):
    """Interface for learners in a model comparison: a family name and a `fit` method."""

    family: str

    def fit(self, data: TrainingData) -> Classifier: ...


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimizes `c` times the class-balanced log loss plus half the squared L2 norm."""

    c: float = 1.0
    max_iterations: int = 1_000
    family: str = families.LOGISTIC_REGRESSION

    def fit(self, data: TrainingData) -> LinearModel:
        model = LogisticRegression(
            maxIter=self.max_iterations,
            regParam=1 / (self.c * data.counts.total),
            standardization=False,
            weightCol="weight",
        ).fit(data.vectors("balanced"))
        if model.summary.totalIterations >= self.max_iterations:
            logger.warning(
                "Logistic regression did not converge in %d iterations",
                self.max_iterations,
            )
        return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


@dataclass(frozen=True)
class RandomForestLearner:
    """Bagged trees that split on Gini impurity, sampling sqrt(number of features) candidates per split.

    Trees are independent, so the forest is trained as concurrent subforests (`groves`), each on all rows.
    MLlib does its per-node bookkeeping in one thread per fit, which would be a bottleneck for deep trees.
    Above `MLLIB_FOREST_ROWS`, the executors train and store the trees; see `bagged_trees`.
    """

    trees: int = 200
    depth: int = 16
    bins: int = 128
    groves: int = 8
    family: str = families.RANDOM_FOREST

    def fit(self, data: TrainingData) -> TreeEnsemble:
        tree_groups = np.array_split(
            np.arange(self.trees), min(self.groves, self.trees)
        )
        if data.counts.total > MLLIB_FOREST_ROWS:
            forest_nodes = grow_forest(data, tree_groups, self.depth, self.bins)
            return TreeEnsemble(
                self.family, forest_nodes, forest_nodes.count(), self.trees
            )
        spark = data.rows.sparkSession
        vectors_df = data.vectors("balanced")

        def fit_subforest(tree_numbers: np.ndarray) -> tuple[DataFrame, int]:
            tree_offset = int(tree_numbers[0])
            estimator = RandomForestClassifier(
                numTrees=len(tree_numbers),
                maxDepth=self.depth,
                maxBins=self.bins,
                impurity="gini",
                featureSubsetStrategy=str(math.isqrt(data.width)),
                weightCol="weight",
                cacheNodeIds=True,
                seed=int(
                    np.random.default_rng([data.seed, tree_offset]).integers(2**31)
                ),
            )
            with _SUBFOREST_SEMAPHORE:
                subforest = estimator.fit(vectors_df)
                # A classification node's statistics are the total weights of label 0 and label 1.
                nodes = _extract_node_table(
                    spark, subforest, cover="stats[0] + stats[1]"
                )
            return (
                nodes.withColumn("tree_no", col("tree_no") + tree_offset),
                subforest.totalNumNodes,
            )

        node_tables, node_counts = zip(
            *map_concurrently(spark, fit_subforest, tree_groups)
        )
        return TreeEnsemble(
            self.family, union_all(node_tables), sum(node_counts), self.trees
        )


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees trained on log loss, with features discretized into at most `bins` bins.

    Tree 0 is the initial estimate: it is fitted directly to the labels and has weight 1. Only the
    later trees, which are fitted to the gradient, are scaled by the learning rate `rate`.
    """

    family: str
    trees: int
    depth: int
    rate: float
    weighting: Weighting = "none"
    min_leaf_rows: int = 1
    bins: int = 255

    def fit(self, data: TrainingData) -> TreeEnsemble:
        if data.counts.total > MLLIB_BOOSTING_ROWS and self.depth <= MAX_DEPTH:
            weights = data.label_weights(self.weighting)
            booster = HistogramBooster(
                self.trees,
                self.depth,
                self.rate,
                self.min_leaf_rows,
                self.bins,
                weights,
            )
            return TreeEnsemble(self.family, *booster.fit(data), self.trees)
        model = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.rate,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            weightCol="weight",
            seed=data.seed,
        ).fit(data.vectors(self.weighting))
        # A regression node's statistics start with its weight and its weighted sum of residuals.
        nodes = _extract_node_table(data.rows.sparkSession, model, cover="stats[0]")
        # MLlib's margin is half the log-odds.
        scale = lit([2 * weight for weight in model.treeWeights])[col("tree_no")]
        log_odds_nodes = nodes.withColumn("leaf_value", col("leaf_value") * scale)
        return TreeEnsemble(
            self.family, log_odds_nodes, model.totalNumNodes, self.trees
        )


@dataclass(frozen=True)
class KernelSvmLearner:
    """An RBF kernel support vector classifier with calibrated probabilities.

    The exact problem is quadratic in the row count. A Nystroem projection onto sampled `landmarks`
    (Williams and Seeger, 2001) reduces it to a linear problem with the same loss and penalty.

    Margins on a model's own training rows are overconfident, so Platt scaling (Platt, 1999) uses out-of-fold
    margins: each of the `folds` is scored by a model trained on the others. The final model is trained on all rows.
    """

    c: float = 1.0
    landmarks: int = 256
    max_iterations: int = 1_000
    tolerance: float = 1e-6
    folds: int = 5
    family: str = families.KERNEL_SVM

    def fit(self, data: TrainingData) -> KernelModel:
        model, _ = self.cross_fit(data)
        # Uninformative margins can produce a decreasing sigmoid; fall back to the standard sigmoid in that case.
        return model if model.slope > 1e-9 else replace(model, slope=1.0, offset=0.0)

    def cross_fit(self, data: TrainingData) -> tuple[KernelModel, DataFrame]:
        """Return the calibrated model and the calibration rows, with their `fold` and `heldout_margin`."""
        data.counts.require(2, "calibrating on held-out rows")
        fold_counts = balanced_fold_counts(data.counts, self.folds)
        fold = assign_stratified_parts(
            data.rows,
            seeded_hash(data.seed, "calibration", "is_synthetic", "row_id"),
            fold_counts,
        )
        train_df = data.laid_out("none", expanded_width=self.landmarks).select(
            "label", fold.alias("fold"), "features"
        )
        problems = self._problems(data, fold, fold_counts)
        full_model, *fold_models = fit_hinges(
            train_df, problems, self.c, self.tolerance, self.max_iterations
        )
        margin_dfs = (
            data.rows.filter(fold == fold_no).withColumns(
                {"fold": lit(fold_no), "heldout_margin": model.margin()}
            )
            for fold_no, model in zip(fold_counts, fold_models)
        )
        heldout_df = materialize_as_parquet(union_all(margin_dfs))
        calibration_df = heldout_df.select(
            array("heldout_margin").alias("features"),
            smoothed_target(*map(lit, data.counts)).alias("goal"),
            lit(1.0).alias("weight"),
        )
        slope, offset = fit_logistic(calibration_df, width=1, penalty=0.0)
        return (
            replace(full_model, slope=round(slope, 10), offset=round(offset, 10)),
            heldout_df,
        )

    def _problems(
        self, data: TrainingData, fold: Column, fold_counts: Mapping[int, ClassCounts]
    ) -> list[HingeProblem]:
        """Build one problem for all rows, then one per held-out fold. Landmarks also exclude the held-out fold."""
        sample = sample_rows(
            data.rows.withColumn("fold", fold), 3 * self.landmarks, data.seed
        ).toArrow()
        points = to_matrix(sample["features"])
        folds = sample["fold"].to_numpy()
        gamma = self._gamma(data)

        def build_problem(
            heldout_fold: int, heldout_counts: ClassCounts
        ) -> HingeProblem:
            basis = KernelBasis.spanned_by(
                points[folds != heldout_fold][: self.landmarks], gamma
            )
            return HingeProblem(
                basis, heldout_fold, data.counts.without(heldout_counts)
            )

        return [
            build_problem(0, ClassCounts(0, 0)),
            *(build_problem(*item) for item in fold_counts.items()),
        ]

    @staticmethod
    def _gamma(data: TrainingData) -> float:
        """Return `1 / (number of features * variance of all feature values)`."""
        variance = (
            data.rows.select(explode("features").alias("cell"))
            .agg(var_pop("cell"))
            .first()[0]
        )
        # Round off the low-order bits of the distributed sum, which vary with task order.
        return float(f"{1 / (data.width * variance):.10e}") if variance else 1.0


LOGISTIC_REGRESSION = Logistic()
RANDOM_FOREST = RandomForestLearner()
GRADIENT_BOOSTING = GradientBoostingLearner(
    families.GRADIENT_BOOSTING, trees=200, depth=3, rate=0.1
)
COST_SENSITIVE_BOOSTING = GradientBoostingLearner(
    families.COST_SENSITIVE_BOOSTING, trees=100, depth=6, rate=0.3, weighting="cost"
)
HISTOGRAM_BOOSTING = GradientBoostingLearner(
    families.HISTOGRAM_BOOSTING,
    trees=100,
    depth=5,
    rate=0.1,
    weighting="balanced",
    min_leaf_rows=20,
)
KERNEL_SVM = KernelSvmLearner()

# This order breaks ties on the leaderboard.
LEARNERS = (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    COST_SENSITIVE_BOOSTING,
    HISTOGRAM_BOOSTING,
    KERNEL_SVM,
)


def _extract_node_table(
    spark: SparkSession, fitted: MLWritable, cover: str
) -> DataFrame:
    """Save an MLlib ensemble and read its nodes back from the Parquet files.

    `cover` is a SQL expression over a node's `stats`. A leaf's value is the weighted mean of its training targets.
    """
    path = scratch_path(spark, "ensemble")
    fitted.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    return nodes.withColumnRenamed("impurityStats", "stats").selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "leftChild < 0 AS is_leaf",
        "split.featureIndex AS feature_no",
        "if(leftChild < 0, 0, split.leftCategoriesOrThreshold[0]) AS threshold",
        "leftChild AS left_no",
        "rightChild AS right_no",
        f"{cover} AS cover",
        f"if(leftChild < 0, stats[1] / ({cover}), 0) AS leaf_value",
    )
