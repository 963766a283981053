"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only built-in functions.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits each cohort on the points nearest to
its current estimate, which lowers the determinant. Each step is one aggregation: moments are summed per
narrow distance bucket and the innermost buckets are combined, so no cohort is ever sorted or collected.

Each covariance is regularized by adding the identity (as in Boudt et al., 2020), since most points may have
the same value for a feature. Features should therefore be scaled so that a difference of 1 is insignificant.
"""

import logging
import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    transform,
    when,
)

from riskloom.functions.columns import array_of, double_array_literal
from riskloom.operators.joins import lookup, measure
from riskloom.operators.ordering import sum_before
from riskloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Distance buckets (shells) per unit of log(1 + squared distance). The bucket at the cutoff gets a fractional weight.
SHELLS = 64


def chi_square_cdf(x: float, dof: int) -> float:
    half_x, shape = x / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class MinCovDetEstimator:
    """Estimates a robust center and precision matrix for each cohort.

    Attributes:
        dimensions: The length of each `point`.
        support: The fraction of a cohort's points used for the estimate; the rest may be outliers.
        tolerance: Iteration stops once no log-determinant decreases by more than this.
    """

    dimensions: int
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    def fit(self, points: DataFrame, min_points: int | Column) -> DataFrame:
        """Return `cohort`, `center`, `precision` (row-major) and `log_det` for cohorts of at least `min_points`.

        Runs two initializations, from the median and from the mean, and keeps the fit with the lower determinant.
        """
        models = materialize(self._starts(points, min_points))
        model_bytes = measure(models)
        replicated = points.withColumn("start", explode(lit([0, 1])))
        for _ in range(self.max_steps):
            models = materialize(
                self._concentrated(
                    lookup(
                        replicated, models, ["cohort", "start"], table_bytes=model_bytes
                    )
                )
            )
            if not models.agg(
                bool_or(col("before") - col("log_det") > self.tolerance)
            ).first()[0]:
                break
        else:
            logger.warning(
                "Some covariance determinants were still falling after %d steps",
                self.max_steps,
            )
        best_model = F.min(struct("log_det", "start", "center", "precision")).alias(
            "best"
        )
        return materialize(
            models.groupBy("cohort")
            .agg(best_model)
            .select("cohort", "best.*")
            .drop("start")
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of `point` given `center` and `precision`."""
        terms = (
            f"{1 if i == j else 2} * precision[{i * self.dimensions + j}]"
            f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
            for i, j in combinations_with_replacement(range(self.dimensions), 2)
        )
        return F.abs(expr(" + ".join(terms)))

    def _starts(self, points: DataFrame, min_points: int | Column) -> DataFrame:
        axes = range(self.dimensions)
        # Round to a coarse grid so that the exact median buffers only a few distinct values per cohort.
        medians = array_of(f"median(rint(point[{i}] * 4) / 4)" for i in axes)
        centers = array(medians, array_of(f"avg(point[{i}])" for i in axes))
        cohorts = points.groupBy("cohort").agg(
            count("*").alias("points"), centers.alias("centers")
        )
        return cohorts.filter(col("points") >= min_points).select(
            "cohort",
            posexplode("centers").alias("start", "center"),
            double_array_literal(float(i == j) for i, j in product(axes, axes)).alias(
                "precision"
            ),
            *(lit(math.inf).alias(name) for name in ("log_det", "before")),
        )

    def _concentrated(self, points: DataFrame) -> DataFrame:
        """Run one C-step on points joined with their cohort's current estimate."""
        axes = range(self.dimensions)
        moments = {f"m{i}": f"point[{i}]" for i in axes}
        moments |= {
            f"m{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        bucket = floor(SHELLS * log1p(self.squared_distance())).alias("shell")
        bucket_sums = points.groupBy("cohort", "start", "log_det", bucket).agg(
            count("*").alias("points"),
            *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
        window = Window.partitionBy("cohort", "start")
        remaining = ceil(self.support * F.sum("points").over(window)) - sum_before(
            "points", window.orderBy("shell")
        )
        means = (
            bucket_sums.withColumn("share", least(remaining / col("points"), lit(1.0)))
            .filter(col("share") > 0)
            .groupBy("cohort", "start", col("log_det").alias("before"))
            .agg(
                *(
                    expr(f"sum(share * {name}) / sum(share * points) AS {name}")
                    for name in moments
                )
            )
        )
        # Consistency correction: trimming a normal distribution shrinks its covariance by this factor.
        shrinkage = (
            chi_square_cdf(chi_square_quantile(self.support, len(axes)), len(axes) + 2)
            / self.support
        )
        covariance = array_of(
            f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) / {shrinkage}D + {int(i == j)}"
            for i, j in product(axes, axes)
        )
        center = array_of(f"m{i}" for i in axes).alias("center")
        inverted = means.select(
            "cohort",
            "start",
            center,
            _invert_matrix(covariance, len(axes)).alias("inverse"),
            "before",
        )
        return inverted.select("cohort", "start", "center", "inverse.*", "before")


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Compute the inverse (`precision`) and `log_det` of a positive definite matrix using the sweep operator."""

    def build_state(entries: Column, log_det: Column) -> Column:
        return struct(entries.alias("precision"), log_det.alias("log_det"))

    def sweep(acc: Column, k: Column) -> Column:
        entries = acc.precision
        pivot = entries[k * (size + 1)]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(
                    value - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        return build_state(transform(entries, update_entry), acc.log_det + log(pivot))

    def negate_precision(acc: Column) -> Column:
        return build_state(transform(acc.precision, lambda value: -value), acc.log_det)

    return aggregate(
        lit(list(range(size))), build_state(matrix, lit(0.0)), sweep, negate_precision
    )
