"""Platt scaling: fit sigmoids that map scores to calibrated probabilities (Platt, 1999)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from riskloom.functions.columns import array_element
from riskloom.functions.rates import sigmoid
from riskloom.functions.values import zero_if_negligible
from riskloom.operators.joins import lookup
from riskloom.operators.labels import label_counts
from riskloom.operators.logistic import NEGLIGIBLE_THRESHOLD, fit_logistic_per_group
from riskloom.sources.scratch import materialize


def smoothed_target(negatives: Column, positives: Column) -> Column:
    """Smooth the label towards 0.5 so the coefficients stay finite under perfect separation."""
    return when(col("label") == 1, (positives + 1) / (positives + 2)).otherwise(
        1 / (negatives + 2)
    )


def calibrate(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a `slope` and `intercept` per group and report the Brier score before and after calibration.

    Groups missing either label or with only one distinct score have no unique fit and are omitted.
    """
    scored_df = scored_df.select(*group_cols, "label", "score")
    sigmoids_df = materialize(_fit_sigmoids(scored_df, group_cols))

    def brier_score(probability: Column) -> Column:
        return avg((col("label") - probability) ** 2)

    calibrated_score = sigmoid(col("slope") * col("score") + col("intercept"))
    return (
        lookup(scored_df, sigmoids_df, group_cols)
        .groupBy(*sigmoids_df.columns)
        .agg(
            brier_score(col("score")).alias("brier_before"),
            brier_score(calibrated_score).alias("brier_after"),
        )
        .withColumns(
            {
                name: zero_if_negligible(col(name), NEGLIGIBLE_THRESHOLD)
                for name in ("slope", "intercept")
            }
        )
    )


def _fit_sigmoids(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    negatives, positives, min_score, score_range = map(
        col, ("negatives", "positives", "lowest", "span")
    )
    group_stats_df = materialize(
        scored_df.groupBy(*group_cols)
        .agg(
            *label_counts(),
            count("*").alias("group_rows"),
            F.min("score").alias("lowest"),
            (F.max("score") - F.min("score")).alias("span"),
        )
        .filter((negatives > 0) & (positives > 0) & (score_range > 0))
    )
    # Min-max scale each group's scores to [0, 1] so the fit stays well conditioned for near-constant scores.
    scaled_df = lookup(scored_df, group_stats_df, group_cols).withColumns(
        {
            "features": array((col("score") - min_score) / score_range),
            "goal": smoothed_target(negatives, positives),
            "weight": lit(1.0),
        }
    )
    slope = array_element("coefficients", 0) / score_range
    intercept = array_element("coefficients", 1) - slope * min_score
    return (
        fit_logistic_per_group(
            scaled_df, group_stats_df, group_cols, width=1, penalty=0.0
        )
        .join(group_stats_df, list(group_cols))
        .select(
            *group_cols,
            positives,
            negatives,
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
    )
