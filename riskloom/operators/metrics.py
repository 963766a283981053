"""Binary classification metrics for scored rows with `label`, `prediction` and `score` columns.

Label 1 is the positive class. Every metric is computed per group, such as a run and a model,
without shuffling a whole group into one task. Where supported, pass `row_count` (the approximate
number of scored rows) to keep tasks small regardless of the input partition size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, try_divide, when

from riskloom.functions.rates import confusion_rates, safe_divide
from riskloom.operators.labels import label_counts
from riskloom.operators.ordering import (
    SLICE_COLUMN,
    running_totals,
    slice_and_repartition,
    sum_before,
    sum_by_key,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = ("accuracy", "roc_auc", "f1", "sensitivity", "specificity")

# Scores in one histogram bin differ by less than 0.001.
SCORE_BINS = 1024


def is_valid_prediction() -> Column:
    """Check that a logged row has a binary label and prediction, and a score in [0, 1]."""
    return (
        col("label").isin(0, 1)
        & col("prediction").isin(0, 1)
        & col("score").between(0.0, 1.0)
    )


def confusion_counts(copies: Column | None = None) -> list[Column]:
    """Return aggregate expressions for tn, fp, fn and tp, weighting each row by `copies` (default 1)."""
    copies = lit(1) if copies is None else copies
    return [
        F.sum(
            when(
                (col("label") == label) & (col("prediction") == prediction), copies
            ).otherwise(0)
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, F1, sensitivity and specificity. Supports streaming DataFrames."""
    return (
        scored.groupBy(*groups).agg(*confusion_counts()).withColumns(confusion_rates())
    )


def roc_auc(scored: DataFrame, groups: Sequence[str], row_count: int = 0) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs in which the positive scores higher.

    Ties count as 0.5. The result is null if either class is missing.
    """
    return _exact_auc(
        sum_by_key(scored, [*groups, "score"], label_counts(), row_count), groups, []
    )


def evaluate(
    scored: DataFrame,
    groups: Sequence[str],
    copies: Column | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Compute confusion counts and all five metrics in a single pass over the input."""
    totals_df = _exact_auc(
        counts_by_score(scored, groups, copies, row_count),
        groups,
        list(CONFUSION_CELLS),
    )
    return totals_df.withColumns(confusion_rates()).select(
        *groups, *CONFUSION_CELLS, *METRICS
    )


def counts_by_score(
    scored: DataFrame,
    groups: Sequence[str],
    copies: Column | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Compute confusion counts, `positives` and `negatives` for each distinct score in a group."""
    counts_df = sum_by_key(
        scored, [*groups, "score"], confusion_counts(copies), row_count
    )
    return counts_df.withColumns(
        {"positives": col("tp") + col("fn"), "negatives": col("tn") + col("fp")}
    )


def score_histogram(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count labels per score `bin`. Histograms can be summed across batches."""
    return scored.groupBy(*groups, floor(col("score") * SCORE_BINS).alias("bin")).agg(
        *label_counts()
    )


def binned_auc(histogram_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `auc_estimate` from a `score_histogram`. Only pairs within the same bin contribute error."""
    totals_df = _merge_ranges(_with_tied_wins(histogram_df), groups, "bin", [])
    return totals_df.select(
        *groups, "positives", "negatives", _auc_from_wins().alias("auc_estimate")
    )


def roc_curve(
    scored: DataFrame, groups: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Compute confusion counts, sensitivity and specificity using each distinct score as the `threshold`.

    Scores at or above the threshold are predicted positive. `point_no` is 1 for the highest threshold.
    """
    counts_df = sum_by_key(
        scored, [*groups, "score"], label_counts(), row_count
    ).withColumn("points", lit(1))
    tp = col("positives_before") + col("positives")
    fp = col("negatives_before") + col("negatives")
    tn = col("negatives_total") - fp
    return running_totals(
        counts_df,
        groups,
        "score",
        ["points", "positives", "negatives"],
        descending=True,
    ).select(
        *groups,
        (col("points_before") + 1).alias("point_no"),
        col("score").alias("threshold"),
        tn.alias("tn"),
        fp.alias("fp"),
        (col("positives_total") - tp).alias("fn"),
        tp.alias("tp"),
        safe_divide(tp, col("positives_total")).alias("sensitivity"),
        safe_divide(tn, col("negatives_total")).alias("specificity"),
    )


def best_thresholds(
    scored: DataFrame, groups: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Return the ROC point that maximises Youden's J for each group with both classes.

    Values are compared using exact arithmetic, and ties go to the higher threshold.
    """
    tn, fp, fn, tp = (col(cell).cast("decimal(18, 0)") for cell in CONFUSION_CELLS)
    output_cols = ["threshold", *CONFUSION_CELLS, "sensitivity", "specificity"]
    # J = sensitivity + specificity - 1. Its denominator, positives * negatives, is constant within a group.
    youden_numerator = tp * tn - fp * fn
    return (
        roc_curve(scored, groups, row_count)
        .groupBy(*groups)
        .agg(F.max(struct(youden_numerator, *output_cols)).alias("best"))
        .select(*groups, *(f"best.{name}" for name in output_cols))
        .filter((tp + fn > 0) & (tn + fp > 0))
    )


def auc_of_ranges(
    ranges_df: DataFrame, groups: Sequence[str], order_col: str
) -> DataFrame:
    """Compute `roc_auc` from the `positives`, `negatives` and `wins` of score ranges ascending by `order_col`."""
    return _merge_ranges(ranges_df, groups, order_col, []).select(
        *groups, _auc_from_wins().alias("roc_auc")
    )


def _exact_auc(
    counts_df: DataFrame, groups: Sequence[str], extra_sum_cols: Sequence[str]
) -> DataFrame:
    """Compute exact AUC by aggregating per-score counts first by slice, then by group."""
    _, ranges_df = slice_and_repartition(_with_tied_wins(counts_df), groups, "score")
    slice_totals_df = _merge_ranges(
        ranges_df, [*groups, SLICE_COLUMN], "score", extra_sum_cols
    )
    totals_df = _merge_ranges(slice_totals_df, groups, SLICE_COLUMN, extra_sum_cols)
    return totals_df.select(
        *groups,
        *extra_sum_cols,
        "positives",
        "negatives",
        _auc_from_wins().alias("roc_auc"),
    )


def _with_tied_wins(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("wins", 0.5 * col("positives") * col("negatives"))


def _merge_ranges(
    ranges_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    extra_sum_cols: Sequence[str],
) -> DataFrame:
    """Merge score ranges, adding cross-range concordant pairs to `wins` (the Mann-Whitney U statistic)."""
    negatives_below = sum_before(
        "negatives", Window.partitionBy(*keys).orderBy(order_col)
    )
    return (
        ranges_df.withColumn(
            "wins", col("wins") + col("positives").cast("double") * negatives_below
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("wins", "positives", "negatives", *extra_sum_cols)
            )
        )
    )


def _auc_from_wins() -> Column:
    return try_divide(col("wins"), col("positives").cast("double") * col("negatives"))
