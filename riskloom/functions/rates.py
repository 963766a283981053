"""Column expressions for scores and confusion matrix metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, rint, try_divide


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def predicted_label(score: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (score > 0.5).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_metric(value: Column) -> Column:
    """Round half to even, to the four decimal places shown on leaderboards."""
    return rint(value * 1e4) / 1e4


def confusion_rates() -> dict[str, Column]:
    """Compute accuracy, F1, sensitivity and specificity from the columns tn, fp, fn and tp."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return {
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "sensitivity": safe_divide(tp, tp + fn),
        "specificity": safe_divide(tn, tn + fp),
    }
