"""Shapley values of a logistic regression's log-odds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.explain.summaries import per_feature
from riskloom.functions.columns import array_of
from riskloom.models.linear import LinearModel


def explain_log_odds(
    model: LinearModel,
    prepared_df: DataFrame,
    background_df: DataFrame,
    names: Sequence[str],
) -> DataFrame:
    """Return one row of Shapley output per input row and feature, using the background means as the baseline."""
    means = background_df.agg(
        array_of(f"coalesce(avg(features[{i}]), 0)" for i in range(len(names)))
    ).first()[0]
    terms = list(zip(model.coefficients, means))
    shap_exprs = (
        f"{coefficient}D * (features[{i}] - {mean}D)"
        for i, (coefficient, mean) in enumerate(terms)
    )
    base_value = model.intercept + sum(
        coefficient * mean for coefficient, mean in terms
    )
    return per_feature(
        prepared_df.withColumn(
            "attributions", array_of([*shap_exprs, f"{base_value}D"])
        ),
        names,
    )
