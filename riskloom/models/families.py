"""Model family names and the interface shared by all fitted classifiers."""

from typing import Protocol

from pyspark.sql import DataFrame

from riskloom.sources.folders import Location

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
COST_SENSITIVE_BOOSTING = "cost_sensitive_boosting"
HISTOGRAM_BOOSTING = "histogram_boosting"
KERNEL_SVM = "kernel_svm"

TREE_FAMILIES = (
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    COST_SENSITIVE_BOOSTING,
    HISTOGRAM_BOOSTING,
)


class Classifier(Protocol):
    family: str

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add `score` (the probability of label 1) and `prediction` to a DataFrame with `features`."""

    def save(self, folder: Location) -> None:
        """Write `model.json`, which records the family, and any tables that the model needs."""
