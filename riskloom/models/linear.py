"""A fitted logistic regression."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.arrays import Scorer, log_odds_to_probabilities
from riskloom.functions.rates import predicted_label, sigmoid
from riskloom.models.families import LOGISTIC_REGRESSION
from riskloom.sources.folders import Location


@dataclass(frozen=True)
class LinearModel:
    coefficients: Sequence[float]
    intercept: float
    family: str = LOGISTIC_REGRESSION

    def score(self, prepared: DataFrame) -> DataFrame:
        terms = (
            col("features")[n] * coefficient
            for n, coefficient in enumerate(self.coefficients)
        )
        scored = prepared.withColumn("score", sigmoid(sum(terms, lit(self.intercept))))
        return scored.withColumn("prediction", predicted_label(col("score")))

    def scorer(self) -> Scorer:
        """`score`, for use inside tasks."""
        coefficients = self.coefficients
        intercept = self.intercept

        def score(matrix: np.ndarray) -> np.ndarray:
            return log_odds_to_probabilities(
                sum(
                    map(np.multiply, matrix.T, coefficients),
                    np.full(len(matrix), intercept),
                )
            )

        return score

    def save(self, folder: Location) -> None:
        (folder / "model.json").write_json(asdict(self))
