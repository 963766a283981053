"""A fitted RBF kernel classifier: a weighted sum of similarities to a small set of landmark rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions.arrays import split_into_chunks, number_per_row
from riskloom.functions.rates import sigmoid
from riskloom.models.families import KERNEL_SVM
from riskloom.sources.folders import Location

# Rows per chunk, sized so that each chunk's rows-by-landmarks matrices fit in the CPU cache.
_CHUNK_ROWS = 64


def rbf_kernel(matrix: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute `exp(-gamma * squared distance)` between each row and each landmark.

    Unlike a matrix product, summing feature by feature gives bitwise-identical results for identical rows.
    """
    landmarks_by_feature = np.ascontiguousarray(landmarks.T)
    squared_distances = [
        sum(
            (values[:, None] - centers) ** 2
            for values, centers in zip(chunk.T, landmarks_by_feature)
        )
        for chunk in split_into_chunks(matrix, _CHUNK_ROWS)
    ]
    return np.exp(-gamma * np.vstack(squared_distances))


@dataclass(frozen=True)
class KernelBasis:
    """A Nystroem approximation of the RBF kernel.

    Multiplying landmark similarities by `whitening` gives features whose dot products approximate the kernel.
    """

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def spanned_by(cls, sample: np.ndarray, gamma: float) -> "KernelBasis":
        landmarks = np.unique(sample, axis=0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            rbf_kernel(landmarks, landmarks, gamma)
        )
        above_cutoff = eigenvalues > 1e-10 * eigenvalues[-1]
        return cls(
            gamma,
            landmarks,
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),
        )


@dataclass(frozen=True)
class KernelModel:
    """A kernel SVM that predicts by the sign of `margin` and scores with `sigmoid(slope * margin + offset)`."""

    gamma: float
    landmarks: Sequence[Sequence[float]]
    weights: Sequence[float]
    intercept: float
    slope: float = 1.0
    offset: float = 0.0
    family: str = KERNEL_SVM

    def margin(self) -> Column:
        landmarks = np.array(self.landmarks)
        weights = np.array(self.weights)
        gamma = self.gamma
        return self.intercept + number_per_row(
            lambda matrix: (rbf_kernel(matrix, landmarks, gamma) * weights).sum(axis=1),
            "features",
        )

    def score(self, prepared_df: DataFrame) -> DataFrame:
        margin = col("margin")
        return prepared_df.withColumn("margin", self.margin()).withColumns(
            {
                "score": sigmoid(self.slope * margin + self.offset),
                "prediction": (margin > 0).cast("int"),
            }
        )

    def save(self, folder: Location) -> None:
        (folder / "model.json").write_json(asdict(self))
