"""Synthetic training data for the tree learner tests."""

import numpy as np

from riskloom.models.training_data import TrainingData
from riskloom.operators.frames import create_small_df
from riskloom.operators.labels import ClassCounts
from riskloom.sources.scratch import materialize
from tests.brute_force import sigmoid


def make_training_data(spark, num_rows=3_000, num_features=4):
    """Generate features with 12 distinct values, so binning is lossless, and a label that depends on two features."""
    rng = np.random.default_rng(3)
    features = rng.integers(-6, 6, (num_rows, num_features)).astype(float)
    labels = (
        rng.random(num_rows) < sigmoid(features[:, 0] * features[:, -1] / 6 - 1)
    ).astype(int)
    records = zip(
        [False] * num_rows, range(num_rows), labels.tolist(), features.tolist()
    )
    df = create_small_df(
        spark,
        records,
        "is_synthetic boolean, row_id bigint, label int, features array<double>",
    )
    return TrainingData(
        materialize(df),
        ClassCounts(*np.bincount(labels).tolist()),
        num_features,
        positive_weight=2.5,
    )
