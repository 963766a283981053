"""Brute-force reference implementations for checking the library's results on small inputs."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest

from riskloom.sources.tables import CORE_FEATURES

FEATURES = list(CORE_FEATURES)
SCALED_FEATURES = [name for name in FEATURES if name not in ("ptgender", "apoe4_count")]


def clean_visits(visits_df: pd.DataFrame) -> pd.DataFrame:
    """Return labelled visits indexed by `row_id`, with gender label-encoded and missing features set to zero."""
    df = visits_df[visits_df["target_2yr"].isin([0, 1])].set_index("row_id")
    gender = df["ptgender"].fillna("nan")
    gender_codes = gender.map(
        {category: float(code) for code, category in enumerate(sorted(set(gender)))}
    )
    return df.assign(ptgender=gender_codes, label=df["target_2yr"].astype(int)).fillna(
        dict.fromkeys(FEATURES, 0.0)
    )


def standardize(
    df: pd.DataFrame, fitted_on: pd.DataFrame | None = None
) -> pd.DataFrame:
    fit_df = (df if fitted_on is None else fitted_on)[SCALED_FEATURES]
    return df.assign(
        **((df[SCALED_FEATURES] - fit_df.mean()) / fit_df.std(ddof=0).replace(0, 1))
    )


def nearest_distances(points: np.ndarray, k: int = 5) -> np.ndarray:
    """Return the distances from each point to its `k` nearest neighbors, excluding itself."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )


def pairwise_auc(labels, scores) -> float:
    score_diffs = np.subtract.outer(
        np.asarray(scores)[labels == 1], np.asarray(scores)[labels == 0]
    )
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else np.nan


def filter_valid_scores(df: pd.DataFrame) -> pd.DataFrame:
    return df[
        df["label"].isin([0, 1])
        & df["prediction"].isin([0, 1])
        & df["score"].between(0, 1)
    ]


def assert_within_binning_error(
    estimates_df: pd.DataFrame, scores_df: pd.DataFrame
) -> None:
    """Assert that each AUC error is at most the fraction of pairs whose scores are unequal but within 0.001."""
    groups = filter_valid_scores(scores_df).groupby(["run_id", "model"])
    assert len(estimates_df) == len(groups)
    for actual in estimates_df.itertuples():
        group_df = groups.get_group((actual.run_id, actual.model))
        positives, negatives = (
            group_df["score"][group_df["label"] == label].to_numpy() for label in (1, 0)
        )
        assert (actual.positives, actual.negatives) == (len(positives), len(negatives))
        abs_diffs = np.abs(np.subtract.outer(positives, negatives))
        near_tie_fraction = ((abs_diffs > 0) & (abs_diffs <= 0.001)).sum() / max(
            abs_diffs.size, 1
        )
        exact_auc = pairwise_auc(group_df["label"], group_df["score"])
        assert actual.auc_estimate == pytest.approx(
            exact_auc, abs=near_tie_fraction + 1e-9, nan_ok=True
        )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def shapley_values(value_fn, num_features: int) -> np.ndarray:
    """Return exact Shapley values of shape (rows, features). `value_fn(feature_subset)` gives one value per row."""
    subsets = [
        frozenset(subset)
        for size in range(num_features + 1)
        for subset in combinations(range(num_features), size)
    ]
    values = {subset: value_fn(subset) for subset in subsets}

    def compute_attribution(feature: int) -> np.ndarray:
        return sum(
            factorial(len(subset))
            * factorial(num_features - len(subset) - 1)
            * (values[subset | {feature}] - values[subset])
            for subset in subsets
            if feature not in subset
        ) / factorial(num_features)

    return np.column_stack(
        [compute_attribution(feature) for feature in range(num_features)]
    )


def make_tree_value_function(nodes_df: pd.DataFrame, points: np.ndarray):
    """Return a Shapley value function that sums each tree's expected output given a subset of the features."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes_df.itertuples()}

    def walk(node, subset):
        if node.is_leaf:
            return node.leaf_value
        left = nodes_by_id[node.tree_no, node.left_no]
        right = nodes_by_id[node.tree_no, node.right_no]
        if node.feature_no in subset:
            return np.where(
                points[:, node.feature_no] <= node.threshold,
                walk(left, subset),
                walk(right, subset),
            )
        return (left.cover * walk(left, subset) + right.cover * walk(right, subset)) / (
            left.cover + right.cover
        )

    roots = [node for node in nodes_by_id.values() if node.node_no == 0]
    return lambda subset: sum(
        (walk(root, subset) for root in roots), np.zeros(len(points))
    )
