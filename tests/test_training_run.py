import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.jobs import training
from riskloom.sources.tables import read_table
from tests.helpers import to_pandas, table

# Minimum test ROC-AUC for each model family on a few thousand labelled visits.
MIN_AUC = {"logistic_regression": 0.55, "kernel_svm": 0.60}
MIN_TREE_AUC = 0.76


@pytest.fixture
def visits(spark, small_dir):
    return read_table(spark, small_dir, "core_visits")


def get_file_mtimes(output):
    return {path: path.stat().st_mtime_ns for path in Path(output.path).rglob("*")}


@pytest.mark.parametrize(
    ("job", "source", "feature_count"),
    [
        (training.basic_training_run, "core_visits", 9),
        (training.extended_training_run, "extended_visits", 24),
    ],
)
def test_training_run_end_to_end(spark, medium_dir, output, job, source, feature_count):
    leaderboard = to_pandas(job(spark, medium_dir, output.path))
    labelled_count = table(medium_dir, source)["target_2yr"].isin([0, 1]).sum()
    assert list(leaderboard["place"]) == [1, 2, 3, 4, 5, 6]
    assert leaderboard["roc_auc"].is_monotonic_decreasing
    assert (
        leaderboard["roc_auc"] >= leaderboard["model"].map(MIN_AUC).fillna(MIN_TREE_AUC)
    ).all()
    assert set(leaderboard["feature_count"]) == {feature_count}
    assert (
        set(leaderboard["test_rows"])
        == set(leaderboard[["tn", "fp", "fn", "tp"]].sum(axis=1))
        == {math.ceil(labelled_count / 5)}
    )

    output = output.latest()
    published = pd.read_csv(f"{output.path}/leaderboard.csv")
    assert list(published) == [
        "Model",
        "Accuracy",
        "ROC-AUC",
        "F1-Score",
        "Sensitivity",
        "Specificity",
    ]
    assert (
        published[["Model", "ROC-AUC"]].values.tolist()
        == leaderboard[["model", "roc_auc"]].values.tolist()
    )
    best_model_dir = f"{leaderboard['model'][0]}_best_model"
    expected_dirs = {"preprocessing", "held_out", "explanation", best_model_dir}
    assert set(output.names()) == {
        "run.json",
        "report.json",
        "leaderboard.csv",
        *expected_dirs,
    }
    report = (output / "report.json").read_json()
    assert {"rid", "target_5yr"} <= set(report["dropped_columns"])
    assert (
        sum(report["class_counts"]["balanced"].values()) == leaderboard["train_rows"][0]
    )

    attributions = to_pandas((output / "explanation" / "attributions").read_parquet())
    samples = attributions.groupby("sample_no").agg(
        {"shap": "sum", "base_value": "first", "model_output": "first"}
    )
    assert len(attributions) == 1_000 * feature_count
    assert attributions["base_value"].nunique() == 1
    np.testing.assert_allclose(
        samples["shap"] + samples["base_value"], samples["model_output"], atol=1e-9
    )
    assert (output / "explanation" / "importance").read_parquet().count() == min(
        feature_count, 20
    )
    assert to_pandas((output / "explanation" / "summary").read_parquet())[
        "row_count"
    ].sum() == len(attributions)
