"""Compare permutation importance with an in-memory column-shuffling reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.explain.permutation import (
    compute_permutation_importance,
    add_donor_features,
)
from riskloom.models.bundle import ModelBundle
from riskloom.models.linear import LinearModel
from riskloom.operators.encoding import TextEncoder
from riskloom.operators.labels import ClassCounts, count_classes
from riskloom.operators.preprocessing import NUMERIC, Feature, Preprocessor
from riskloom.operators.score_runs import auc_from_runs, build_score_runs
from tests.brute_force import pairwise_auc
from tests.helpers import to_pandas

WEIGHTS = {"unused": 0.0, "weak": 0.7, "also_unused": 0.0, "strong": 2.0}
MODEL = ModelBundle(
    Preprocessor([Feature(name, NUMERIC) for name in WEIGHTS], TextEncoder({})),
    LinearModel(list(WEIGHTS.values()), 0.0),
)


def compute_margins(visits):
    return visits[list(WEIGHTS)].fillna(0).to_numpy() @ list(WEIGHTS.values())


def test_auc_drops_approximate_mean_over_many_permutations(spark):
    rng = np.random.default_rng(0)
    visits = pd.DataFrame(rng.normal(size=(2_500, 4)), columns=list(WEIGHTS)).mask(
        rng.random((2_500, 4)) < 0.2
    )
    visits["label"] = (
        compute_margins(visits) + rng.logistic(size=len(visits)) > 1
    ).astype(int)
    # Assign row IDs in label order to detect a permutation that only swaps adjacent rows.
    visits = visits.sort_values("label", ignore_index=True).reset_index(names="row_id")
    df = spark.createDataFrame(visits)
    importances = to_pandas(
        compute_permutation_importance(MODEL, df, count_classes(df))
    ).set_index("feature")

    baseline_auc = pairwise_auc(visits["label"], compute_margins(visits))
    assert list(importances["roc_auc"]) == pytest.approx([baseline_auc] * 4, abs=1e-12)
    assert dict(importances["place"]) == {
        "strong": 1,
        "weak": 2,
        "unused": 3,
        "also_unused": 4,
    }
    assert list(importances["auc_drop"][["unused", "also_unused"]]) == [0, 0]
    for name in ("strong", "weak"):
        permuted_visits = (
            visits.assign(**{name: rng.permutation(visits[name])}) for _ in range(40)
        )
        expected = baseline_auc - np.mean(
            [
                pairwise_auc(visits["label"], compute_margins(pdf))
                for pdf in permuted_visits
            ]
        )
        assert importances["auc_drop"][name] == pytest.approx(
            expected, abs=0.5 / np.sqrt(visits["label"].sum())
        )


@pytest.mark.parametrize("count", [2, 3_000])
def test_donors_form_permutations_independent_of_partitioning(spark, count):
    def collect_donors(df):
        paired_rows = add_donor_features(df, count, shuffles=3).collect()
        return np.array(
            [row.donors for row in sorted(paired_rows, key=lambda row: row.features)]
        )[:, :, 0]

    df = spark.range(count).selectExpr(
        "id AS row_id", "0 AS label", "array(double(id)) AS features"
    )
    donors = collect_donors(df)
    assert (np.sort(donors, axis=0) == np.arange(count)[:, None]).all()
    assert (collect_donors(df.repartition(3)) == donors).all()


def test_block_scoring_and_dataframe_scoring_give_same_auc_drops(spark, monkeypatch):
    rng = np.random.default_rng(1)
    visits = pd.DataFrame(
        rng.integers(-3, 4, (900, 4)).astype(float), columns=list(WEIGHTS)
    )
    visits["label"] = (
        compute_margins(visits) + rng.logistic(size=len(visits)) > 1
    ).astype(int)
    df = spark.createDataFrame(visits.reset_index(names="row_id"))
    counts = count_classes(df)
    with monkeypatch.context() as patch:
        patch.delattr(LinearModel, "scorer", raising=False)
        expected = compute_permutation_importance(MODEL, df, counts).collect()
    monkeypatch.setattr(LinearModel, "score", None)
    monkeypatch.setattr("riskloom.explain.permutation.RANGE_SCORES", 100)
    assert compute_permutation_importance(MODEL, df, counts).collect() == expected


def test_auc_from_multi_block_runs_matches_pairwise_auc(spark):
    rng = np.random.default_rng(2)
    scores = rng.integers(0, 30, 600) / 30
    labels = rng.integers(0, 2, 600)
    bounds = np.array([-1, 0.2, 0.2, 0.5])
    blocks = np.split(np.arange(600), [1, 250])
    runs = pa.Table.from_batches(
        run
        for block in blocks
        for run in build_score_runs(0, scores[block], labels[block], bounds)
    )
    actual_auc = (
        auc_from_runs(spark.createDataFrame(runs), 1, len(bounds) + 1).first().roc_auc
    )
    assert actual_auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)


def test_single_class_input_returns_no_rows(spark):
    assert compute_permutation_importance(
        MODEL, spark.range(5), ClassCounts(5, 0)
    ).isEmpty()
