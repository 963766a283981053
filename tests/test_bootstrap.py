"""Test bootstrap confidence intervals against direct row-level resampling."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.bootstrap import metric_intervals
from riskloom.operators.metrics import METRICS
from tests.helpers import to_pandas

SCHEMA = "name string, label int, prediction int, score double"


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(0)

    def make_group(name, labels, values):
        values = np.asarray(values, float)
        return pd.DataFrame(
            {
                "name": name,
                "label": labels,
                "prediction": (values > 0.5).astype(int),
                "score": values,
            }
        )

    many_labels = (rng.random(2_500) < 0.3).astype(int)
    few_labels = np.arange(40) % 2
    imbalanced_labels = (np.arange(200) < 2).astype(int)
    groups = [
        make_group(
            "two blocks",
            many_labels,
            0.3 * many_labels + 0.7 * rng.random(len(many_labels)),
        ),
        make_group(
            "ties",
            few_labels,
            np.round(0.3 * few_labels + 0.7 * rng.random(len(few_labels)), 1),
        ),
        make_group(
            "two positives", imbalanced_labels, rng.random(len(imbalanced_labels))
        ),
        make_group(None, [0, 0, 1, 1], [0.1, 0.6, 0.4, 0.9]),
        make_group(
            "perfect", few_labels, 0.6 * few_labels + 0.3 * rng.random(len(few_labels))
        ),
        make_group("constant", few_labels, np.full(len(few_labels), 0.4)),
        make_group("one pair", [0, 1], [0.8, 0.2]),
        make_group("one label", [1, 1], [0.3, 0.7]),
    ]
    return pd.concat(groups, ignore_index=True)


@pytest.fixture(scope="module")
def intervals(spark, scores):
    return index_by_name_and_metric(
        metric_intervals(spark.createDataFrame(scores, SCHEMA), ["name"])
    )


def index_by_name_and_metric(df):
    return (
        to_pandas(df)
        .fillna({"name": "null"})
        .set_index(["name", "metric"])
        .sort_index()
    )


def reference_metrics(positive, negative):
    negative = np.sort(negative)
    u_statistic = (
        negative.searchsorted(positive, "left")
        + negative.searchsorted(positive, "right")
    ).sum() / 2
    tp = (positive > 0.5).sum()
    fn = (positive <= 0.5).sum()
    fp = (negative > 0.5).sum()
    tn = (negative <= 0.5).sum()
    auc = u_statistic / (len(positive) * len(negative))
    return [
        (tp + tn) / (tp + tn + fp + fn),
        auc,
        2 * tp / (2 * tp + fp + fn),
        tp / (tp + fn),
        tn / (tn + fp),
    ]


@pytest.mark.parametrize("name", ["two blocks", "ties", "two positives", "null"])
def test_bounds_approximate_direct_resampling_quantiles(scores, intervals, name):
    rows = scores[scores["name"].fillna("null") == name]
    rng = np.random.default_rng(1)
    class_scores = [
        rows["score"][rows["label"] == label].to_numpy() for label in (1, 0)
    ]
    replicates = [
        reference_metrics(*(rng.choice(values, len(values)) for values in class_scores))
        for _ in range(5_000)
    ]
    actual = intervals.loc[name].loc[list(METRICS)]
    assert actual[["positives", "negatives"]].drop_duplicates().values.tolist() == [
        list(map(len, class_scores))
    ]
    np.testing.assert_allclose(
        actual["estimate"], reference_metrics(*class_scores), atol=1e-12
    )
    for bound, quantiles in (
        ("lower_bound", [0.01, 0.05]),
        ("upper_bound", [0.95, 0.99]),
    ):
        low, high = np.quantile(replicates, quantiles, axis=0, method="inverted_cdf")
        assert actual[bound].between(low - 1e-9, high + 1e-9).all(), bound


def test_interval_has_zero_width_when_metric_is_constant_across_resamples(intervals):
    degenerate = intervals.loc[["perfect", "constant", "one pair"]]
    assert (
        list(degenerate["lower_bound"])
        == list(degenerate["estimate"])
        == list(degenerate["upper_bound"])
    )
    assert dict(degenerate.xs("roc_auc", level="metric")["estimate"]) == {
        "perfect": 1,
        "constant": 0.5,
        "one pair": 0,
    }


def test_single_class_group_is_excluded(intervals):
    assert "one label" not in intervals.index
    assert len(intervals) == 7 * len(METRICS)


def test_bounds_are_independent_of_row_order_and_other_groups(
    spark, scores, intervals, as_if_large
):
    names = ["ties", "two blocks"]
    subset_df = spark.createDataFrame(
        scores[scores["name"].isin(names)].sample(frac=1, random_state=0), SCHEMA
    )
    actual = index_by_name_and_metric(
        metric_intervals(subset_df.repartition(3), ["name"])
    )
    pd.testing.assert_frame_equal(actual, intervals.loc[names], check_exact=True)
