"""Compare reports with row-by-row pandas reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.jobs import evaluation, profiling, scoring, streams
from tests.brute_force import pairwise_auc, sigmoid, filter_valid_scores
from tests.helpers import assert_same_rows, table
from tests.test_explanations import raw_input


def assert_matches_records(actual_df, expected_records):
    assert_same_rows(
        actual_df,
        pa.Table.from_pandas(pd.DataFrame(expected_records, columns=actual_df.columns)),
    )


def compute_classification_metrics(labels, predictions, scores):
    """Return the confusion matrix counts, accuracy, ROC-AUC, F1, sensitivity and specificity."""
    tn, fp, fn, tp = (
        ((labels == label) & (predictions == prediction)).sum()
        for label in (0, 1)
        for prediction in (0, 1)
    )
    rates = (
        2 * tp / max(2 * tp + fp + fn, 1),
        tp / max(tp + fn, 1),
        tn / max(tn + fp, 1),
    )
    return tn, fp, fn, tp, (tp + tn) / len(labels), pairwise_auc(labels, scores), *rates


def stored_models(data_dir, visits):
    """Yield each model with its feature metadata, preprocessed feature matrix and leaf values (trees x visits)."""
    features = table(data_dir, "stored_features").sort_values("feature_no")
    nodes = table(data_dir, "stored_nodes")
    for model in table(data_dir, "stored_models").itertuples():
        model_features = features[features["model_id"] == model.model_id]
        scaled_columns = [
            (raw_input(visits, spec) - spec.center) / spec.spread
            for spec in model_features.itertuples()
        ]
        feature_matrix = np.column_stack(scaled_columns)
        trees = nodes[nodes["model_id"] == model.model_id].groupby("tree_no")
        yield model, model_features, feature_matrix, np.array(
            [predict_leaf_values(tree, feature_matrix) for _, tree in trees]
        )


def predict_leaf_values(tree, feature_matrix):
    nodes_by_id = {node.node_no: node for node in tree.itertuples()}

    def traverse(node, features):
        if node.is_leaf:
            return node.leaf_value
        return traverse(
            nodes_by_id[
                (
                    node.left_no
                    if features[node.feature_no] <= node.threshold
                    else node.right_no
                )
            ],
            features,
        )

    return [traverse(nodes_by_id[0], features) for features in feature_matrix]


def test_paired_auc_comparison(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("riskloom.operators.significance._SMALL_ROSTER", 4)
    scores = filter_valid_scores(table(awkward_dir, "holdout_scores"))
    expected = []
    for run_id, run in scores.drop_duplicates(["run_id", "model", "row_id"]).groupby(
        "run_id"
    ):
        for (model_a, scores_a), (model_b, scores_b) in combinations(
            run.groupby("model"), 2
        ):
            paired_scores = scores_a.merge(scores_b, on=["row_id", "label"])
            positives, negatives = (
                paired_scores[paired_scores["label"] == label] for label in (1, 0)
            )
            if min(len(positives), len(negatives)) >= 2:
                score_diffs = (
                    positives[[column]].values - negatives[column].values
                    for column in ("score_x", "score_y")
                )
                concordance_a, concordance_b = (
                    (np.sign(diff) + 1) / 2 for diff in score_diffs
                )
                placement_diffs = (
                    (concordance_a - concordance_b).mean(axis) for axis in (0, 1)
                )
                std_error = np.sqrt(
                    sum(diffs.var(ddof=1) / len(diffs) for diffs in placement_diffs)
                )
                expected.append(
                    (
                        run_id,
                        model_a,
                        model_b,
                        *concordance_a.shape,
                        concordance_a.mean(),
                        concordance_b.mean(),
                        std_error,
                    )
                )
    assert_matches_records(
        evaluation.paired_auc_comparison(spark, awkward_dir), expected
    )


def test_subgroup_metrics(spark, awkward_dir):
    scores = filter_valid_scores(table(awkward_dir, "holdout_scores")).merge(
        table(awkward_dir, "extended_visits")
    )
    expected = [
        (
            model,
            dimension,
            subgroup,
            *compute_classification_metrics(
                group["label"], group["prediction"], group["score"]
            ),
        )
        for dimension in ("site", "ptgender", "ptraccat")
        for (model, subgroup), group in scores.groupby(
            ["model", scores[dimension].fillna("nan")]
        )
    ]
    assert_matches_records(evaluation.subgroup_metrics(spark, awkward_dir), expected)


def test_site_profile(spark, awkward_dir):
    visits = table(awkward_dir, "extended_visits").query("target_2yr in (0, 1)")
    expected = []
    numeric_features = visits.loc[:, "site":"visit_note"].select_dtypes("number")
    for site, group in numeric_features.groupby(visits["site"].fillna("nan")):
        for feature, column in group.items():
            values = column.dropna()
            counts = (
                len(column),
                len(column) - len(values),
                2 * len(values) <= len(column),
                values.nunique(),
            )
            expected.append(
                (
                    site,
                    feature,
                    *counts,
                    values.median(),
                    values.mean(),
                    values.std(ddof=0),
                )
            )
    assert_matches_records(profiling.site_feature_profile(spark, awkward_dir), expected)


def test_stored_models_on_reported_outcomes(spark, small_dir):
    messages = table(small_dir, "incoming_visits").sort_values(
        ["recorded_at", "message_id"], na_position="first"
    )
    reports = table(small_dir, "outcome_reports").query("target_2yr in (0, 1)")
    reports = reports.sort_values(["reported_at", "report_id"])
    visits = pd.merge(
        *(pdf.drop_duplicates("row_id", keep="last") for pdf in (messages, reports))
    )
    expected = []
    for model, model_features, feature_matrix, leaf_values in stored_models(
        small_dir, visits
    ):
        margins = (
            model.intercept
            + (feature_matrix * model_features["coefficient"].values).sum(axis=1)
            + leaf_values.sum(axis=0)
        )
        scores = (
            leaf_values.mean(axis=0)
            if model.family == "random_forest"
            else sigmoid(margins)
        )
        expected.append(
            (
                model.model_id,
                model.family,
                *compute_classification_metrics(
                    visits["target_2yr"], scores > 0.5, scores
                ),
            )
        )
    assert_matches_records(scoring.evaluate_stored_models(spark, small_dir), expected)


def test_loss_by_round(spark, awkward_dir):
    visits = table(awkward_dir, "core_visits").query("target_2yr in (0, 1)")
    expected = []
    is_positive = visits["target_2yr"].values == 1
    for model, _, _, leaf_values in stored_models(awkward_dir, visits):
        if model.family == "gradient_boosting":
            scores = sigmoid(
                np.vstack([np.full(len(visits), model.intercept), leaf_values]).cumsum(
                    axis=0
                )
            )
            losses = -np.log(np.where(is_positive, scores, 1 - scores)).mean(axis=1)
            correct_counts = ((scores > 0.5) == is_positive).sum(axis=1)
            expected += [
                (model.model_id, n, losses[n], correct_counts[n], n == losses.argmin())
                for n in range(len(losses))
            ]
    assert_matches_records(scoring.boosting_loss_by_round(spark, awkward_dir), expected)


def test_feature_drift(spark, awkward_dir):
    messages = table(awkward_dir, "incoming_visits").drop_duplicates("message_id")
    expected = []
    for month, group in messages.groupby(messages["sent_at"].dt.to_period("M")):
        for spec in (
            table(awkward_dir, "stored_features")
            .query("feature_role == 'numeric'")
            .itertuples()
        ):
            imputed = group[spec.feature].fillna(spec.fill_value)
            key = (month.start_time.date(), spec.model_id)
            mean, stddev = imputed.mean(), imputed.std(ddof=0)
            drift = ((mean - spec.center) / spec.spread, stddev / spec.spread)
            expected.append(
                (
                    *key,
                    spec.feature,
                    len(group),
                    group[spec.feature].isna().sum(),
                    mean,
                    stddev,
                    *drift,
                )
            )
    assert_matches_records(streams.stream_feature_drift(spark, awkward_dir), expected)
