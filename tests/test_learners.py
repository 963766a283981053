import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from riskloom.errors import StorageError
from riskloom.jobs import training
from riskloom.jobs.common import load_core_cohort
from riskloom.models import learners
from riskloom.models.bundle import ModelBundle
from riskloom.models.training_data import TASK_BYTES_SETTING
from riskloom.operators.labels import ClassCounts
from riskloom.session import map_concurrently
from riskloom.sources.tables import read_table
from tests.brute_force import FEATURES, clean_visits, pairwise_auc, sigmoid
from tests.helpers import assert_same_rows, to_pandas, table


@pytest.fixture(scope="module")
def training_set(spark, small_dir):
    return load_core_cohort(spark, small_dir).split()


@pytest.fixture(scope="module")
def data(training_set):
    return training_set.balanced()


def test_only_training_rows_are_oversampled(training_set, data):
    balanced_pdf = to_pandas(data.rows)
    assert set(balanced_pdf["row_id"][~balanced_pdf["is_synthetic"]]) == set(
        to_pandas(training_set.part("train"))["row_id"]
    )
    assert (
        tuple(balanced_pdf.groupby("label").size())
        == data.counts
        == training_set.train_counts.balanced()
    )


def test_task_count_scales_with_row_count_and_width(spark, data):
    million_row_data = replace(data, counts=ClassCounts(2**19, 2**19))
    assert (
        million_row_data.tasks(),
        million_row_data.tasks(expanded_width=learners.KERNEL_SVM.landmarks),
    ) == (4, 16)
    assert replace(data, counts=ClassCounts(100 * 2**19, 100 * 2**19)).tasks() == 400
    assert (
        million_row_data.tasks(expanded_width=1_024)
        == replace(million_row_data, width=1_024).tasks()
        == 64
    )
    spark.conf.set(TASK_BYTES_SETTING, 2**16)
    try:
        assert data.laid_out("none").rdd.getNumPartitions() == -(
            -data.counts.total // 128
        )
    finally:
        spark.conf.unset(TASK_BYTES_SETTING)


def test_all_learners_share_one_cached_partition_layout(spark, data, quick_learners):
    fresh_data = replace(data, layouts={})
    map_concurrently(
        spark,
        lambda learner: learner.fit(replace(fresh_data, positive_weight=2.0)),
        quick_learners,
    )
    assert len(fresh_data.layouts) == 1


def test_feature_expansion_uses_separate_layout_with_more_partitions(data, monkeypatch):
    monkeypatch.setattr(
        "riskloom.models.training_data.DEFAULT_TASK_BYTES", 256 * data.counts.total
    )
    fresh_data = replace(data, layouts={})
    replace(learners.GRADIENT_BOOSTING, trees=1).fit(fresh_data)
    replace(learners.KERNEL_SVM, max_iterations=1).fit(fresh_data)
    assert [df.rdd.getNumPartitions() for df in fresh_data.layouts.values()] == [2, 8]


def test_learning_rate_scales_only_trees_after_initial_estimate(data):
    def fit_and_collect_leaves(learning_rate):
        nodes_df = (
            replace(learners.GRADIENT_BOOSTING, trees=2, rate=learning_rate)
            .fit(data)
            .nodes
        )
        return to_pandas(nodes_df.where("is_leaf").orderBy("tree_no", "node_no"))

    unscaled = fit_and_collect_leaves(1.0)
    scaled = fit_and_collect_leaves(0.1)
    np.testing.assert_allclose(
        scaled["leaf_value"],
        unscaled["leaf_value"] * np.where(unscaled["tree_no"], 0.1, 1),
    )


@pytest.mark.parametrize(
    ("iterations", "warned"), [(3, True), (learners.KERNEL_SVM.max_iterations, False)]
)
def test_kernel_svm_converges_or_warns(data, caplog, iterations, warned):
    replace(learners.KERNEL_SVM, landmarks=32, max_iterations=iterations).fit(data)
    assert ("did not converge" in caplog.text) == warned


def test_logistic_regression_converges_to_optimum(data):
    model = learners.LOGISTIC_REGRESSION.fit(data)
    train_pdf = to_pandas(data.rows)
    feature_matrix = np.stack(train_pdf["features"])
    residual = (
        sigmoid(feature_matrix @ model.coefficients + model.intercept)
        - train_pdf["label"]
    )
    np.testing.assert_allclose(
        [*(residual @ feature_matrix + model.coefficients), residual.sum()],
        0,
        atol=0.05,
    )


@pytest.mark.parametrize(
    ("name", "estimator"),
    [
        ("RANDOM_FOREST", RandomForestClassifier),
        ("COST_SENSITIVE_BOOSTING", GBTClassifier),
    ],
)
def test_node_table_scores_match_mllib(
    training_set, data, quick_learners, monkeypatch, name, estimator
):
    fitted_models, original_fit = [], estimator.fit

    def recording_fit(self, df):
        fitted_models.append(model := original_fit(self, df))
        return model

    monkeypatch.setattr(estimator, "fit", recording_fit)
    df = training_set.rows.orderBy("row_id")
    scores = to_pandas(getattr(learners, name).fit(data).score(df))["score"]
    vectors_df = df.select(array_to_vector("features").alias("features"))
    probability = vector_to_array("probability")[1].alias("score")
    expected = [
        to_pandas(model.transform(vectors_df).select(probability))["score"]
        for model in fitted_models
    ]
    np.testing.assert_allclose(scores, np.mean(expected, axis=0), atol=1e-12)


def test_reload_preserves_scores_for_every_model_family(
    spark, small_dir, training_set, data, quick_learners, output
):
    visits_df = read_table(spark, small_dir, "core_visits")

    def assert_round_trip(learner):
        bundle = training_set.bundle(learner.fit(data))
        bundle.save(output / learner.family)
        reloaded_scores_df = ModelBundle.load(output / learner.family).score(
            visits_df.select(*reversed(visits_df.columns))
        )
        score_cols = ["row_id", "score", "prediction"]
        assert sorted(reloaded_scores_df.select(score_cols).collect()) == sorted(
            bundle.score(visits_df).select(score_cols).collect()
        )

    map_concurrently(spark, assert_round_trip, quick_learners)
    for i, excluded_pattern in enumerate(
        ["model.json", "features.json", "nodes", "part-00000-*"]
    ):
        incomplete_dir = output / f"partial-{i}"
        shutil.copytree(
            (output / "random_forest").path,
            incomplete_dir.path,
            ignore=shutil.ignore_patterns(excluded_pattern),
        )
        with pytest.raises(StorageError, match="missing|incomplete"):
            ModelBundle.load(incomplete_dir)


def test_models_are_independent_of_input_partitioning(
    spark, small_dir, tmp_path, training_set, data, quick_learners
):
    read_table(spark, small_dir, "core_visits").repartition(11).write.parquet(
        str(tmp_path / "core_visits.parquet")
    )
    repartitioned_data = load_core_cohort(spark, str(tmp_path)).split().balanced()

    def assert_same_scores(learner):
        assert_same_rows(
            *(
                learner.fit(dataset).score(training_set.rows).drop("features")
                for dataset in (data, repartitioned_data)
            )
        )

    map_concurrently(spark, assert_same_scores, quick_learners)


@pytest.mark.parametrize(
    "job",
    [
        training.logistic_regression_scores,
        training.random_forest_scores,
        training.gradient_boosting_scores,
        training.cost_sensitive_boosting_scores,
        training.histogram_boosting_scores,
        training.kernel_svm_scores,
    ],
)
def test_every_labelled_visit_is_scored(spark, awkward_dir, quick_learners, job):
    visits = clean_visits(table(awkward_dir, "core_visits"))
    scored = to_pandas(job(spark, awkward_dir)).set_index("row_id")
    assert sorted(scored.index) == sorted(visits.index)
    assert scored["score"].between(0, 1).all()
    assert (
        scored.join(visits[FEATURES]).groupby(FEATURES)["score"].nunique() == 1
    ).all()
    if "margin" in scored:
        assert (scored["prediction"] == (scored["margin"] > 0)).all()
        assert scored.sort_values("margin")["score"].is_monotonic_increasing
    else:
        assert (scored["prediction"] == (scored["score"] > 0.5)).all()
    if "positive_weight" in scored:
        assert set(scored["positive_weight"]) == {
            (visits["label"] == 0).sum() / visits["label"].sum()
        }


def test_reloaded_forest_scores_labelled_and_unlabelled_visits(
    spark, awkward_dir, quick_learners
):
    scored = to_pandas(training.saved_model_round_trip(spark, awkward_dir))
    assert sorted(scored["row_id"]) == sorted(
        table(awkward_dir, "extended_visits")["row_id"]
    )
    assert (scored["score"] == scored["reloaded_score"]).all()
    assert (scored["label"].isna() == (scored["split"] == "unlabelled")).all()


def test_reloaded_forest_meets_minimum_auc_on_test_split(
    spark, medium_dir, quick_learners
):
    test_scores = to_pandas(training.saved_model_round_trip(spark, medium_dir)).query(
        "split == 'test'"
    )
    assert pairwise_auc(test_scores["label"], test_scores["reloaded_score"]) >= 0.76
