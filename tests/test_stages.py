"""Test that the `pyspark.ml` pipeline trains and scores the same as calling each step directly."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom.errors import InputError
from riskloom.jobs.common import load_core_cohort
from riskloom.models import learners
from riskloom.models.stages import (
    HoldoutSplitter,
    OutcomeClassifier,
    Oversampler,
    VisitPreparer,
)
from riskloom.presets import EXTENDED
from riskloom.sources.tables import CORE_FEATURES, read_table
from tests.helpers import assert_same_rows


def test_reloaded_pipeline_and_model_match_bundle_scores(spark, small_dir, output):
    classifier = OutcomeClassifier(
        family="cost_sensitive_boosting", settings={"trees": 3, "depth": 4}
    )
    Pipeline(
        stages=[HoldoutSplitter(), VisitPreparer(), Oversampler(), classifier]
    ).save((output / "plan").path)
    visits_df = read_table(spark, small_dir, "core_visits")
    fitted_model = Pipeline.load((output / "plan").path).fit(visits_df)
    fitted_model.save((output / "model").path)
    reloaded_model = PipelineModel.load((output / "model").path)

    training_set = load_core_cohort(spark, small_dir).split()
    booster = learners.GradientBoostingLearner(
        "cost_sensitive_boosting", trees=3, depth=4, rate=0.3, weighting="cost"
    )
    expected_df = training_set.bundle(booster.fit(training_set.balanced())).score(
        visits_df
    )
    score_cols = ["row_id", "score", "prediction"]
    assert_same_rows(
        fitted_model.transform(visits_df).select(score_cols),
        expected_df.select(score_cols),
    )
    assert_same_rows(
        reloaded_model.transform(visits_df.select(*CORE_FEATURES)).select(
            score_cols[1:]
        ),
        expected_df.select(score_cols[1:]),
    )
    split_cols = ["row_id", "label", "split"]
    assert_same_rows(
        reloaded_model.transform(visits_df).select(split_cols).dropna(),
        training_set.rows.select(split_cols),
    )


def test_reloaded_preparer_preserves_preset(spark, output):
    VisitPreparer(EXTENDED).save(output.path)
    assert VisitPreparer.load(output.path).preset == EXTENDED


def test_rejects_unknown_model_family(spark):
    with pytest.raises(InputError, match="Unknown family oracle"):
        OutcomeClassifier(family="oracle").fit(spark.range(1))
