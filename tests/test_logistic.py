"""Test logistic regression fits. The objective is convex, so a zero gradient proves optimality."""

import numpy as np
import pytest

from riskloom.errors import InputError
from riskloom.jobs import evaluation, training
from riskloom.operators.logistic import fit_logistic
from tests.brute_force import (
    FEATURES,
    clean_visits,
    sigmoid,
    standardize,
    filter_valid_scores,
)
from tests.helpers import assert_same_rows, to_pandas, table


def assert_optimal(visits, terms):
    coefficients = terms.set_index("term")["coefficient"][
        [*FEATURES, "intercept"]
    ].to_numpy()
    design_matrix = np.column_stack([visits[FEATURES], np.ones(len(visits))])
    sample_weight = len(visits) / (
        2 * visits.groupby("label")["label"].transform("size")
    )
    gradient = (
        sample_weight * (sigmoid(design_matrix @ coefficients) - visits["label"])
    ) @ design_matrix + np.append(coefficients[:-1], 0)
    np.testing.assert_allclose(gradient, 0, atol=1e-8)


@pytest.fixture(params=["groups within tasks", "groups across tasks"])
def either_path(request):
    if request.param == "groups across tasks":
        request.getfixturevalue("as_if_large")


def test_pooled_coefficients(spark, awkward_dir):
    visits = standardize(clean_visits(table(awkward_dir, "core_visits")))
    assert_optimal(
        visits, to_pandas(training.logistic_coefficients(spark, awkward_dir))
    )


def test_rejects_single_class_input(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/core_visits.parquet").where(
        "target_2yr = 0"
    ).write.parquet(str(tmp_path / "core_visits.parquet"))
    with pytest.raises(InputError, match="Label 1 has 0 rows"):
        training.logistic_coefficients(spark, str(tmp_path))


def test_logs_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr("riskloom.operators.logistic.MAX_ITERATIONS", 2)
    df = spark.range(10).selectExpr(
        "array(double(id)) AS features", "double(id > 4) AS goal", "1D AS weight"
    )
    fit_logistic(df, width=1, penalty=0.01)
    assert "did not converge in 2 iterations" in caplog.text


def test_coefficients_per_site(spark, awkward_dir, either_path):
    visits = standardize(clean_visits(table(awkward_dir, "extended_visits")))
    visits_by_site = {
        site: group
        for site, group in visits.groupby(visits["site"].fillna("nan"))
        if group["label"].nunique() == 2
    }
    terms_by_site = dict(
        list(
            to_pandas(training.site_logistic_models(spark, awkward_dir)).groupby("site")
        )
    )
    assert terms_by_site.keys() == visits_by_site.keys()
    for site, group in visits_by_site.items():
        assert set(terms_by_site[site]["site_rows"]) == {len(group)}
        assert_optimal(group, terms_by_site[site])


def test_large_group_fits_are_independent_of_batch_size(
    spark, awkward_dir, as_if_large, monkeypatch
):
    single_batch_df = training.site_logistic_models(spark, awkward_dir)
    assert single_batch_df.where("site_rows > 60 AND term = 'intercept'").count() > 1
    monkeypatch.setattr("riskloom.operators.logistic._GROUPS_PER_WAVE", 1)
    assert_same_rows(training.site_logistic_models(spark, awkward_dir), single_batch_df)


def test_calibration_per_logged_model(spark, awkward_dir, either_path):
    groups = filter_valid_scores(table(awkward_dir, "holdout_scores")).groupby(
        ["run_id", "model"]
    )
    fits = to_pandas(evaluation.platt_calibration(spark, awkward_dir))
    assert (
        len(fits)
        == ((groups["label"].nunique() == 2) & (groups["score"].nunique() > 1)).sum()
    )
    for fit in fits.itertuples():
        group = groups.get_group((fit.run_id, fit.model))
        label, score = group["label"], group["score"]
        assert (fit.positives, fit.negatives) == (label.sum(), len(group) - label.sum())
        calibrated = sigmoid(fit.slope * score + fit.intercept)
        residual = calibrated - np.where(
            label, (fit.positives + 1) / (fit.positives + 2), 1 / (fit.negatives + 2)
        )
        np.testing.assert_allclose(
            [residual.sum(), residual @ (score - score.mean()) / score.std()],
            0,
            atol=1e-7,
        )
        assert fit.brier_before == pytest.approx(((label - score) ** 2).mean())
        assert fit.brier_after == pytest.approx(((label - calibrated) ** 2).mean())
