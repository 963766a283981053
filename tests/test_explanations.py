import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.explain.kernel_shap import explain_margins
from riskloom.models.kernel import KernelModel
from tests.brute_force import shapley_values, make_tree_value_function
from tests.helpers import assert_same_rows, to_pandas, table

NODE_SCHEMA = (
    "tree_no int, node_no int, is_leaf boolean, feature_no int, threshold double, "
    "left_no int, right_no int, cover double, leaf_value double"
)


def get_raw_feature_values(data_dir, visits):
    """Compute exact Shapley values for the stored tree models by enumerating all feature coalitions."""
    features = table(data_dir, "stored_features")
    nodes = table(data_dir, "stored_nodes")
    results = []
    for model in (
        table(data_dir, "stored_models")
        .query("family != 'logistic_regression'")
        .itertuples()
    ):
        inputs = list(
            features[features["model_id"] == model.model_id]
            .sort_values("feature_no")
            .itertuples()
        )
        points = np.column_stack(
            [(raw_input(visits, spec) - spec.center) / spec.spread for spec in inputs]
        )
        model_nodes = nodes[nodes["model_id"] == model.model_id]
        divisor = (
            model_nodes["tree_no"].nunique() if model.family == "random_forest" else 1
        )
        value_fn = make_tree_value_function(model_nodes, points)
        values = shapley_values(value_fn, len(inputs)) / divisor
        base = value_fn(frozenset()) / divisor + model.intercept
        for n, spec in enumerate(inputs):
            keys = {
                "model_id": model.model_id,
                "row_id": visits["row_id"],
                "feature": spec.feature,
                "feature_no": n,
            }
            results.append(
                pd.DataFrame(
                    {
                        **keys,
                        "value": points[:, n],
                        "shap": values[:, n],
                        "base_value": base,
                    }
                )
            )
    return pd.concat(results, ignore_index=True)


def raw_input(visits, spec):
    if spec.feature != "ptgender":
        return visits[spec.feature].fillna(spec.fill_value)
    codes = {category: code for code, category in enumerate(spec.categories)}
    return visits["ptgender"].fillna("nan").map(codes).fillna(len(codes))


def assert_matches_expected(result, expected):
    assert_same_rows(
        result, pa.Table.from_pandas(expected[result.columns], preserve_index=False)
    )


@pytest.fixture(scope="module")
def attributions(awkward_dir):
    return get_raw_feature_values(awkward_dir, table(awkward_dir, "core_visits"))


@pytest.fixture(scope="module")
def ranked(attributions):
    abs_shap = attributions.assign(size=attributions["shap"].abs()).groupby(
        ["model_id", "feature_no", "feature"]
    )["size"]
    importance = abs_shap.agg(
        mean_abs_shap="mean", explained_rows="count"
    ).reset_index()
    by_model = importance.groupby("model_id")["mean_abs_shap"]
    return importance.assign(
        share=importance["mean_abs_shap"] / by_model.transform("sum"),
        place=by_model.rank("first", ascending=False),
    )


def test_kernel_shap_values_match_brute_force(spark):
    rng = np.random.default_rng(5)
    landmarks = rng.normal(size=(6, 4))
    weights = rng.normal(size=6)
    points = rng.normal(size=(5, 4))
    points[0, 0] = 1e6
    model = KernelModel(0.3, landmarks.tolist(), weights.tolist(), intercept=-0.2)
    background = np.stack(np.meshgrid(*points.T), axis=-1).reshape(-1, 4)

    def evaluate_coalition(coalition):
        imputed = np.where(
            np.isin(range(4), list(coalition)), points[:, None], background
        )
        return (
            np.exp(-0.3 * ((imputed[:, :, None] - landmarks) ** 2).sum(axis=3))
            @ weights
        ).mean(axis=1) - 0.2

    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "row_id long, features array<double>"
    )
    result = to_pandas(
        explain_margins(model, model.score(df), df, list("abcd")).orderBy(
            "row_id", "feature"
        )
    )
    np.testing.assert_allclose(
        result["shap"], shapley_values(evaluate_coalition, 4).ravel(), atol=1e-11
    )
    totals = result.groupby("row_id").agg(
        {"shap": "sum", "base_value": "first", "margin": "first"}
    )
    np.testing.assert_allclose(
        totals["shap"] + totals["base_value"], totals["margin"], atol=1e-10
    )
