"""Test that the exported tables alone reproduce the trained model's scores and explanations for raw visits."""

import numpy as np
import pytest

from riskloom.errors import StorageError
from riskloom.models.bundle import ModelBundle
from riskloom.models.catalog import load_models
from riskloom.models.export import export_model
from riskloom.models.kernel import KernelModel
from riskloom.models.linear import LinearModel
from riskloom.operators.encoding import TextEncoder, Vocabulary
from riskloom.operators.frames import create_small_df
from riskloom.operators.preprocessing import CATEGORICAL, NUMERIC, Feature, Preprocessor
from riskloom.sources.tables import read_table
from tests.helpers import assert_same_rows, table


def sum_leaf_values(nodes, points):
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def traverse(node):
        if node.is_leaf:
            return node.leaf_value
        goes_left = (
            points[:, node.feature_no] - node.center
        ) / node.spread <= node.threshold
        return np.where(
            goes_left,
            *(
                traverse(nodes_by_key[node.tree_no, child])
                for child in (node.left_no, node.right_no)
            )
        )

    return sum(traverse(node) for node in nodes_by_key.values() if node.node_no == 0)


def test_linear_model_export_preserves_dictionary_encoding(spark, output):
    entries = [("site", 2, "c"), ("site", 0, "a"), ("site", 1, "b")]
    dictionary = create_small_df(
        spark, entries, "feature string, code bigint, text_value string"
    )
    features = [Feature("site", CATEGORICAL), Feature("age", NUMERIC, 70.0, 72.0, 8.0)]
    preprocessor = Preprocessor(
        features, TextEncoder({"site": Vocabulary(3, None, 100)}, dictionary)
    )
    bundle = ModelBundle(preprocessor, LinearModel([0.5, -1.0], 0.25))
    export_model(bundle, output, model_id=7)
    (models,) = load_models(spark, output.path)
    visits = create_small_df(
        spark,
        [("a", 60.0), ("c", None), ("unseen", 80.0), (None, 75.0)],
        "site string, age double",
    )
    assert_same_rows(models[7].score(visits), bundle.score(visits))


def test_export_rejects_kernel_model(output):
    model = ModelBundle(
        Preprocessor([], TextEncoder({})), KernelModel(1.0, [[0.0]], [1.0], 0.0)
    )
    with pytest.raises(StorageError, match="cannot be exported"):
        export_model(model, output)
    assert not output.exists()
