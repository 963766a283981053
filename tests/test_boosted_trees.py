from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from riskloom.models import learners
from riskloom.models.binned import GrowingTree
from tests.helpers import to_pandas
from tests.invented_rows import make_training_data


@pytest.mark.parametrize(
    "booster",
    [
        replace(learners.COST_SENSITIVE_BOOSTING, trees=10, depth=3),
        replace(learners.HISTOGRAM_BOOSTING, trees=2),
    ],
)
def test_blockwise_boosting_for_large_inputs_matches_mllib(spark, monkeypatch, booster):
    data = make_training_data(spark)
    expected = booster.fit(data)
    monkeypatch.setattr(learners, "MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    actual = booster.fit(data)
    scores = (
        to_pandas(model.score(data.rows).orderBy("row_id"))["score"]
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*scores, atol=1e-7)
    np.testing.assert_allclose(
        *(
            to_pandas(model.nodes.where("node_no = 0"))["cover"]
            for model in (actual, expected)
        )
    )
    assert actual.node_count == actual.nodes.count()


def test_small_and_large_trees_route_rows_to_correct_leaves():
    rng = np.random.default_rng(0)
    tree = GrowingTree.leaves()
    bins = rng.integers(0, 255, (5, 400), np.uint8)
    node = np.zeros(400, int)
    for level in range(9):
        feature, threshold = rng.integers(0, [[5], [255]], (2, 2**level))
        tree = tree.split(np.arange(2**level) + 2**level - 1, feature, threshold)
        offset = node - (2**level - 1)
        node = (
            2 * node + 1 + (bins[feature[offset], np.arange(400)] > threshold[offset])
        )
        assert (tree.reached(bins) == node).all()
