from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskloom.models import learners
from riskloom.models.binned import NODE_SCHEMA
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.frames import create_small_df
from tests.brute_force import pairwise_auc
from tests.helpers import assert_same_rows, to_pandas, get_executed_plan
from tests.invented_rows import make_training_data


@pytest.fixture
def on_executors(monkeypatch):
    monkeypatch.setattr(learners, "MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)


def test_forest_trained_on_executors_is_independent_of_partitioning(
    spark, monkeypatch, on_executors
):
    data = make_training_data(spark)
    learner = learners.RandomForestLearner(trees=6, depth=8, groves=2)
    baseline = learner.fit(data)
    monkeypatch.setattr("riskloom.models.training_data.DEFAULT_TASK_BYTES", 2**16)
    monkeypatch.setattr("riskloom.models.training_data.LEAST_WIDTH", 1)
    assert_same_rows(
        learner.fit(replace(data, rows=data.rows.repartition(3))).nodes, baseline.nodes
    )
    scored = to_pandas(baseline.score(data.rows))
    roots = to_pandas(baseline.nodes.where("node_no = 0"))
    assert pairwise_auc(scored["label"], scored["score"]) > 0.85
    assert roots["cover"].nunique() == 6
    np.testing.assert_allclose(roots["cover"], data.counts.total, rtol=0.08)


def test_large_single_shard_model_is_scored_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("riskloom.models.trees.MAX_COLLECTED_NODES", 2)
    monkeypatch.setattr(TreeEnsemble, "whole", None)
    stump = [
        (0, 0, False, 0, 1.5, 1, 2, 4.0, 0.0),
        *((0, n, True, -1, 0.0, -1, -1, 2.0, n / 4) for n in (1, 2)),
    ]
    model = TreeEnsemble(
        "random_forest", create_small_df(spark, stump, NODE_SCHEMA), 3, 1
    )
    scored = model.score(
        spark.range(4).selectExpr("id", "array(double(id)) AS features")
    )
    assert "hashpartitioning(tile" not in get_executed_plan(scored)
    assert [row.score for row in sorted(scored.collect())] == [0.25, 0.25, 0.5, 0.5]
