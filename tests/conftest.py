import os
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.models import learners
from riskloom.session import build_session
from riskloom.sources.folders import Location
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for large datasets."""
    monkeypatch.setattr("riskloom.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("riskloom.operators.joins.ROWS_PER_SALT", 20)
    monkeypatch.setattr("riskloom.operators.encoding.INLINE_BYTES", 200)
    monkeypatch.setattr("riskloom.operators.logistic.MAX_TASK_ROWS", 60)
    monkeypatch.setattr("riskloom.operators.neighbors.MIN_CELL_ROWS", 40)
    monkeypatch.setattr("riskloom.operators.neighbors.MAX_CELL_ROWS", 40)
    monkeypatch.setattr("riskloom.operators.splitting.BITS_PER_PASS", 4)
    monkeypatch.setattr("riskloom.models.trees.MAX_BROADCAST_NODES", 2_000)
    monkeypatch.setattr("riskloom.models.catalog.MODELS_PER_WAVE", 2)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def quick_learners(monkeypatch):
    """Patch the six learners to use fewer trees and landmarks, which speeds up workflow tests."""
    learner_overrides = {
        "LOGISTIC_REGRESSION": learners.LOGISTIC_REGRESSION,
        "RANDOM_FOREST": replace(learners.RANDOM_FOREST, trees=20, depth=6, groves=2),
        "GRADIENT_BOOSTING": replace(learners.GRADIENT_BOOSTING, trees=5),
        "COST_SENSITIVE_BOOSTING": replace(learners.COST_SENSITIVE_BOOSTING, trees=3),
        "HISTOGRAM_BOOSTING": replace(learners.HISTOGRAM_BOOSTING, trees=3),
        "KERNEL_SVM": replace(learners.KERNEL_SVM, landmarks=32, max_iterations=10),
    }
    for name, learner in learner_overrides.items():
        monkeypatch.setattr(learners, name, learner)
    monkeypatch.setattr(learners, "LEARNERS", tuple(learner_overrides.values()))
    return learners.LEARNERS


@pytest.fixture
def forget_last_batch(output):
    """Return a function that simulates a crash between writing the last batch and committing its checkpoint."""

    def delete_last_commit():
        commits_dir = Path(output.path, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit
