"""Concurrent steps use separate scheduler pools and are cancelled together on failure."""

import threading
import time
from dataclasses import dataclass, field

import pytest

from riskloom.models.linear import LinearModel
from riskloom.session import run_in_threads
from riskloom.sources.tables import read_table


def sleep_in_task(spark, seconds):
    return (
        spark.range(0, 1, 1, 1)
        .selectExpr(f"reflect('java.lang.Thread', 'sleep', {seconds * 1000}L + id)")
        .collect()
    )


def test_failure_cancels_nested_steps_but_not_unrelated_jobs(spark):
    unrelated_results = []
    unrelated_thread = threading.Thread(
        target=lambda: unrelated_results.append(sleep_in_task(spark, 3))
    )

    def fail():
        time.sleep(1)
        raise ValueError("the first failure")

    start_time = time.monotonic()
    unrelated_thread.start()
    with pytest.raises(ValueError, match="the first failure"):
        run_in_threads(
            spark, lambda: run_in_threads(spark, lambda: sleep_in_task(spark, 60)), fail
        )
    unrelated_thread.join()
    assert time.monotonic() - start_time < 30 and len(unrelated_results) == 1


@dataclass(frozen=True)
class ScriptedLearner:
    """Stub learner whose `fit` records the scheduler pool, then pops and runs a callback from `script`, if any."""

    family: str
    script: list = field(default_factory=list, repr=False)
    pools: list = field(default_factory=list, repr=False)

    def fit(self, data):
        self.pools.append(
            data.rows.sparkSession.sparkContext.getLocalProperty("spark.scheduler.pool")
        )
        if self.script:
            self.script.pop()()
        return LinearModel([0.1] * data.width, 0.0)
