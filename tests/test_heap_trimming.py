import threading
from unittest.mock import Mock

import pytest

from riskloom import session


def mock_session_with_heap(master, committed_mb):
    """Return a mock session and JVM runtime with `committed_mb` of a 1,000 MB driver heap committed."""
    spark = Mock()
    spark.sparkContext.master, runtime = (
        master,
        spark._jvm.java.lang.Runtime.getRuntime(),
    )
    runtime.totalMemory.return_value, runtime.maxMemory.return_value = (
        committed_mb,
        1_000,
    )
    return spark, runtime


@pytest.mark.parametrize(
    ("master", "heap", "collections"),
    [("yarn", 900, 1), ("yarn", 300, 0), ("local[4]", 900, 0)],
)
def test_gc_is_throttled_and_runs_only_for_large_cluster_driver_heap(
    monkeypatch, master, heap, collections
):
    monkeypatch.setattr(session, "trim_native_heap", Mock())
    (spark, runtime), trimmer = (
        mock_session_with_heap(master, heap),
        session.HeapTrimmer(),
    )
    trimmer.TIME_SHARE = 1e-9
    trimmer(spark)
    trimmer(spark)
    assert runtime.gc.call_count == collections
    assert session.trim_native_heap.call_count == (master == "yarn")


def test_session_is_usable_after_native_heap_trim(spark):
    session.trim_native_heap(spark)
    assert spark.range(3).count() == 3


def test_heap_is_trimmed_while_steps_run(spark, monkeypatch):
    trimmed = threading.Event()
    monkeypatch.setattr(session, "trim_driver_heap", lambda _: trimmed.set())
    assert session.run_in_threads(spark, lambda: trimmed.wait(30), lambda: "quick") == [
        True,
        "quick",
    ]
