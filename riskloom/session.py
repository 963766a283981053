"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import partial
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_CANCEL_INTERVAL_SECONDS = 0.02
_TRIM_INTERVAL_SECONDS = 1.0


class HeapTrimmer:
    """Releases unused driver memory to the OS during long sequences of short jobs.

    Thousands of stages leave hundreds of megabytes of freed memory on the JVM and native heaps. The process
    retains it until explicitly trimmed, and it counts against the container's memory limit. Trimming is skipped
    in local mode, where tasks share the driver's heap.
    """

    # Trigger GC once the heap exceeds HEAP_SHARE of its maximum. Spend at most TIME_SHARE of wall time trimming.
    HEAP_SHARE = 0.55
    TIME_SHARE = 0.05

    def __init__(self):
        self._lock = threading.Lock()
        self._not_before = 0.0

    def __call__(self, spark: SparkSession) -> None:
        with self._lock:
            if (
                start := time.monotonic()
            ) < self._not_before or spark.sparkContext.master.split("[")[0] == "local":
                return
            self._not_before = start + _TRIM_INTERVAL_SECONDS
        runtime = spark._jvm.java.lang.Runtime.getRuntime()
        if runtime.totalMemory() > self.HEAP_SHARE * runtime.maxMemory():
            runtime.gc()
        trim_native_heap(spark)
        self._not_before = start + max(
            (time.monotonic() - start) / self.TIME_SHARE, _TRIM_INTERVAL_SECONDS
        )


trim_driver_heap = HeapTrimmer()


def trim_native_heap(spark: SparkSession) -> bool:
    """Run `jcmd System.trim_native_heap` inside the driver JVM. Return False if the JVM does not support it."""
    jvm = spark._jvm
    try:
        # Py4J cannot access the non-public implementation class, so call through the MBeanServer interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JError:
        return False
    return True


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_threads(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run each step in its own thread and return the results in order.

    A step such as a model fit is a long sequence of short Spark jobs, so running several concurrently
    keeps the executors busy. If a step fails, the other steps' Spark jobs are cancelled and the
    exception is re-raised. Other jobs in the session are unaffected.
    """
    sc = spark.sparkContext
    job_tag = f"riskloom-{uuid.uuid4().hex}"

    def run_with_job_tag(step: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        sc.setInterruptOnCancel(True)
        return step()

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), step)
            for step in steps
        ]
        try:
            while True:
                done, running = wait(futures, _TRIM_INTERVAL_SECONDS, FIRST_EXCEPTION)
                if not running or any(
                    future.exception() is not None for future in done
                ):
                    return [future.result() for future in futures if future in done]
                trim_driver_heap(spark)
        finally:
            # A step may be between two jobs, so cancelling once is not enough.
            while wait(futures, _CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)


def map_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `work` to all items concurrently and return the results in order."""
    return run_in_threads(spark, *(partial(work, item) for item in items))


def set_scheduler_pool(spark: SparkSession, name: str) -> None:
    """Assign jobs from the calling step, and from any steps it starts, to a scheduler pool.

    Under fair scheduling each pool gets an equal share of the cores, regardless of how many jobs it is running.
    """
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
