"""Intermediate results, stored in a shared scratch directory so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import StorageError


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise StorageError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the scratch directory and return it with its lineage truncated."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that reads of wide DataFrames benefit from column pruning."""
    return _write_table(df, scratch_path(df.sparkSession, "table"))


class Workspace:
    """A temporary directory for one operator's intermediate Parquet data, deleted when the `with` block exits.

    Any result needed after the block must be materialized before it exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to the workspace and return a DataFrame backed by the written files."""
        return _write_table(df, f"{self._folder}/{uuid.uuid4().hex}")


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
