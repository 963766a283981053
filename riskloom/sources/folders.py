"""Paths on any Hadoop-compatible file system, with atomic writes."""

import csv
import io
import json
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing, suppress
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import StorageError

VERSION_GLOB = "v" + "[0-9]" * 6

# Subdirectory of a versioned directory that holds the numbered manifests of published versions.
MANIFEST_DIR = "_manifests"


@dataclass(frozen=True)
class Location:
    """A write-once file or directory. Existing data is never overwritten or deleted.

    Writes go to a hidden sibling path that is renamed on completion, so partial output is never visible. Like
    Spark's streaming checkpoints, this assumes a single writer and a file system with atomic renames.

    Attributes:
        in_place: Write directly to this path and its children, without staging. For use when a separate
            commit mechanism tells readers that the output is complete.
    """

    spark: SparkSession
    path: str
    in_place: bool = field(default=False, compare=False)

    def __truediv__(self, name: str) -> "Location":
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require(self) -> "Location":
        if not self.exists():
            raise StorageError(f"{self.path} is missing")
        return self

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in matches)

    def next_version(self) -> "Location":
        """Return the next numbered version path in this directory, for output that each run regenerates."""
        versions = self.names(VERSION_GLOB)
        return self / f"v{int(versions[-1][1:]) + 1 if versions else 1:06d}"

    def manifest(self) -> dict[str, dict]:
        """Return the latest manifest that `Releases` wrote in this directory, keyed by version.

        Manifests truncated by an interrupted write are skipped.
        """
        for name in reversed((self / MANIFEST_DIR).names(VERSION_GLOB)):
            with suppress(json.JSONDecodeError):
                return (self / MANIFEST_DIR / name).read_json()
        return {}

    def latest(self) -> "Location":
        """Return the latest published version in this directory, or the directory itself if there is none."""
        versions = self.manifest()
        return self / max(versions) if versions else self

    def create(self, write_fn: Callable[["Location"], Any]) -> None:
        """Call `write_fn` on a staging path and atomically rename it to this one, or write directly if `in_place`."""
        self._refuse_existing()
        if self.in_place:
            write_fn(self)
            return
        staging = (
            Location(self.spark, self._hadoop_path.getParent().toString() or ".")
            / f"_{uuid.uuid4().hex}"
        )
        write_fn(staging)
        staging.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Atomically rename this location to `target`, which must not exist."""
        target._refuse_existing()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise StorageError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        def write(staging: Location) -> None:
            with closing(
                self._file_system.create(staging._hadoop_path, False)
            ) as stream:
                stream.write(text.encode())

        self.create(write)

    def write_csv(self, rows: Iterable[Iterable]) -> None:
        """Write a small report as a single CSV file."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(rows)
        self.write_text(buffer.getvalue())

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=2))

    def read_text(self) -> str:
        with closing(self._file_system.open(self.require()._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_csv(self) -> list[dict[str, str]]:
        """Read a small CSV report as one dict per row, keyed by column name."""
        return list(csv.DictReader(io.StringIO(self.read_text())))

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_parquet(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        self.create(lambda staging: df.write.parquet(staging.path))
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read_parquet(self) -> DataFrame:
        return self.spark.read.parquet(self.require().path)

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _refuse_existing(self) -> None:
        if self.exists():
            raise StorageError(f"{self.path} already exists; choose a new path")
