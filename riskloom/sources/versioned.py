"""Versioned Parquet tables with overwrite, upsert and compaction."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from riskloom.errors import StorageError
from riskloom.sources.folders import Location
from riskloom.sources.journal import Journal

_VERSION_PATTERN = r"\d+\.(whole|changes)"


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered Parquet versions, each a full snapshot (`.whole`) or a delta (`.changes`).

    Each write commits a new version to a `Journal` without modifying existing ones, so an interrupted write
    leaves the table unchanged and the cost of an upsert is proportional to its input. Nothing is renamed or
    deleted: `removable` lists the versions that the table's owner can clean up.

    Attributes:
        key: Primary key columns. If empty, upserts are append-only.
        check_every: Number of deltas between compaction checks. Compaction runs only once the deltas
            total at least the size of the snapshot, so a row is rewritten only a few times on average.
    """

    location: Location
    key: Sequence[str] = ()
    check_every: int = 32

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        versions = self._live_versions()
        if not versions:
            raise StorageError(f"No table is stored at {self.location.path}")
        paths = [version_dir.path for version_dir in versions.values()]
        if len(paths) == 1 or not self.key:
            return self.location.spark.read.parquet(*paths)
        snapshot_df = self.location.spark.read.parquet(paths[0])
        latest_first_window = Window.partitionBy(*self.key).orderBy(desc("_file"))
        latest_changes_df = (
            self.location.spark.read.schema(snapshot_df.schema)
            .parquet(*paths[1:])
            .withColumn("_file", col("_metadata.file_path"))
            .withColumn("_age", row_number().over(latest_first_window))
            .filter(col("_age") == 1)
            .drop("_file", "_age")
        )
        return latest_changes_df.unionByName(
            snapshot_df.join(latest_changes_df, list(self.key), "left_anti")
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot, read back from storage."""
        return self._write(rows, self._next_version(), "whole")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique within `rows`.

        Streaming callers pass the batch ID as `version` so that replayed batches are skipped.
        """
        if version is None:
            version = self._next_version()
        elif version < self._next_version():
            return
        self._write(rows, version, "changes" if self.exists() else "whole")
        snapshot, *deltas = self._live_versions().values()
        compaction_check_due = deltas and len(deltas) % self.check_every == 0
        if (
            compaction_check_due
            and sum(delta.size() for delta in deltas) >= snapshot.size()
        ):
            self._write(self.read(), version, "whole")

    def removable(self) -> list[Location]:
        """Return versions older than the latest snapshot and incomplete writes that have been superseded.

        New readers and writers never access these versions.
        """
        live_versions = self._live_versions()
        # Exclude the latest version, since its compaction may still be in progress.
        latest_version = max(map(_parse_version_number, live_versions), default=0)
        names = self.location.names("[0-9]*.{whole,changes}*")
        older_dirs = (
            self.location / name
            for name in names
            if _parse_version_number(name) < latest_version
        )
        return [
            version_dir
            for version_dir in older_dirs
            if version_dir not in live_versions.values()
        ]

    def _write(self, rows: DataFrame, version: int, version_type: str) -> DataFrame:
        with Journal(self.location).add(
            f"{version:010d}.{version_type}"
        ) as version_dir:
            return version_dir.write_parquet(rows)

    def _live_versions(self) -> dict[str, Location]:
        """Return the latest snapshot, followed by the deltas written after it."""
        versions = Journal(self.location).entries(_VERSION_PATTERN)
        snapshots = [name for name in versions if name.endswith(".whole")]
        return {
            name: version_dir
            for name, version_dir in versions.items()
            if snapshots and name >= snapshots[-1]
        }

    def _next_version(self) -> int:
        return max(map(_parse_version_number, self._live_versions()), default=-1) + 1


def _parse_version_number(version: str) -> int:
    return int(version.partition(".")[0])
