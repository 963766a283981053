"""An append-only directory whose entries are committed atomically, without renames.

Each entry is written directly to its final path, with an empty `.begun` marker created before the write and
a `.done` marker after it. An empty file cannot be partially written, so this is also safe on object stores.
Output from an interrupted writer is never read, reused or deleted; a retry gets its own directory,
such as `prepared~2`. A directory without markers, e.g. one moved in manually, is treated as committed.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain, count

from riskloom.errors import StorageError
from riskloom.sources.folders import Location

MARKER_DIR = "_journal"

_ATTEMPT_SEPARATOR = "~"


@dataclass(frozen=True)
class Journal:
    """A store of named, immutable entries. Supports concurrent readers and one writer at a time per name."""

    location: Location

    def entries(self, pattern: str = ".*") -> dict[str, Location]:
        """Return the directory of each committed entry whose name matches the regex `pattern`, sorted by name."""
        committed = (
            (dir_name.partition(_ATTEMPT_SEPARATOR)[0], dir_name)
            for dir_name, is_committed in self._folders().items()
            if is_committed
        )
        return {
            name: self.location / dir_name
            for name, dir_name in sorted(committed)
            if re.fullmatch(pattern, name)
        }

    def unfinished(self) -> list[Location]:
        """Return interrupted or in-progress attempts. They are safe to delete only when no writer is active."""
        return [
            self.location / dir_name
            for dir_name, is_committed in self._folders().items()
            if not is_committed
        ]

    @contextmanager
    def add(self, name: str) -> Iterator[Location]:
        """Yield the output location for a new entry, and commit the entry if the block succeeds."""
        if _ATTEMPT_SEPARATOR in name or name.startswith(("_", ".")):
            raise StorageError(
                f"An entry's name cannot hold {_ATTEMPT_SEPARATOR} or start with _ or a dot: {name}"
            )
        if name in self.entries():
            raise StorageError(
                f"{(self.location / name).path} already exists; choose a new path"
            )
        root = replace(self.location, in_place=True)
        attempts = chain(
            [name], (f"{name}{_ATTEMPT_SEPARATOR}{number}" for number in count(2))
        )
        dir_name = next(
            attempt
            for attempt in attempts
            if not (root / MARKER_DIR / f"{attempt}.begun").exists()
        )
        (root / MARKER_DIR / f"{dir_name}.begun").write_text("")
        yield root / dir_name
        (root / MARKER_DIR / f"{dir_name}.done").write_text("")

    def _folders(self) -> dict[str, bool]:
        """Map each directory name to whether it is committed.

        Directories are listed before markers, so a concurrent write is never seen without its `.begun` marker.
        """
        dir_names = self.location.names("[^_.]*")
        markers = set((self.location / MARKER_DIR).names())
        return {
            name: f"{name}.done" in markers or f"{name}.begun" not in markers
            for name in dir_names
        }
