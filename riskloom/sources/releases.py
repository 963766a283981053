"""Atomic publishing of results as numbered versions.

A version's files are written directly to their final path, such as `v000003/`. The version is committed only
when a new manifest in `_manifests/`, written last, lists it. Readers use the latest complete manifest, so
they see a consistent version even if a writer is interrupted. This also holds on object stores, where
renaming a directory is neither atomic nor cheap. Each directory supports one writer at a time.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from riskloom.errors import InputError, StorageError
from riskloom.sources.folders import MANIFEST_DIR, VERSION_GLOB, Location


@dataclass(frozen=True)
class Release:
    """A published version, with the `size` in bytes and the metadata (`notes`) recorded at publish time."""

    folder: Location
    size: int
    notes: Mapping[str, Any]

    def open(self) -> Location:
        """Return the version's directory after checking that it is no smaller than its published size."""
        if self.folder.require().size() < self.size:
            raise StorageError(
                f"{self.folder.path} is incomplete: it has lost files since it was published"
            )
        return self.folder


@dataclass(frozen=True)
class Releases:
    """Tracks the versions of one result. Never deletes data; `retire` returns the directories that can be deleted."""

    location: Location

    def listed(self) -> list[Release]:
        """Return the published versions, oldest first. The last is the current version."""
        return [
            Release(self.location / name, **entry)
            for name, entry in sorted(self.location.manifest().items())
        ]

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Location]:
        """Yield the location for a new version, and commit it if the block succeeds and has written output."""
        draft = replace(self.location.next_version(), in_place=True)
        yield draft
        if draft.exists():
            self.commit(draft, **notes)

    def commit(self, draft: Location, **notes: Any) -> None:
        """Make the finished newest folder the current version."""
        self._write_manifest(
            {
                **self.location.manifest(),
                draft.name: {"size": draft.size(), "notes": notes},
            }
        )

    def drafts(self) -> list[Location]:
        """The folders begun after the current version, oldest first: of stopped writers, or of one still at work."""
        current_version = max(self.location.manifest(), default="")
        return [
            self.location / name
            for name in self.location.names(VERSION_GLOB)
            if name > current_version
        ]

    def unfinished(self) -> Location | None:
        """Return the latest of the `drafts`, or None if there are none."""
        return next(reversed(self.drafts()), None)

    def retire(self, keep: int = 1) -> list[Location]:
        """Drop all but the latest `keep` versions from the manifest, and return the `removable` directories."""
        if keep < 1:
            raise InputError("The current version cannot be retired")
        entries = sorted(self.location.manifest().items())
        if len(entries) > keep:
            self._write_manifest(dict(entries[-keep:]))
        return self.removable()

    def removable(self) -> list[Location]:
        """Return retired versions and superseded drafts. No new reader or writer will use them."""
        manifest = self.location.manifest()
        older_versions = (
            name
            for name in self.location.names(VERSION_GLOB)
            if name < max(manifest, default="")
        )
        return [self.location / name for name in older_versions if name not in manifest]

    def _write_manifest(self, versions: Mapping[str, dict]) -> None:
        replace(
            (self.location / MANIFEST_DIR).next_version(), in_place=True
        ).write_json(versions)
