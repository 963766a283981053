"""Test atomic publishing: readers always see a complete version, even if a write is interrupted."""

import shutil
from pathlib import Path

import pytest

from riskloom.errors import InputError, StorageError
from riskloom.sources.folders import Location
from riskloom.sources.releases import Releases

ARTIFACT_FILES = ("model.json", "preprocessing/features.json")


def publish(output, number):
    with Releases(output).publish(number=number) as version_dir:
        for artifact in ARTIFACT_FILES:
            (version_dir / artifact).write_json(number)


def read_latest_artifacts(output):
    return [(output.latest() / artifact).read_json() for artifact in ARTIFACT_FILES]


@pytest.fixture(autouse=True)
def no_renames(monkeypatch):
    monkeypatch.delattr(Location, "move_to")


@pytest.mark.parametrize("kept_share", [0, 0.5])
@pytest.mark.parametrize("writes_before_stop", range(len(ARTIFACT_FILES) + 1))
def test_interrupted_write_preserves_previous_version(
    output, monkeypatch, writes_before_stop, kept_share
):
    publish(output, 11)
    original_write = Location.write_text
    remaining_writes = iter(range(writes_before_stop))

    def failing_write(target, text):
        if next(remaining_writes, None) is not None:
            return original_write(target, text)
        original_write(target, text[: int(len(text) * kept_share)])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Location, "write_text", failing_write)
        publish(output, 22)
    registry = Releases(output)
    assert (
        read_latest_artifacts(output),
        registry.unfinished().name,
        registry.removable(),
    ) == ([11, 11], "v000002", [])

    publish(output, 33)
    assert (
        read_latest_artifacts(output),
        registry.unfinished(),
        registry.removable(),
    ) == ([33, 33], None, [output / "v000002"])
    assert [release.notes["number"] for release in registry.listed()] == [11, 33]


def test_retired_versions_remain_until_explicitly_deleted(output):
    for number in range(1, 5):
        publish(output, number)
    registry = Releases(output)
    retired_dirs = registry.retire(keep=2)
    assert [
        version_dir.name for version_dir in retired_dirs if version_dir.exists()
    ] == ["v000001", "v000002"]
    for version_dir in retired_dirs:
        shutil.rmtree(version_dir.path)
    assert (read_latest_artifacts(output), registry.retire(keep=2)) == ([4, 4], [])
    publish(output, 5)
    assert [release.open().name for release in registry.listed()] == [
        "v000003",
        "v000004",
        "v000005",
    ]
    with pytest.raises(InputError, match="current version"):
        registry.retire(keep=0)


def test_rejects_version_with_missing_file(output):
    publish(output, 1)
    Path(output.path, "v000001", ARTIFACT_FILES[1]).unlink()
    with pytest.raises(StorageError, match="incomplete"):
        Releases(output).listed()[-1].open()


def test_empty_publish_creates_no_release(output):
    with Releases(output).publish():
        pass
    assert (Releases(output).listed(), Releases(output).retire(), output.latest()) == (
        [],
        [],
        output,
    )
