from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from riskloom.errors import StorageError
from riskloom.jobs import scoring
from riskloom.sources.scratch import Workspace, materialize, get_scratch_dir
from riskloom.sources.tables import read_table
from riskloom.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows


def entries(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def read_as_dict(table):
    return dict(table.read().collect())


def test_upsert_replaces_by_key_across_compaction(spark, output):
    table = VersionedTable(output, ["key"], check_every=3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"b": 2},
        {"b": 3, "c": 3},
        {"a": 4},
        {},
        {"c": 6},
    ):
        table.upsert(entries(spark, **changes))
        expected.update(changes)
        assert read_as_dict(table) == expected
    assert len(output.names("*.whole")) == 2


def test_upsert_skips_replayed_version(spark, output):
    table = VersionedTable(output, ["key"])
    for version, value in ((0, 1), (1, 2), (1, 3)):
        table.upsert(entries(spark, a=value), version)
    assert read_as_dict(table) == {"a": 2}


def test_failed_write_leaves_table_unchanged(spark, output):
    table = VersionedTable(output, ["key"])
    table.replace(entries(spark, a=1))
    failing_df = entries(spark, a=2, b=2).withColumn(
        "value", expr("if(key = 'b', raise_error('lost'), value)")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert read_as_dict(table) == {"a": 1}
    table.upsert(entries(spark, b=2))
    assert read_as_dict(table) == {"a": 1, "b": 2}


def test_existing_files_are_never_overwritten(spark, output):
    (output / "note.json").write_json({"kept": True})
    with pytest.raises(StorageError, match="already exists"):
        output.write_parquet(entries(spark, a=1))
    assert (output / "note.json").read_json() == {"kept": True}


def test_reading_missing_table_raises(output):
    with pytest.raises(StorageError, match="No table is stored"):
        VersionedTable(output).read()


def test_csv_report_is_written_as_single_file(output):
    (output / "report.csv").write_csv([("key", "value"), ("a", 1), ("b", 2)])
    assert Path(output.path, "report.csv").read_text() == "key,value\na,1\nb,2\n"
    assert output.names() == ["report.csv"]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_rerun_overwrites_predictions(spark, small_dir, awkward_dir, output):
    scoring.score_incoming_visits(spark, awkward_dir, output.path)
    scoring.score_incoming_visits(spark, small_dir, output.path)
    assert_same_rows(
        VersionedTable(output).read(), scoring.score_incoming_visits(spark, small_dir)
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as outer:
        outer_df = outer.store(entries(spark, a=1))
        with Workspace(spark) as inner:
            inner_df = inner.store(outer_df)
            materialized_df = materialize(inner_df)
        assert not any(
            Path(uri.removeprefix("file:")).exists() for uri in inner_df.inputFiles()
        )
        assert outer_df.collect() == materialized_df.collect() == [("a", 1)]
