import gzip

import pytest
from riskloom.jobs import ingestion

# Synthetic uploads, intentionally malformed.
UPLOADS = {
    "first.csv": 'rid,age,target_2yr\r\n1,70.5,1\r\n\r\n2,"7"1,0\r\n3,NA,0,extra\r\n4\r\n',
    "no_target.csv": "rid,age\n5,60\n",
    "reordered.csv": "﻿target_2yr,note,rid\n0,é,6",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "uploads").mkdir()
    return tmp_path / "uploads"


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_uploads(folder, *names):
    for name in names:
        (folder / name).write_bytes(UPLOADS[name].encode())


def assert_all_uploads_stored(store):
    visits = store.visits().select("rid", "line_no", "age", "target_2yr")
    assert sorted(map(tuple, visits.collect())) == [
        (1, 2, 70.5, 1.0),
        (4, 6, None, None),
        (6, 2, None, 0.0),
    ]
    assert dict(store.quarantine().select("line_text", "reason").collect()) == {
        '2,"7"1,0': "stray_or_unclosed_quote",
        "3,NA,0,extra": "more_fields_than_header",
        "rid,age": "file_has_no_target_column",
        "5,60": "file_has_no_target_column",
    }
    ledger = sorted(map(tuple, store.ledger().drop("file_id").collect()))
    assert ledger == [(False, 0, 1, 0, 0), (True, 1, 0, 1, 0), (True, 2, 2, 1, 1)]


def test_single_bom_is_ignored_in_header_matching_but_kept_in_inferred_names(
    spark, tmp_path
):
    lines = [
        (bom_count, 1, "\ufeff" * bom_count + "target_2yr") for bom_count in range(3)
    ]
    lines_df = spark.createDataFrame(lines, ["file_id", "line_no", "line_text"])
    lines_df.write.parquet(str(tmp_path / "export_lines.parquet"))
    validated = ingestion.validate_csv_exports(spark, str(tmp_path))
    assert dict(validated.select("file_id", "has_target").collect()) == {
        0: True,
        1: True,
        2: False,
    }
    inferred = ingestion.infer_csv_types(spark, str(tmp_path)).orderBy("file_id")
    assert [row.column_name for row in inferred.collect()] == [
        header for *_, header in lines
    ]
