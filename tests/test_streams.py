"""Incremental streaming runs must match a single batch run, across restarts and a simulated crash."""

import shutil
from pathlib import Path

import pytest

from riskloom.jobs import streams
from riskloom.sources.tables import FEED_SCHEMAS, read_table
from riskloom.streaming.visits import deduplicate_messages
from tests.brute_force import assert_within_binning_error
from tests.helpers import assert_same_rows, to_pandas, get_executed_plan, table


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path, output, forget_last_batch):
    input_dir = tmp_path / "arrived"
    for stored_table in Path(awkward_dir).glob("stored_*"):
        shutil.copytree(stored_table, input_dir / stored_table.name)

    def run(job):
        for part in (2, 0, 1):
            for feed in FEED_SCHEMAS:
                (input_dir / f"{feed}.parquet").mkdir(exist_ok=True)
                shutil.copy(
                    f"{awkward_dir}/{feed}.parquet/part-{part}.parquet",
                    input_dir / f"{feed}.parquet",
                )
            result = job(spark, str(input_dir), output.path)
            if part == 0:
                forget_last_batch()
        return result

    return run


@pytest.mark.parametrize("listed_runs", [200, 1])
def test_streaming_leaderboards_match_single_batch(
    spark, run_in_pieces, awkward_dir, monkeypatch, listed_runs
):
    monkeypatch.setattr("riskloom.streaming.scores._MAX_LISTED_RUNS", listed_runs)
    result = run_in_pieces(streams.stream_leaderboards)
    assert_same_rows(result, streams.stream_leaderboards(spark, awkward_dir))
    leaderboards = to_pandas(result).sort_values(
        ["run_id", "auc_estimate", "model"], ascending=[True, False, True]
    )
    assert_within_binning_error(leaderboards, table(awkward_dir, "holdout_scores"))
    assert (
        leaderboards["place"] == leaderboards.groupby("run_id").cumcount() + 1
    ).all()


def test_deduplication_prunes_unused_columns(spark, small_dir):
    messages = deduplicate_messages(
        read_table(spark, small_dir, "incoming_visits"), "moca"
    )
    assert "ReadSchema: struct<message_id:bigint,moca:double>" in get_executed_plan(
        messages
    )
