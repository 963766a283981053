"""Streaming jobs over the holdout score log: daily metrics and live leaderboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.leaderboards import place_by
from riskloom.operators.metrics import (
    binned_auc,
    confusion_metrics,
    is_valid_prediction,
    score_histogram,
)
from riskloom.sources.folders import Location
from riskloom.sources.scratch import materialize
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.runner import MaintainedTable, start

# Maximum number of run IDs per batch to push down as an IN filter, which lets the scan skip other runs' files.
_MAX_LISTED_RUNS = 200


class LiveDailyMetrics(MaintainedTable):
    """Daily confusion matrix counts and rates per model family. Late rows count toward their event date."""

    def __init__(self, output: Location):
        super().__init__(output, "daily_metrics", ["scored_day", "model"])

    def start(
        self, scores_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        valid_df = scores_df.filter(is_valid_prediction()).withColumn(
            "scored_day", col("scored_at").cast("date")
        )
        return self.follow(confusion_metrics(valid_df, self.table.key), interval)


class LiveLeaderboards(MaintainedTable):
    """Model rankings per run, based on ROC-AUC estimated from stored score histograms.

    Each micro-batch updates the histograms incrementally and re-ranks only the affected runs.
    """

    def __init__(self, output: Location):
        super().__init__(output, "leaderboards", ["run_id", "model"])
        self.histograms = VersionedTable(
            output / "histograms", ["run_id", "model", "bin"]
        )

    def start(
        self, scores_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            scores_df.filter(is_valid_prediction()),
            self._refresh,
            self.output,
            interval,
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = materialize(score_histogram(batch_df, self.table.key))
        run_ids = [
            row.run_id
            for row in batch_counts_df.select("run_id")
            .distinct()
            .take(_MAX_LISTED_RUNS + 1)
        ]
        run_filter = (
            col("run_id").isin(run_ids)
            if len(run_ids) <= _MAX_LISTED_RUNS
            else lit(True)
        )

        def read_matching_histograms(*join_keys: str) -> DataFrame:
            stored_df = self.histograms.read().filter(run_filter)
            return stored_df.join(
                batch_counts_df.select(*join_keys).distinct(),
                list(join_keys),
                "left_semi",
            )

        totals_df = batch_counts_df
        if self.histograms.exists():
            totals_df = (
                batch_counts_df.unionByName(
                    read_matching_histograms(*self.histograms.key)
                )
                .groupBy(*self.histograms.key)
                .agg(
                    F.sum("negatives").alias("negatives"),
                    F.sum("positives").alias("positives"),
                )
            )
        self.histograms.upsert(totals_df.sortWithinPartitions("run_id"), batch_id)
        auc_df = binned_auc(read_matching_histograms("run_id"), self.table.key)
        ranked_df = auc_df.withColumn("place", place_by("auc_estimate", ["run_id"]))
        self.table.upsert(
            ranked_df.select(
                "run_id", "model", "place", "positives", "negatives", "auc_estimate"
            ),
            batch_id,
        )
