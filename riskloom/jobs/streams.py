"""Streaming jobs that process all available input, then stop and return their output table.

Rerunning a job with the same `output` resumes with the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.common import resolve_output_location
from riskloom.models.catalog import load_models
from riskloom.sources.tables import read_feed, read_table
from riskloom.streaming.scores import LiveDailyMetrics, LiveLeaderboards
from riskloom.streaming.visits import (
    LiveFeatureDrift,
    LiveLabelledVisits,
    LivePredictions,
)


def stream_score_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each visit message once, as it arrives, with the stored models."""
    predictions = LivePredictions(resolve_output_location(spark, output))
    predictions.start(
        read_feed(spark, data_dir, "incoming_visits"), load_models(spark, data_dir)
    ).awaitTermination()
    return predictions.read()


def stream_label_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a labelled training table by joining visits to outcomes that arrive years later."""
    visits = LiveLabelledVisits(resolve_output_location(spark, output))
    messages, reports = (
        read_feed(spark, data_dir, name)
        for name in ("incoming_visits", "outcome_reports")
    )
    visits.start(messages, reports).awaitTermination()
    return visits.read()


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor monthly drift of incoming features against each stored model's scaler statistics."""
    drift = LiveFeatureDrift(resolve_output_location(spark, output))
    scalers = read_table(spark, data_dir, "stored_features")
    drift.start(
        read_feed(spark, data_dir, "incoming_visits"), scalers
    ).awaitTermination()
    return drift.read()


def stream_confusion_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each model family's daily confusion matrix counts and rates as scored rows are logged."""
    daily_metrics = LiveDailyMetrics(resolve_output_location(spark, output))
    daily_metrics.start(read_feed(spark, data_dir, "holdout_scores")).awaitTermination()
    return daily_metrics.read()


def stream_leaderboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a ROC-AUC leaderboard of each run's models as their scores arrive."""
    leaderboards = LiveLeaderboards(resolve_output_location(spark, output))
    leaderboards.start(read_feed(spark, data_dir, "holdout_scores")).awaitTermination()
    return leaderboards.read()
