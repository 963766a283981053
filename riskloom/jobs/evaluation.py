"""Jobs that evaluate the holdout scores logged by earlier training runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskloom.functions.values import as_text
from riskloom.jobs.common import publish_version, resolve_output_location
from riskloom.models.families import TREE_FAMILIES
from riskloom.operators import leaderboards, metrics
from riskloom.operators.bootstrap import metric_intervals
from riskloom.operators.calibration import calibrate
from riskloom.operators.frames import explode_records
from riskloom.operators.joins import lookup
from riskloom.operators.significance import paired_auc
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table
from riskloom.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

LOGGED_MODEL_KEYS = ("run_id", "model")
SUBGROUP_DIMENSIONS = ("site", "ptgender", "ptraccat")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's confusion matrix, accuracy, F1, sensitivity and specificity."""
    return metrics.confusion_metrics(
        _read_valid_scores(spark, data_dir), LOGGED_MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact ROC-AUC, regardless of row count."""
    scores = _read_valid_scores(spark, data_dir)
    return metrics.roc_auc(scores, LOGGED_MODEL_KEYS, scores.count())


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's ROC-AUC from a histogram; only scores within 0.001 can be misordered."""
    return metrics.binned_auc(
        metrics.score_histogram(_read_valid_scores(spark, data_dir), LOGGED_MODEL_KEYS),
        LOGGED_MODEL_KEYS,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's sensitivity and specificity at every threshold."""
    scores = _read_valid_scores(spark, data_dir)
    curve = metrics.roc_curve(scores, LOGGED_MODEL_KEYS, scores.count())
    return curve.select(
        *LOGGED_MODEL_KEYS,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "sensitivity",
        "specificity"
    )


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes sensitivity plus specificity (Youden's J) for each logged model."""
    scores = _read_valid_scores(spark, data_dir)
    return metrics.best_thresholds(scores, LOGGED_MODEL_KEYS, scores.count())


def run_leaderboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the models of every logged run on all five metrics, and publish the leaderboards as CSV."""
    scores = read_table(spark, data_dir, "holdout_scores")
    total_count, valid_count = scores.agg(
        count("*"), count_if(metrics.is_valid_prediction())
    ).first()
    logger.warning(
        "%d of %d logged rows are unusable", total_count - valid_count, total_count
    )
    metrics_df = metrics.evaluate(
        scores.filter(metrics.is_valid_prediction()),
        LOGGED_MODEL_KEYS,
        row_count=valid_count,
    )
    ranked_df = leaderboards.rank_models(metrics_df, ["run_id"])
    leaderboard_df = materialize(
        ranked_df.select(*LOGGED_MODEL_KEYS, "place", *metrics.METRICS)
    )
    export_df = leaderboard_df.orderBy("run_id", "place").select(
        col("run_id").alias("Run"), *leaderboards.headed_columns()
    )
    with publish_version(spark, output, "leaderboards") as folder:
        export_df.write.csv(folder.path, header=True)
    return leaderboard_df


def best_model_per_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each run's top two models by ROC-AUC and upsert them into the winners table."""
    top_models_df = leaderboards.winners(roc_auc(spark, data_dir), ["run_id"])
    winners_df = materialize(
        top_models_df.withColumn("explainable", col("winner").isin(*TREE_FAMILIES))
    )
    VersionedTable(resolve_output_location(spark, output), ["run_id"]).upsert(
        winners_df
    )
    return winners_df


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model family by site, gender and race, pooling all runs."""
    subgroups = explode_records(
        {"dimension": name, "subgroup": as_text(col(name))}
        for name in SUBGROUP_DIMENSIONS
    )
    visits = read_table(spark, data_dir, "extended_visits").select(
        "row_id", *SUBGROUP_DIMENSIONS
    )
    scores = _read_valid_scores(spark, data_dir)
    subgroup_scores = lookup(scores, visits, ["row_id"]).select(
        "model", "label", "prediction", "score", subgroups
    )
    row_count = len(SUBGROUP_DIMENSIONS) * scores.count()
    return metrics.evaluate(
        subgroup_scores, ["model", "dimension", "subgroup"], row_count=row_count
    )


def paired_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether ROC-AUC differences between models in the same run are statistically significant."""
    return paired_auc(_read_valid_scores(spark, data_dir))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each logged model's five metrics, to quantify test set uncertainty."""
    return metric_intervals(_read_valid_scores(spark, data_dir), LOGGED_MODEL_KEYS)


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to calibrate each logged model's scores, which class balancing inflates."""
    return calibrate(_read_valid_scores(spark, data_dir), LOGGED_MODEL_KEYS)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores").filter(
        metrics.is_valid_prediction()
    )
