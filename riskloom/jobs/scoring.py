"""Jobs that apply the stored models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.common import resolve_output_location
from riskloom.models.catalog import (
    map_models,
    load_models,
    filter_by_family,
    score_with_all_models,
)
from riskloom.models.families import GRADIENT_BOOSTING
from riskloom.models.staged_loss import staged_loss
from riskloom.operators.frames import spread
from riskloom.operators.labels import filter_labelled
from riskloom.operators.metrics import evaluate
from riskloom.operators.revisions import latest_labels, latest_messages
from riskloom.sources.tables import read_table
from riskloom.sources.versioned import VersionedTable


def score_incoming_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the two-year outcome of every incoming visit with each stored model, and save the predictions."""
    visits = latest_messages(read_table(spark, data_dir, "incoming_visits"))
    scored_df = score_with_all_models(
        load_models(spark, data_dir), visits, ["row_id", "message_id"]
    )
    predictions = scored_df.select(
        "row_id", "model_id", "message_id", "score", "prediction"
    )
    return VersionedTable(resolve_output_location(spark, output)).replace(predictions)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored models on incoming visits against their reported outcomes."""
    visits = latest_messages(read_table(spark, data_dir, "incoming_visits"))
    labelled_df = visits.join(
        latest_labels(read_table(spark, data_dir, "outcome_reports")), "row_id"
    )
    metrics = evaluate(
        score_with_all_models(load_models(spark, data_dir), labelled_df, ["label"]),
        ["model_id"],
    )
    return (
        read_table(spark, data_dir, "stored_models")
        .select("model_id", "family")
        .join(metrics, "model_id", "left")
        .fillna(0, [name for name in metrics.columns if name != "roc_auc"])
    )


def boosting_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored booster's loss per round on the current labelled visits, to show where it plateaus."""
    labelled_df = spread(filter_labelled(read_table(spark, data_dir, "core_visits")))
    return map_models(
        spark,
        filter_by_family(load_models(spark, data_dir), GRADIENT_BOOSTING),
        lambda model: staged_loss(
            model.classifier, model.preprocessor.transform(labelled_df)
        ),
        "trees_used int, log_loss double, correct_rows bigint, is_best boolean",
    )
