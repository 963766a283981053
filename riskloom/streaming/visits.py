"""Streaming jobs over visit messages: scoring, labelling and feature drift monitoring."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import column
from riskloom.functions.values import as_number, population_stddev
from riskloom.models.catalog import ModelWaves, score_with_all_models
from riskloom.operators.frames import explode_records
from riskloom.operators.preprocessing import NUMERIC
from riskloom.operators.revisions import (
    MESSAGE_ORDER,
    REPORT_ORDER,
    usable_reports,
    without_nan,
)
from riskloom.sources.folders import Location
from riskloom.sources.tables import CORE_FEATURES, VISIT_TYPES
from riskloom.streaming.runner import MaintainedTable

_NUMERIC_FEATURES = [name for name in CORE_FEATURES if VISIT_TYPES[name] == "double"]


def deduplicate_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `message_id` with the given `columns`, regardless of how often or late it is redelivered.

    Streaming `dropDuplicates` shuffles every duplicate, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    messages_df = messages_df.select("message_id", *columns)
    return messages_df.mapInArrow(
        deduplicate_within_batches, messages_df.schema
    ).dropDuplicates(["message_id"])


class LivePredictions(MaintainedTable):
    """Append-only table of each model's score for each deduplicated message, written as messages arrive."""

    def __init__(self, output: Location):
        super().__init__(output, "predictions", key=())

    def start(
        self, messages_df: DataFrame, models: ModelWaves, interval: str | None = None
    ) -> StreamingQuery:
        def score_batch(batch_df: DataFrame) -> DataFrame:
            scored_df = score_with_all_models(
                models, batch_df, ["message_id", "row_id"]
            )
            return scored_df.select(
                "message_id", "model_id", "row_id", "score", "prediction"
            )

        return self.follow(
            deduplicate_messages(messages_df, "row_id", *CORE_FEATURES),
            interval,
            score_batch,
        )


class LiveLabelledVisits(MaintainedTable):
    """The latest features and latest label for each visit, emitted once both have arrived.

    A stream-stream join would retain and match every version from both sides. This aggregation keeps only
    one visit and one report per `row_id` in state, regardless of arrival order or lateness.
    """

    def __init__(self, output: Location):
        super().__init__(output, "labelled_visits", ["row_id"])

    def start(
        self, messages_df: DataFrame, reports_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        visits_df = without_nan(messages_df).select(
            "row_id", struct(*MESSAGE_ORDER, *CORE_FEATURES).alias("visit")
        )
        outcomes_df = usable_reports(reports_df).select(
            "row_id", struct(*REPORT_ORDER, "label").alias("report")
        )
        matched_df = (
            visits_df.unionByName(outcomes_df, allowMissingColumns=True)
            .groupBy("row_id")
            .agg(F.max("visit").alias("visit"), F.max("report").alias("report"))
            .filter(col("visit").isNotNull() & col("report").isNotNull())
        )
        feature_cols = (f"visit.{name}" for name in CORE_FEATURES)
        return self.follow(
            matched_df.select(
                "row_id",
                "visit.message_id",
                "report.report_id",
                "report.label",
                *feature_cols,
            ),
            interval,
        )


class LiveFeatureDrift(MaintainedTable):
    """Monthly mean and standard deviation of each numeric feature, compared with each model's scaler.

    Streaming state holds only the moments per month and feature, so it does not grow with the number of models.
    """

    def __init__(self, output: Location):
        super().__init__(output, "feature_drift", ["sent_month", "model_id", "feature"])

    def start(
        self,
        messages_df: DataFrame,
        features_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        unpivot_col = explode_records(
            {"feature": name, "value": as_number(column(name))}
            for name in _NUMERIC_FEATURES
        )
        stddev = population_stddev(col("value"))
        moments_df = (
            deduplicate_messages(messages_df, "sent_at", *_NUMERIC_FEATURES)
            .select(
                trunc(col("sent_at").cast("date"), "month").alias("sent_month"),
                unpivot_col,
            )
            .groupBy("sent_month", "feature")
            .agg(
                count("*").alias("messages"),
                count_if(col("value").isNull()).alias("missing_rows"),
                when(stddev == 0, F.min("value"))
                .otherwise(avg("value"))
                .alias("present_mean"),
                stddev.alias("present_deviation"),
            )
        )
        scalers_df = features_df.filter(col("feature_role") == NUMERIC)
        return self.follow(
            moments_df,
            interval,
            lambda batch_df: _compute_drift(scalers_df.join(batch_df, "feature")),
        )


def _compute_drift(df: DataFrame) -> DataFrame:
    """Adjust the non-null moments for imputation with each model's fill value, then compare with its scaler."""
    missing_rate = col("missing_rows") / col("messages")
    mean_diff = coalesce(col("present_mean") - col("fill_value"), lit(0.0))
    mean = col("fill_value") + (1 - missing_rate) * mean_diff
    stddev = sqrt(
        (1 - missing_rate)
        * (coalesce("present_deviation", lit(0.0)) ** 2 + missing_rate * mean_diff**2)
    )
    return df.select(
        *("sent_month", "model_id", "feature", "messages", "missing_rows"),
        mean.alias("mean"),
        stddev.alias("deviation"),
        ((mean - col("center")) / col("spread")).alias("shift"),
        (stddev / col("spread")).alias("spread_ratio"),
    )
