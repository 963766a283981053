"""Retrain on new data and save the challenger model only if it outperforms the incumbents."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.models.catalog import ModelWaves, score_with_all_models
from riskloom.models.learners import Learner
from riskloom.operators.metrics import roc_auc
from riskloom.plans.training_set import Cohort
from riskloom.presets import Preset
from riskloom.sources.folders import Location
from riskloom.sources.scratch import materialize

logger = logging.getLogger(__name__)


def train_challenger(
    visits_df: DataFrame,
    preset: Preset,
    learner: Learner,
    incumbents: ModelWaves,
    output: Location,
) -> DataFrame:
    """Train a challenger on `visits_df` and compare its ROC AUC with each incumbent's on the same test set.

    The challenger is saved to `output` only if it outperforms every incumbent.
    """
    input_names = (
        name
        for models in incumbents
        for model in models.values()
        for name in model.preprocessor.names
    )
    raw_input_cols = tuple(dict.fromkeys(input_names))
    training_set = Cohort.from_visits(visits_df, preset, keep=raw_input_cols).split()
    challenger = learner.fit(training_set.balanced())
    retrained_auc = lit(training_set.evaluate(challenger).roc_auc).cast("double")
    scored_df = score_with_all_models(incumbents, training_set.part("test"), ["label"])
    comparison_df = materialize(
        roc_auc(scored_df, ["model_id"]).select(
            "model_id",
            lit(training_set.counts.total).cast("bigint").alias("labelled_rows"),
            lit(training_set.counts.positives).cast("bigint").alias("positives"),
            (col("positives") + col("negatives")).alias("test_rows"),
            col("roc_auc").alias("stored_auc"),
            retrained_auc.alias("retrained_auc"),
            coalesce(retrained_auc > col("roc_auc"), lit(False)).alias("beaten"),
        )
    )
    if comparison_df.filter(~col("beaten")).isEmpty():
        training_set.bundle(challenger).save(output)
        logger.info(
            "The retrained model beats every stored one and is kept at %s", output.path
        )
    else:
        logger.info(
            "The retrained model does not beat every stored one and is discarded"
        )
    return comparison_df
