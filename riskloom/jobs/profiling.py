"""Jobs that profile the exports before training."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from riskloom.functions.columns import split_columns_by_type
from riskloom.functions.values import as_text
from riskloom.jobs.common import load_labelled_wide_visits
from riskloom.operators import profiling
from riskloom.operators.frames import create_small_df
from riskloom.operators.labels import (
    ClassCounts,
    label_counts,
    filter_labelled,
    target_value,
)
from riskloom.plans.training_set import select_features, stage_counts
from riskloom.presets import BASIC, EXTENDED, HORIZON_TARGETS, Preset
from riskloom.sources.tables import read_table


def class_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, class and feature counts at each stage of both training runs."""
    records = [
        *_iter_stage_records(read_table(spark, data_dir, "core_visits"), BASIC),
        *_iter_stage_records(read_table(spark, data_dir, "extended_visits"), EXTENDED),
    ]
    schema = "preset string, stage string, total_rows bigint, negatives bigint, positives bigint, feature_count int"
    return create_small_df(spark, records, schema)


def label_balance_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlabelled visit counts and class imbalance per site and outcome horizon."""
    visits = read_table(spark, data_dir, "extended_visits").withColumn(
        "site", as_text(col("site"))
    )
    return profiling.label_balance(visits, HORIZON_TARGETS, "site")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per feature, rank the ten sparsest, and flag which are dropped or imputed."""
    return profiling.missing_profile(*load_labelled_wide_visits(spark, data_dir))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every numeric feature, as used for imputation."""
    unpivoted_df = profiling.unpivot_numeric_features(
        *_load_numeric_features(spark, data_dir)
    )
    return profiling.exact_medians(unpivoted_df, ["feature"]).select(
        "feature", "present_rows", "median"
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in one pass, with a rank error under 0.1 percent."""
    return profiling.approximate_medians(*_load_numeric_features(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact distinct count and the frequency of its most common value."""
    return profiling.distinct_counts(*load_labelled_wide_visits(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality, to size dictionaries and identify categorical columns."""
    return profiling.approximate_distinct_counts(
        *load_labelled_wide_visits(spark, data_dir)
    )


def site_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric feature per site, to find sites where the pooled preprocessing fits poorly."""
    labelled_df, numeric_cols = _load_numeric_features(spark, data_dir)
    return profiling.numeric_profile(
        labelled_df.withColumn("site", as_text(col("site"))), numeric_cols, "site"
    )


def _iter_stage_records(visits: DataFrame, preset: Preset) -> Iterator[tuple]:
    features = select_features(visits, preset)
    row_count, *class_counts = (
        visits.select(target_value(visits).alias("label"))
        .agg(count("*"), *label_counts())
        .first()
    )
    retained_count = len(features)
    if preset.data_driven:
        retained_count -= (
            profiling.missing_profile(filter_labelled(visits), features)
            .filter("sparse")
            .count()
        )
    yield (preset.name, "loaded", row_count, *class_counts, len(features))
    for stage, counts in stage_counts(ClassCounts(*class_counts)).items():
        yield (
            preset.name,
            stage,
            counts.total,
            *counts,
            len(features) if stage == "labelled" else retained_count,
        )


def _load_numeric_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    labelled_df, features = load_labelled_wide_visits(spark, data_dir)
    return labelled_df, split_columns_by_type(labelled_df, features)[1]
