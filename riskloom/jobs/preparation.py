"""Jobs that fit, persist and apply preprocessing."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import column, array_element, split_columns_by_type
from riskloom.functions.values import as_label, as_number, count_true, parse_double
from riskloom.jobs.common import (
    load_core_cohort,
    load_labelled_wide_visits,
    publish_version,
    resolve_output_location,
)
from riskloom.models.catalog import map_model_batches, load_preprocessors
from riskloom.operators.encoding import TextEncoder, dictionaries
from riskloom.operators.frames import explode_features, explode_records, create_small_df
from riskloom.operators.labels import filter_labelled, target_value
from riskloom.operators.preprocessing import NUMERIC, Preprocessor
from riskloom.plans.training_set import Cohort, select_features
from riskloom.presets import BASIC, EXTENDED
from riskloom.sources.tables import CORE_FEATURES, read_table
from riskloom.sources.versioned import VersionedTable

# Lab results reported as strings because they may be censored, e.g. ">1700".
LAB_COLUMNS = ("abeta", "tau")


def basic_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic run's unscaled feature matrix: drop identifiers, encode strings and zero-fill missing values."""
    labelled_df, preprocessor = _fit_basic_cleaning(spark, data_dir)
    matrix = preprocessor.clean(labelled_df).select(
        "row_id", "label", *preprocessor.named_columns()
    )
    return matrix.withColumns(
        {
            name: column(name).cast("bigint")
            for name in preprocessor.encoder.vocabularies
        }
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the basic scaler on all labelled visits and save its statistics with feature order and roles."""
    labelled_df, preprocessor = _fit_basic_cleaning(spark, data_dir)
    row_count = labelled_df.count()
    records = [
        (
            spec.name,
            i,
            spec.role,
            row_count,
            *((spec.center, spec.spread) if spec.role == NUMERIC else (None, None)),
        )
        for i, spec in enumerate(
            preprocessor.with_scaler(preprocessor.clean(labelled_df)).features
        )
    ]
    schema = "feature string, feature_no int, feature_role string, fitted_rows bigint, mean double, scale double"
    return VersionedTable(resolve_output_location(spark, output)).replace(
        create_small_df(spark, records, schema)
    )


def basic_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build scaled training and test sets from the core export and save them with their preprocessor."""
    training_set = load_core_cohort(spark, data_dir).split()
    with publish_version(spark, output, "training_set") as version_dir:
        training_set.save(version_dir)
    return training_set.rows.select(
        "row_id", "label", "split", *training_set.preprocessor.named_columns()
    )


def extended_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save scaled training and test sets from the wide export, using data-driven cleaning.

    The selected features depend on the data, so the result is in long format: one row per visit and feature.
    """
    cohort = Cohort.from_visits(
        read_table(spark, data_dir, "extended_visits"), EXTENDED
    )
    training_set = replace(
        cohort, rows=cohort.rows.withColumn("cleaned", col("features"))
    ).split()
    with publish_version(spark, output, "training_set") as version_dir:
        training_set.save(version_dir)
    features = training_set.preprocessor.features
    feature_index = col("feature_no")
    return explode_features(training_set.rows, training_set.preprocessor.names).select(
        "row_id",
        "feature",
        lit([feature.role for feature in features])[feature_index].alias(
            "feature_role"
        ),
        "label",
        "split",
        col("cleaned")[feature_index].alias("filled"),
        "value",
    )


def feature_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a manifest classifying each wide export column as target, dropped, sparse, categorical or numeric."""
    visits = read_table(spark, data_dir, "extended_visits")
    preprocessor = Preprocessor.fit(
        filter_labelled(visits), select_features(visits, EXTENDED), EXTENDED
    )
    selected = {
        spec.name: (spec.role, i, spec.distinct_values)
        for i, spec in enumerate(preprocessor.features)
    }
    records = []
    for name, dtype in visits.drop("row_id").dtypes:
        exclusion_reason = (
            "dropped"
            if EXTENDED.drops(name)
            else "sparse" if name in preprocessor.sparse_columns else "target"
        )
        status, feature_no, distinct_values = selected.get(
            name, (exclusion_reason, None, None)
        )
        records.append((name, status, dtype == "string", feature_no, distinct_values))
    schema = "column_name string, fate string, is_text boolean, feature_no int, distinct_values bigint"
    return VersionedTable(resolve_output_location(spark, output)).replace(
        create_small_df(spark, records, schema)
    )


def label_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the label encoding dictionary of every string feature, regardless of cardinality."""
    labelled_df, features = load_labelled_wide_visits(spark, data_dir)
    string_cols, _ = split_columns_by_type(labelled_df, features)
    return VersionedTable(resolve_output_location(spark, output)).replace(
        dictionaries(labelled_df, string_cols)
    )


def encode_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string features of all visits with an encoder fitted on the labelled visits."""
    visits = read_table(spark, data_dir, "extended_visits")
    string_cols, _ = split_columns_by_type(visits, select_features(visits, EXTENDED))
    encoder = TextEncoder.fit(filter_labelled(visits), string_cols)
    unseen_count = count_true(
        column(name) == vocabulary.size
        for name, vocabulary in encoder.vocabularies.items()
    )
    return encoder.transform(
        visits.select("row_id", *map(column, string_cols))
    ).withColumn("unseen_features", unseen_count)


def coerce_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse string lab values as doubles; unparseable values become null."""
    parsed_df = read_table(spark, data_dir, "extended_visits").select(
        "row_id",
        *(parse_double(col(name)).alias(name) for name in LAB_COLUMNS),
        count_true(col(name).isNotNull() for name in LAB_COLUMNS).alias("reported"),
    )
    failed_count = col("reported") - count_true(
        col(name).isNotNull() for name in LAB_COLUMNS
    )
    return parsed_df.select("row_id", *LAB_COLUMNS, failed_count.alias("failed_fields"))


def impute_medians(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute the wide export's numeric features with exact medians; sparse features become all null."""
    labelled_df, features = load_labelled_wide_visits(spark, data_dir)
    _, numeric_cols = split_columns_by_type(labelled_df, features)
    imputer = Preprocessor.fit(labelled_df, numeric_cols, EXTENDED)
    with publish_version(spark, output, "preprocessing") as version_dir:
        imputer.save(version_dir)
    imputed = _get_feature_columns(imputer, "features", numeric_cols)
    return imputer.clean(labelled_df).select(
        "row_id",
        *(value.alias(name) for name, value in imputed.items()),
        _count_imputed_values(imputer).alias("filled_cells"),
    )


def prepare_unlabelled_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the extended preprocessor on labelled visits, save it, and apply it to the unlabelled visits."""
    visits = read_table(spark, data_dir, "extended_visits")
    preprocessor = Preprocessor.fit(
        filter_labelled(visits), select_features(visits, EXTENDED), EXTENDED
    )
    with publish_version(spark, output, "preprocessing") as version_dir:
        preprocessor.with_scaler(preprocessor.clean(filter_labelled(visits))).save(
            version_dir
        )
    reloaded = Preprocessor.load(version_dir)
    prepared_df = reloaded.transform(
        visits.filter(as_label(target_value(visits)).isNull())
    ).select("row_id", "features")
    return explode_features(prepared_df, reloaded.names).select(
        "row_id", "feature", "feature_no", "value"
    )


def apply_stored_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform raw visits into each stored model's inputs, using its encodings, imputation values and scaler."""
    visits = read_table(spark, data_dir, "core_visits")
    return map_model_batches(
        load_preprocessors(spark, data_dir), partial(_build_model_inputs, visits)
    )


def _build_model_inputs(
    visits: DataFrame, preprocessors: Mapping[int, Preprocessor]
) -> DataFrame:
    model_records = []
    for model_id, preprocessor in preprocessors.items():
        inputs_col, unseen_col = (
            f"_{name}_{len(model_records)}" for name in ("inputs", "unseen")
        )
        unseen_flags = (
            array_element("features", preprocessor.names.index(name)) == vocabulary.size
            for name, vocabulary in preprocessor.encoder.vocabularies.items()
        )
        new_cols = {
            inputs_col: preprocessor.scaled(),
            unseen_col: count_true(unseen_flags),
        }
        visits = preprocessor.clean(visits).withColumns(new_cols).drop("features")
        model_records.append(
            {
                "model_id": lit(model_id).cast("bigint"),
                **_get_feature_columns(preprocessor, inputs_col, CORE_FEATURES),
                "unseen_text": col(unseen_col) > 0,
                "filled_cells": _count_imputed_values(preprocessor),
            }
        )
    return visits.select("row_id", explode_records(model_records))


def _fit_basic_cleaning(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Preprocessor]:
    visits = read_table(spark, data_dir, "core_visits")
    labelled_df = filter_labelled(visits)
    return labelled_df, Preprocessor.fit(
        labelled_df, select_features(visits, BASIC), BASIC
    )


def _get_feature_columns(
    preprocessor: Preprocessor, array_col: str, names: Sequence[str]
) -> dict[str, Column]:
    """Map each feature name to its element of `array_col`, or to null if the preprocessor does not use it."""
    feature_cols = {
        name: array_element(array_col, i) for i, name in enumerate(preprocessor.names)
    }
    return {name: feature_cols.get(name, lit(None).cast("double")) for name in names}


def _count_imputed_values(preprocessor: Preprocessor) -> Column:
    numeric_cols = (
        name
        for name in preprocessor.names
        if name not in preprocessor.encoder.vocabularies
    )
    return count_true(as_number(column(name)).isNull() for name in numeric_cols)
