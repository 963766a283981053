import datetime
import shutil

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col, lit

from riskloom.errors import InputError, StorageError
from riskloom.jobs import preparation
from riskloom.models.stages import VisitPreparer
from riskloom.operators.labels import filter_labelled
from riskloom.operators.preprocessing import Preprocessor
from riskloom.plans.training_set import Cohort, select_features
from riskloom.presets import BASIC, EXTENDED
from riskloom.sources.folders import Location
from riskloom.sources.tables import read_table
from tests.brute_force import FEATURES, clean_visits, standardize
from tests.helpers import assert_same_rows, to_pandas, table

COLUMNS = {
    "sex": ["M", "F", None, "M", "F", "M", "F", "M"],
    "lab": ["9", "10", ">1700", None, None, None, None, None],
    "half": [1.0, 2.0, 3.0, 4.0, None, None, None, float("nan")],
    "under": [1.0, 2.0, 3.0, 4.0, 100.0, None, None, None],
    "even": [1, 1, 2, 3, 4, 5, None, None],
    "const": [0.1] * 8,
}


@pytest.fixture(scope="module")
def rows(spark):
    schema = "sex string, lab string, half double, under double, even int, const double"
    return spark.createDataFrame(list(zip(*COLUMNS.values())), schema)


@pytest.fixture(scope="module")
def cleaner(rows):
    return Preprocessor.fit(rows, list(COLUMNS), EXTENDED)


def collect_features_by_name(preprocessor, prepared_df):
    return to_pandas(prepared_df.select(*preprocessor.named_columns())).to_dict("list")


def test_encodes_strings_and_imputes_interpolated_medians(rows, cleaner):
    assert collect_features_by_name(cleaner, cleaner.clean(rows)) == {
        "sex": [1, 0, 2, 1, 0, 1, 0, 1],
        "lab": [1, 0, 2, 3, 3, 3, 3, 3],
        "under": [1, 2, 3, 4, 100, 3, 3, 3],
        "even": [1, 1, 2, 3, 4, 5, 2.5, 2.5],
        "const": [0.1] * 8,
    }
    assert cleaner.sparse_columns == ["half"]


def test_feature_roles_use_cardinality_after_imputation(cleaner):
    assert cleaner.names == ["sex", "lab", "under", "even", "const"]
    assert [feature.role for feature in cleaner.features] == ["categorical"] * 3 + [
        "numeric"
    ] * 2
    assert cleaner.code_positions == [0, 1]


def test_basic_cleaning_keeps_sparse_features_and_imputes_zeros(rows):
    preprocessor = Preprocessor.fit(rows, ["half", "sex"], BASIC)
    assert collect_features_by_name(preprocessor, preprocessor.clean(rows))["half"] == [
        1,
        2,
        3,
        4,
        0,
        0,
        0,
        0,
    ]
    assert {feature.role for feature in preprocessor.features} == {"numeric"}


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(rows):
    first_four_df = rows.where(col("half") <= 4)
    preprocessor = Preprocessor.fit(first_four_df, ["half", "const"], BASIC)
    half, const = preprocessor.with_scaler(preprocessor.clean(first_four_df)).features
    assert (half.center, half.spread, const.center, const.spread) == pytest.approx(
        (2.5, 1.118034, 0.1, 1.0)
    )


def test_encodes_unseen_categories_and_parses_numeric_strings(spark, cleaner):
    input_df = spark.createDataFrame([("X", "9", " 7.5", "n/a", "1d")], cleaner.names)
    assert cleaner.clean(input_df).first().features == [3, 1, 7.5, 2.5, 0.1]


def test_error_lists_missing_feature_columns(rows, cleaner):
    with pytest.raises(InputError, match="lacks lab, even"):
        cleaner.transform(rows.drop("lab", "even"))


def test_rejects_date_features(rows):
    with pytest.raises(InputError, match="seen is date"):
        Preprocessor.fit(
            rows.withColumn("seen", lit(datetime.date(2020, 1, 1))), ["seen"], BASIC
        )


def test_handles_special_characters_in_column_names_and_values(spark, as_if_large):
    feature_cols = ["p.tau", "it's a `note`\\", "weight", "value"]
    records = [
        (n, n % 2, n / 2, f"it's \\{n} ${{x}}", float(n), "ab"[n % 2])
        for n in range(10)
    ]
    visits_df = spark.createDataFrame(records, ["row_id", "Target_2yr", *feature_cols])
    cohort = Cohort.from_visits(visits_df, EXTENDED)
    cleaned = collect_features_by_name(
        cohort.preprocessor, cohort.rows.orderBy("row_id")
    )
    assert cleaned == dict(
        zip(
            feature_cols,
            ([n / 2 for n in range(10)], list(range(10)), list(range(10)), [0, 1] * 5),
        )
    )


def test_preset_columns_match_case_insensitively_and_skip_missing(spark):
    visits_df = spark.createDataFrame(
        [], "row_id long, RID long, AGE double, Target_1yr double, Target_2yr double"
    )
    assert select_features(visits_df, BASIC) == ["AGE"]
    assert select_features(visits_df, BASIC.predicting("target_1yr")) == ["AGE"]
    with pytest.raises(InputError, match="lacks target_2yr"):
        select_features(visits_df.drop("Target_2yr"), BASIC)
    with pytest.raises(InputError, match="Rename or drop Label"):
        select_features(visits_df.withColumn("Label", lit(1)), BASIC)


def test_preprocessing_round_trips_as_mllib_stage(spark, small_dir, output):
    visits_df = read_table(spark, small_dir, "core_visits")
    fitted_model = Pipeline(
        stages=[VisitPreparer(BASIC), DecisionTreeClassifier()]
    ).fit(filter_labelled(visits_df))
    fitted_model.save(output.path)
    models = (fitted_model, PipelineModel.load(output.path))
    assert fitted_model.stages[0].preprocessor.names == FEATURES
    assert_same_rows(
        *(model.transform(visits_df).select("row_id", "prediction") for model in models)
    )


def test_basic_training_set_fits_scaler_on_train_split(spark, awkward_dir, output):
    result = to_pandas(
        preparation.basic_training_set(spark, awkward_dir, output.path)
    ).set_index("row_id")
    cleaned = clean_visits(table(awkward_dir, "core_visits"))
    assert len(result) == len(cleaned)
    cleaned = cleaned.loc[result.index]
    expected = standardize(cleaned, fitted_on=cleaned[result["split"] == "train"])
    np.testing.assert_allclose(result[FEATURES], expected[FEATURES], atol=1e-8)
    for split in ("train", "test"):
        saved_split = (
            to_pandas(((output / "training_set").latest() / split).read_parquet())
            .set_index("row_id")
            .sort_index()
        )
        assert saved_split.equals(
            result[result["split"] == split].drop(columns="split").sort_index()
        )


def test_extended_training_set_and_saved_preprocessor(
    spark, awkward_dir, output, tmp_path
):
    feature_values = to_pandas(
        preparation.extended_training_set(spark, awkward_dir, output.path)
    )
    visits = (
        table(awkward_dir, "extended_visits")
        .query("target_2yr in (0, 1)")
        .set_index("row_id")
    )
    for name, group in feature_values.groupby("feature"):
        raw = visits.loc[group["row_id"], name]
        imputed = (
            raw.fillna("nan").rank(method="dense") - 1
            if raw.dtype == object
            else raw.fillna(raw.median())
        )
        np.testing.assert_allclose(group["filled"], imputed.astype(float))
        is_categorical = name in EXTENDED.categorical or 2 <= imputed.nunique() <= 5
        assert set(group["feature_role"]) == {
            "categorical" if is_categorical else "numeric"
        }
        train_values = group["filled"][group["split"] == "train"]
        expected = (
            group["filled"]
            if is_categorical
            else (group["filled"] - train_values.mean())
            / (train_values.std(ddof=0) or 1)
        )
        np.testing.assert_allclose(group["value"], expected, atol=1e-8)

    version_dir = (output / "training_set").latest()
    preprocessor = Preprocessor.load(version_dir / "preprocessing")
    test_df = (version_dir / "test").read_parquet()
    raw_test_df = read_table(spark, awkward_dir, "extended_visits").join(
        test_df, "row_id", "left_semi"
    )
    assert_same_rows(
        preprocessor.transform(raw_test_df).select(
            "row_id", *preprocessor.named_columns()
        ),
        test_df.drop("label"),
    )

    incomplete_dir = tmp_path / "partial"
    shutil.copytree(
        (version_dir / "preprocessing").path,
        incomplete_dir,
        ignore=shutil.ignore_patterns("dictionary"),
    )
    with pytest.raises(StorageError, match="dictionary is missing"):
        Preprocessor.load(Location(spark, str(incomplete_dir)))
