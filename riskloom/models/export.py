"""Export a trained model to the catalog tables read by the scoring and explanation jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from riskloom.errors import StorageError
from riskloom.models.bundle import ModelBundle
from riskloom.models.families import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from riskloom.models.linear import LinearModel
from riskloom.models.stored_inputs import CATEGORY_TABLE
from riskloom.models.trees import NODE_COLUMNS, TreeEnsemble
from riskloom.operators.frames import create_small_df
from riskloom.operators.preprocessing import Preprocessor
from riskloom.sources.folders import Location
from riskloom.sources.tables import read_table

# Vocabularies up to this size are stored as one array. Larger ones go to a separate table, one row per category.
MAX_ARRAY_BYTES = 2**20

_MODEL_SCHEMA = (
    "model_id bigint, family string, intercept double, saved_at timestamp_ntz"
)
_FEATURE_SCHEMA = (
    "model_id bigint, feature_no int, feature string, feature_role string, categories array<string>, "
    "fill_value double, center double, spread double, coefficient double"
)
_NODE_SCHEMA = (
    "model_id bigint, tree_no int, node_no int, is_leaf boolean, feature_no int, threshold double, "
    "left_no int, right_no int, cover double, leaf_value double"
)


def export_model(model: ModelBundle, folder: Location, model_id: int = 1) -> None:
    """Atomically write a tree or linear model as a new catalog that `load_models` can read.

    All boosters use the same scoring logic, so they are stored as `gradient_boosting`. Other model
    types are not supported by the catalog schema and raise `StorageError`.
    """
    spark, classifier = folder.spark, model.classifier
    nodes = create_small_df(spark, [], _NODE_SCHEMA)
    coefficients = [0.0] * len(model.preprocessor.features)
    if isinstance(classifier, TreeEnsemble):
        family = RANDOM_FOREST if classifier.is_forest else GRADIENT_BOOSTING
        nodes = classifier.nodes.withColumn("model_id", lit(model_id)).to(nodes.schema)
    elif isinstance(classifier, LinearModel):
        family = LOGISTIC_REGRESSION
        coefficients = list(classifier.coefficients)
    else:
        raise StorageError(
            f"A {classifier.family} model is neither linear nor made of trees, and cannot be exported"
        )
    model_record = (
        model_id,
        family,
        classifier.intercept,
        datetime.now(UTC).replace(tzinfo=None),
    )
    tables = {
        "stored_models": create_small_df(spark, [model_record], _MODEL_SCHEMA),
        "stored_features": _build_feature_table(
            spark, model_id, model.preprocessor, coefficients
        ).coalesce(1),
        "stored_nodes": nodes,
    }
    if oversized_features := _find_oversized_vocabularies(model.preprocessor):
        categories_df = model.preprocessor.encoder.dictionary.filter(
            col("feature").isin(oversized_features)
        )
        model_id_col = lit(model_id).cast("bigint").alias("model_id")
        tables[CATEGORY_TABLE] = categories_df.select(
            model_id_col, "feature", "code", "text_value"
        )

    def write_tables(staging: Location) -> None:
        for name, df in tables.items():
            (staging / f"{name}.parquet").write_parquet(df)

    folder.create(write_tables)


def load_nodes_with_scaling(folder: Location) -> DataFrame:
    """Load an exported model's nodes with its `intercept` and each split feature's `center` and `spread`.

    Leaves have no feature, so their `center` defaults to 0 and their `spread` to 1.
    """
    models, features, nodes = (
        read_table(folder.spark, folder.path, f"stored_{name}")
        for name in ("models", "features", "nodes")
    )
    scalers = features.select("model_id", "feature_no", "center", "spread")
    return (
        nodes.join(scalers, ["model_id", "feature_no"], "left")
        .join(models, "model_id")
        .fillna({"center": 0.0, "spread": 1.0})
        .select(*NODE_COLUMNS, "center", "spread", "intercept")
    )


def _find_oversized_vocabularies(preprocessor: Preprocessor) -> list[str]:
    return [
        name
        for name, vocab in preprocessor.encoder.vocabularies.items()
        if vocab.table_bytes > MAX_ARRAY_BYTES
    ]


def _build_feature_table(
    spark: SparkSession,
    model_id: int,
    preprocessor: Preprocessor,
    coefficients: list[float],
) -> DataFrame:
    categories = {
        name: vocab.texts for name, vocab in preprocessor.encoder.vocabularies.items()
    }
    records = [
        (
            model_id,
            i,
            spec.name,
            spec.role,
            categories.get(spec.name, []),
            spec.fill_value,
            spec.center,
            spec.spread,
            coef,
        )
        for i, (spec, coef) in enumerate(
            zip(preprocessor.features, coefficients, strict=True)
        )
    ]
    features = create_small_df(spark, records, _FEATURE_SCHEMA)
    if preprocessor.encoder.dictionary is None:
        return features
    categories_df = preprocessor.encoder.dictionary.filter(
        ~col("feature").isin(_find_oversized_vocabularies(preprocessor))
    )
    sorted_texts = sort_array(collect_list(struct("code", "text_value")))["text_value"]
    arrays_df = categories_df.groupBy("feature").agg(sorted_texts.alias("texts"))
    joined_df = features.join(arrays_df, "feature", "left").withColumn(
        "categories", coalesce("categories", "texts")
    )
    return joined_df.select(*features.columns)
