"""Load and apply deployed models, which are stored in three tables: models, features and nodes."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.errors import StorageError
from riskloom.models.bundle import ModelBundle
from riskloom.models.families import (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    TREE_FAMILIES,
    Classifier,
)
from riskloom.models.linear import LinearModel
from riskloom.models.stored_inputs import StoredInputs
from riskloom.models.trees import NODE_COLUMNS, TreeEnsemble
from riskloom.operators.frames import explode_records, create_small_df, union_all
from riskloom.operators.preprocessing import Preprocessor
from riskloom.session import run_in_threads
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table

logger = logging.getLogger(__name__)

# Models are embedded in the query plan, so the catalog is processed in batches of this size.
MODELS_PER_WAVE = 8

type ModelWaves = Iterable[Mapping[int, ModelBundle]]


class ModelBatches[T]:
    """Iterates over a catalog of any size in batches keyed by model id. Only the first batch is cached."""

    def __init__(
        self, catalog_df: DataFrame, load_batch: Callable[[list[Row]], dict[int, T]]
    ):
        self._listing, self._load = catalog_df, load_batch
        self._first = self._next_wave(catalog_df)
        if not self._first:
            raise StorageError("No model is stored")

    def __iter__(self) -> Iterator[dict[int, T]]:
        batch = self._first
        while len(batch) == MODELS_PER_WAVE:
            yield batch
            batch = self._next_wave(self._listing.filter(col("model_id") > max(batch)))
        if batch:
            yield batch

    def _next_wave(self, remaining_df: DataFrame) -> dict[int, T]:
        entries = remaining_df.orderBy("model_id").take(MODELS_PER_WAVE)
        return self._load(entries) if entries else {}


def load_preprocessors(
    spark: SparkSession, data_dir: str
) -> ModelBatches[Preprocessor]:
    """Load the preprocessor of each stored model."""
    stored_inputs = StoredInputs.open(spark, data_dir)

    def load_batch(models: list[Row]) -> dict[int, Preprocessor]:
        inputs = stored_inputs.load([model.model_id for model in models])
        return {
            model_id: model_inputs.preprocessor
            for model_id, model_inputs in inputs.items()
        }

    return ModelBatches(
        stored_inputs.features.select("model_id").distinct(), load_batch
    )


def load_models(spark: SparkSession, data_dir: str) -> ModelBatches[ModelBundle]:
    """Load the stored models. Tree nodes stay in Spark until a job needs them."""
    stored_inputs = StoredInputs.open(spark, data_dir)
    nodes = read_table(spark, data_dir, "stored_nodes")

    def load_batch(models: list[Row]) -> dict[int, ModelBundle]:
        model_ids = [model.model_id for model in models]
        by_model = nodes.filter(col("model_id").isin(model_ids)).groupBy("model_id")
        counts_df = by_model.agg(count("*"), count_if(col("node_no") == 0))
        inputs, counts = run_in_threads(
            spark, lambda: stored_inputs.load(model_ids), counts_df.collect
        )
        sizes = {model_id: size for model_id, *size in counts}

        def build_classifier(
            model_id: int, family: str, intercept: float
        ) -> Classifier:
            if family == LOGISTIC_REGRESSION:
                return LinearModel(inputs[model_id].coefficients, intercept)
            if family not in TREE_FAMILIES or model_id not in sizes:
                raise StorageError(
                    f"Stored model {model_id}, a {family}, is neither linear nor has trees"
                )
            model_nodes = nodes.filter(col("model_id") == model_id).select(
                *NODE_COLUMNS
            )
            return TreeEnsemble(
                family,
                model_nodes,
                *sizes[model_id],
                0.0 if family == RANDOM_FOREST else intercept,
            )

        return {
            row.model_id: ModelBundle(
                inputs[row.model_id].preprocessor, build_classifier(*row)
            )
            for row in models
        }

    return ModelBatches(
        read_table(spark, data_dir, "stored_models").select(
            "model_id", "family", "intercept"
        ),
        load_batch,
    )


def filter_by_family(batches: ModelWaves, *families: str) -> ModelWaves:
    for models in batches:
        yield {
            model_id: model
            for model_id, model in models.items()
            if model.classifier.family in families
        }


def filter_tree_models(batches: ModelWaves) -> ModelWaves:
    """Keep only tree models, logging a warning for each skipped model."""
    for models in batches:
        (tree_models,) = filter_by_family([models], *TREE_FAMILIES)
        for model_id in models.keys() - tree_models.keys():
            logger.warning(
                "Skipping model %d: %s is not a tree model",
                model_id,
                models[model_id].classifier.family,
            )
        yield tree_models


def map_model_batches[T](
    batches: Iterable[T], func: Callable[[T], DataFrame]
) -> DataFrame:
    """Apply `func` to each batch and union the results, materializing each one before the next batch starts."""
    results = []
    for batch in batches:
        if results:
            results[-1] = materialize(results[-1])
        results.append(func(batch))
    return union_all(results)


def map_models(
    spark: SparkSession,
    batches: ModelWaves,
    func: Callable[[ModelBundle], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to each model and union the results.

    The output has `model_id` followed by the columns of `schema`, and is empty if there are no models.
    """
    empty_df = create_small_df(spark, [], f"model_id bigint, {schema}")

    def process_batch(models: Mapping[int, ModelBundle]) -> DataFrame:
        model_dfs = (
            func(model).withColumn("model_id", lit(model_id))
            for model_id, model in models.items()
        )
        return union_all(
            [empty_df, *(df.select(*empty_df.columns) for df in model_dfs)]
        )

    return map_model_batches(batches, process_batch)


def score_with_all_models(
    batches: ModelWaves, visits: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return `passthrough_columns`, `model_id`, `score` and `prediction` for each visit and model.

    The visits are scanned once per batch of models.
    """

    def score_batch(models: Mapping[int, ModelBundle]) -> DataFrame:
        scored_df, results = visits, []
        for index, (model_id, model) in enumerate(models.items()):
            aliases = {name: f"_{name}_{index}" for name in ("score", "prediction")}
            scored_df = model.score(scored_df).withColumnsRenamed(aliases)
            results.append(
                {
                    "model_id": lit(model_id).cast("bigint"),
                    **{name: col(aliases[name]) for name in aliases},
                }
            )
        return scored_df.select(*passthrough_columns, explode_records(results))

    return map_model_batches(batches, score_batch)
