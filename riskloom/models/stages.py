"""Training stages for `pyspark.ml.Pipeline` and its tuners. All stages can be saved, fitted or not.

    Pipeline(stages=[HoldoutSplitter(), VisitPreparer(), Oversampler(), OutcomeClassifier(family="random_forest")])

Fitting this pipeline on a raw export is equivalent to a training run, and its model scores raw visits. Inside a
`CrossValidator`, category codes, fill values, the scaler and synthetic rows come from each training fold only.
"""

from dataclasses import asdict, replace
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.errors import InputError
from riskloom.functions.values import as_label
from riskloom.models import learners
from riskloom.models.bundle import load_classifier
from riskloom.models.families import RANDOM_FOREST, Classifier
from riskloom.models.training_data import TrainingData
from riskloom.operators.labels import count_classes, filter_labelled, target_value
from riskloom.operators.neighbors import DEFAULT_NEIGHBORS
from riskloom.operators.oversampling import NEIGHBOR_SEARCHES, Smote
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.splitting import split_by_cutoffs, train_cutoffs
from riskloom.presets import BASIC, SEED, TARGET, Preset
from riskloom.sources.folders import Location
from riskloom.sources.scratch import materialize_as_parquet

# Metadata key on the `features` column that lists the indices of integer-coded features.
CODE_POSITIONS = "code_positions"


def _make_param(name: str, doc: str, converter: Any = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _ParamsOnlyStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose only state is their params, passed to the constructor as keyword arguments."""

    seed = _make_param("seed", "seed of all random draws", TypeConverters.toInt)
    defaults: dict[str, Any] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(seed=SEED, **self.defaults)
        self._set(**kwargs)


class _PersistableStage(MLWritable, MLReadable):
    """Base class for stages that persist their state in custom files."""

    def store(self, folder: Location) -> None:
        raise NotImplementedError

    @classmethod
    def restore(cls, folder: Location) -> Self:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _HoldoutParams(_ParamsOnlyStage):
    target = _make_param(
        "target", "the column that holds the 0/1 outcome", TypeConverters.toString
    )
    defaults = {"target": TARGET}


class HoldoutSplitter(_HoldoutParams, Estimator):
    """Holds out a stratified 20% of the labelled visits. Requires a unique `row_id`."""

    def _fit(self, dataset: DataFrame) -> "HoldoutModel":
        target = self.getOrDefault("target")
        seed = self.getOrDefault("seed")
        labelled_df = filter_labelled(dataset, target)
        return HoldoutModel(
            target=target,
            seed=seed,
            cutoffs=train_cutoffs(labelled_df, count_classes(labelled_df), seed),
        )


class HoldoutModel(_HoldoutParams, Model):
    """Adds `label` and `split`, both null for unlabelled visits. Input without the target is returned unchanged."""

    cutoffs = _make_param(
        "cutoffs", "for each label, the highest hash of a training row"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        target, seed, cutoffs = map(self.getOrDefault, ("target", "seed", "cutoffs"))
        if not {target.lower(), "row_id"} <= set(map(str.lower, dataset.columns)):
            return dataset
        df = dataset.withColumn("label", as_label(target_value(dataset, target)))
        return df.withColumn("split", split_by_cutoffs(cutoffs, seed))


class VisitPreparer(Estimator, _PersistableStage):
    """Fits a preset's cleaning steps and scaler on visits, excluding `label` and `split` from the features.

    After a `HoldoutSplitter`, cleaning is fitted on all labelled visits and the scaler on the training split.
    """

    def __init__(self, preset: Preset = BASIC):
        super().__init__()
        self.preset = preset

    def _fit(self, dataset: DataFrame) -> "VisitPreparerModel":
        has_split = "split" in dataset.columns
        df = dataset.dropna(subset="split") if has_split else dataset
        cleaner = Preprocessor.fit(
            df, self.preset.features(df.drop("label", "split").columns), self.preset
        )
        return VisitPreparerModel(
            cleaner.with_scaler(
                cleaner.clean(_filter_training_rows(df)), repeatable=has_split
            )
        )

    def store(self, folder: Location) -> None:
        (folder / "preset.json").write_json(asdict(self.preset))

    @classmethod
    def restore(cls, folder: Location) -> Self:
        preset = Preset(**(folder / "preset.json").read_json())
        return cls(
            replace(
                preset,
                dropped=tuple(preset.dropped),
                categorical=tuple(preset.categorical),
            )
        )


class VisitPreparerModel(Model, _PersistableStage):
    """Adds `features` as an MLlib vector."""

    def __init__(self, preprocessor: Preprocessor):
        super().__init__()
        self.preprocessor = preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepared_df = self.preprocessor.transform(dataset).withColumn(
            "features", array_to_vector("features")
        )
        return prepared_df.withMetadata(
            "features", {CODE_POSITIONS: self.preprocessor.code_positions}
        )

    def store(self, folder: Location) -> None:
        self.preprocessor.save(folder / "preprocessing")

    @classmethod
    def restore(cls, folder: Location) -> Self:
        return cls(Preprocessor.load(folder / "preprocessing"))


class Oversampler(_ParamsOnlyStage, Estimator):
    """Generates synthetic rows with SMOTE so that downstream stages are fitted on balanced classes."""

    neighbors = _make_param(
        "neighbors", "among how many near rows a partner is drawn", TypeConverters.toInt
    )
    search = _make_param(
        "search",
        f"how they are found: {', '.join(NEIGHBOR_SEARCHES)}",
        TypeConverters.toString,
    )
    defaults = {"neighbors": DEFAULT_NEIGHBORS, "search": BASIC.neighbor_search}

    def _fit(self, dataset: DataFrame) -> "OversamplerModel":
        train_df = materialize_as_parquet(
            _filter_training_rows(dataset).select(
                "row_id", "label", _features_as_array()
            )
        )
        neighbors, search, seed = map(
            self.getOrDefault, ("neighbors", "search", "seed")
        )
        code_positions = dataset.schema["features"].metadata.get(CODE_POSITIONS, ())
        balanced_df = Smote(
            _count_features(train_df),
            code_positions,
            neighbors,
            NEIGHBOR_SEARCHES[search],
            seed,
        ).balance(train_df, count_classes(train_df))
        synthetic_df = materialize_as_parquet(
            balanced_df.filter("is_synthetic").select("is_synthetic", *train_df.columns)
        )
        return OversamplerModel(
            dataset, synthetic_df.withColumn("features", array_to_vector("features"))
        )


class OversamplerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Appends the `synthetic` rows only when the input is the `fitted_on` object itself, as during `Pipeline.fit`.

    Any other DataFrame is returned unchanged, so scoring never adds synthetic rows. They are not saved with the model.
    """

    def __init__(
        self, fitted_on: DataFrame | None = None, synthetic: DataFrame | None = None
    ):
        super().__init__()
        self.fitted_on = fitted_on
        self.synthetic = synthetic

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if dataset is not self.fitted_on:
            return dataset
        synthetic_df = (
            self.synthetic.withColumn("split", lit("train"))
            if "split" in dataset.columns
            else self.synthetic
        )
        return dataset.withColumn("is_synthetic", lit(False)).unionByName(
            synthetic_df, allowMissingColumns=True
        )


class OutcomeClassifier(_ParamsOnlyStage, Estimator):
    """Fits one of the six model families on the training rows' `features` and `label`."""

    family = _make_param("family", "the model family", TypeConverters.toString)
    settings = _make_param(
        "settings", "what to change of that family's learner, such as {'trees': 50}"
    )
    defaults = {"family": RANDOM_FOREST, "settings": {}}

    def _fit(self, dataset: DataFrame) -> "OutcomeModel":
        family, settings, seed = map(self.getOrDefault, ("family", "settings", "seed"))
        learners_by_family = {learner.family: learner for learner in learners.LEARNERS}
        if family not in learners_by_family:
            raise InputError(
                f"Unknown family {family}; choose one of {', '.join(learners_by_family)}"
            )
        if "is_synthetic" not in dataset.columns:
            dataset = dataset.withColumn("is_synthetic", lit(False))
        train_df = materialize_as_parquet(
            _filter_training_rows(dataset).select(
                "is_synthetic", "row_id", "label", _features_as_array()
            )
        )
        positive_weight = count_classes(
            dataset.filter(~col("is_synthetic"))
        ).positive_weight
        data = TrainingData(
            train_df,
            count_classes(train_df),
            _count_features(train_df),
            positive_weight,
            seed,
        )
        return OutcomeModel(replace(learners_by_family[family], **settings).fit(data))


class OutcomeModel(Model, _PersistableStage):
    """Adds `score` (the probability of label 1) and `prediction`."""

    def __init__(self, classifier: Classifier):
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.classifier.score(
            dataset.withColumn("features", _features_as_array())
        )
        return scored_df.withColumn("features", array_to_vector("features"))

    def store(self, folder: Location) -> None:
        self.classifier.save(folder / "classifier")

    @classmethod
    def restore(cls, folder: Location) -> Self:
        return cls(load_classifier(folder / "classifier"))


def _filter_training_rows(dataset: DataFrame) -> DataFrame:
    return (
        dataset.filter(col("split") == "train")
        if "split" in dataset.columns
        else dataset
    )


def _features_as_array() -> Column:
    return vector_to_array(col("features")).alias("features")


def _count_features(df: DataFrame) -> int:
    if not (first_row := df.first()):
        raise InputError("There is no row to train on")
    return len(first_row.features)


class _StageWriter(MLWriter):
    def __init__(self, stage: _PersistableStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.store(Location(self.sparkSession, path))


class _StageReader(MLReader):
    def __init__(self, kind: type[_PersistableStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _PersistableStage:
        return self.kind.restore(Location(self.sparkSession, path))
