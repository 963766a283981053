"""Adapters for including any other MLlib classifier in a training run."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from riskloom.models.training_data import TrainingData
from riskloom.sources.folders import Location

STORAGE_FORMAT = "mllib"


@dataclass(frozen=True)
class MllibClassifier:
    family: str
    model: PipelineModel

    def score(self, prepared_df: DataFrame) -> DataFrame:
        vectors_df = prepared_df.select(
            struct("*").alias("row"), array_to_vector("features").alias("features")
        )
        scored_df = self.model.transform(vectors_df).select(
            "row.*",
            vector_to_array("probability")[1].alias("_score"),
            col("prediction").alias("_prediction"),
        )
        outputs = {"score": col("_score"), "prediction": col("_prediction").cast("int")}
        return scored_df.withColumns(outputs).drop("_score", "_prediction")

    def save(self, folder: Location) -> None:
        self.model.save((folder / "estimator").path)
        (folder / "model.json").write_json(
            {"family": self.family, "format": STORAGE_FORMAT}
        )

    @classmethod
    def load(cls, folder: Location, family: str) -> "MllibClassifier":
        return cls(family, PipelineModel.load((folder / "estimator").require().path))


@dataclass(frozen=True, repr=False)
class MllibLearner:
    """Wraps an estimator that outputs probabilities and uses MLlib's default column names.

    Set its `weightCol` to "weight" to train with balanced class weights.
    """

    family: str
    estimator: Estimator

    def fit(self, data: TrainingData) -> MllibClassifier:
        return MllibClassifier(
            self.family, Pipeline(stages=[self.estimator]).fit(data.vectors("balanced"))
        )

    def __repr__(self) -> str:
        """Show the explicitly set params without the estimator's random UID, so a resumed run can match them."""
        params = sorted(
            (param.name, value)
            for param, value in self.estimator.extractParamMap().items()
        )
        explicit_params = [
            (name, value) for name, value in params if self.estimator.isSet(name)
        ]
        return f"MllibLearner({self.family!r}, {type(self.estimator).__name__}, {explicit_params})"
