"""A classifier bundled with the preprocessing needed to score raw visits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.errors import StorageError
from riskloom.models.families import (
    KERNEL_SVM,
    LOGISTIC_REGRESSION,
    TREE_FAMILIES,
    Classifier,
)
from riskloom.models.kernel import KernelModel
from riskloom.models.linear import LinearModel
from riskloom.models.mllib import STORAGE_FORMAT, MllibClassifier
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.preprocessing import Preprocessor
from riskloom.sources.folders import Location


@dataclass(frozen=True)
class ModelBundle:
    preprocessor: Preprocessor
    classifier: Classifier

    def score(self, visits: DataFrame) -> DataFrame:
        """Add `score` and `prediction` to raw visits. Input columns are matched by name."""
        return self.classifier.score(self.preprocessor.transform(visits)).drop(
            "features"
        )

    def save(self, folder: Location, settings: dict | None = None) -> None:
        """Save the bundle atomically, along with its training `settings` if provided."""

        def write(staging: Location) -> None:
            self.preprocessor.save(staging / "preprocessing")
            self.classifier.save(staging)
            if settings is not None:
                (staging / "settings.json").write_json(settings)

        folder.create(write)

    @classmethod
    def load(cls, folder: Location) -> "ModelBundle":
        """Load a bundle from `folder` or its latest version, raising `StorageError` if any part is missing."""
        folder = folder.latest()
        return cls(Preprocessor.load(folder / "preprocessing"), load_classifier(folder))


def load_classifier(folder: Location) -> Classifier:
    metadata = (folder / "model.json").read_json()
    family = metadata["family"]
    if metadata.get("format") == STORAGE_FORMAT:
        return MllibClassifier.load(folder, family)
    if family in TREE_FAMILIES:
        return TreeEnsemble.load(folder, metadata)
    if family == LOGISTIC_REGRESSION:
        return LinearModel(**metadata)
    if family == KERNEL_SVM:
        return KernelModel(**metadata)
    raise StorageError(f"{folder.path} holds a model of the unknown family {family}")
