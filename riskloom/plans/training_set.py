"""Build a balanced training set from an export: clean, split, scale and oversample."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from riskloom.errors import InputError
from riskloom.functions.columns import require_columns
from riskloom.models.bundle import ModelBundle
from riskloom.models.families import Classifier
from riskloom.models.training_data import TrainingData
from riskloom.operators.frames import spread
from riskloom.operators.labels import ClassCounts, count_classes, filter_labelled
from riskloom.operators.metrics import evaluate
from riskloom.operators.neighbors import NeighborSearch, ReachSearch
from riskloom.operators.oversampling import NEIGHBOR_SEARCHES, Smote
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.splitting import stratified_split, subject_split, train_quotas
from riskloom.presets import SEED, Preset
from riskloom.sources.folders import Location
from riskloom.sources.scratch import materialize_as_parquet

logger = logging.getLogger(__name__)

# Columns that the workflow adds to the raw rows.
_RESERVED_COLUMNS = ("label", "split", "features")


def select_features(visits_df: DataFrame, preset: Preset) -> list[str]:
    """Return the export's feature columns for a preset, and log the dropped columns."""
    require_columns(
        visits_df, ["row_id", preset.target], "to identify and label the visits"
    )
    feature_cols = preset.features(visits_df.columns)
    if conflicting_cols := [
        name for name in feature_cols if name.lower() in _RESERVED_COLUMNS
    ]:
        raise InputError(
            f"Rename or drop {', '.join(conflicting_cols)}: training adds columns of that name"
        )
    logger.info(
        "Dropped columns: %s",
        ", ".join(filter(preset.drops, visits_df.columns)) or "none",
    )
    return feature_cols


def stage_counts(
    counts: ClassCounts, train: ClassCounts | None = None
) -> dict[str, ClassCounts]:
    """Return the class counts at each stage. `train` defaults to the stratified split's predetermined quotas."""
    train = train or train_quotas(counts)
    return {
        "labelled": counts,
        "train": train,
        "test": counts.without(train),
        "balanced": train.balanced(),
    }


@dataclass(frozen=True)
class Cohort:
    """Labelled visits with `row_id`, `label` and cleaned but unscaled `features` columns."""

    rows: DataFrame
    counts: ClassCounts
    preprocessor: Preprocessor
    seed: int = SEED
    search: NeighborSearch = ReachSearch()

    @classmethod
    def from_visits(
        cls,
        visits_df: DataFrame,
        preset: Preset,
        seed: int = SEED,
        keep: tuple[str, ...] = (),
    ) -> "Cohort":
        """Clean the labelled visits, passing through the columns in `keep`."""
        feature_cols = select_features(visits_df, preset)
        require_columns(visits_df, keep, "beside the features")
        labelled_df = filter_labelled(visits_df, preset.target)
        preprocessor = Preprocessor.fit(labelled_df, feature_cols, preset)
        if not preprocessor.features:
            raise InputError(
                "No feature is left once dropped and sparse columns are removed"
            )
        cleaned_df = materialize_as_parquet(
            preprocessor.clean(spread(labelled_df)).select(
                "row_id", "label", "features", *keep
            )
        )
        return cls(
            cleaned_df,
            count_classes(cleaned_df),
            preprocessor,
            seed,
            NEIGHBOR_SEARCHES[preset.neighbor_search],
        )

    def split(self) -> "TrainingSet":
        """Hold out 20% of the rows, stratified by label."""
        return self.with_split(
            stratified_split(self.rows, self.counts, self.seed),
            train_quotas(self.counts),
        )

    def split_by_subject(self) -> "TrainingSet":
        """Hold out 20% of the subjects, stratified by label. The cohort must include the `rid` column."""
        return self.with_split(
            subject_split(self.rows, self.seed).select(*self.rows.columns, "split")
        )

    def with_split(
        self, df: DataFrame, train_counts: ClassCounts | None = None
    ) -> "TrainingSet":
        """Fit the scaler on the "train" split and scale all of `df`, the cohort's rows with any `split` column."""
        train_df = df.filter(col("split") == "train")
        preprocessor = self.preprocessor.with_scaler(train_df, repeatable=True)
        scaled_df = df.withColumn("features", preprocessor.scaled())
        train_counts = train_counts or count_classes(train_df)
        return TrainingSet(
            scaled_df, self.counts, train_counts, preprocessor, self.seed, self.search
        )

    def unsplit(self, repeatable: bool = False) -> "TrainingSet":
        """Use all rows for training, e.g. for a final model. See `Preprocessor.with_scaler` for `repeatable`."""
        preprocessor = self.preprocessor.with_scaler(self.rows, repeatable)
        scaled_df = self.rows.withColumns(
            {"features": preprocessor.scaled(), "split": lit("train")}
        )
        return TrainingSet(
            scaled_df, self.counts, self.counts, preprocessor, self.seed, self.search
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled visits with `row_id`, `label`, `split` and model-ready `features` columns."""

    rows: DataFrame
    counts: ClassCounts
    train_counts: ClassCounts
    preprocessor: Preprocessor
    seed: int = SEED
    search: NeighborSearch = ReachSearch()

    @property
    def width(self) -> int:
        return len(self.preprocessor.features)

    def part(self, split: str) -> DataFrame:
        return self.rows.filter(col("split") == split)

    def smote(self) -> Smote:
        return Smote(
            self.width,
            self.preprocessor.code_positions,
            search=self.search,
            seed=self.seed,
        )

    def balanced(self) -> TrainingData:
        """Return the training rows with the minority class oversampled. Other splits are never resampled."""
        balanced_df = self.smote().balance(self.part("train"), self.train_counts)
        return self._training_data(balanced_df, self.train_counts.balanced())

    def unbalanced(self) -> TrainingData:
        return self._training_data(
            self.part("train").withColumn("is_synthetic", lit(False)), self.train_counts
        )

    def evaluate(self, classifier: Classifier, split: str = "test") -> Row:
        """Return the classifier's confusion matrix counts and metrics on one split."""
        return (
            evaluate(classifier.score(self.part(split)), ["split"])
            .drop("split")
            .first()
        )

    def bundle(self, classifier: Classifier) -> ModelBundle:
        return ModelBundle(self.preprocessor, classifier)

    def save(self, output_dir: Location) -> None:
        """Write the `train` and `test` tables, with one column per feature, and the fitted preprocessor."""

        def write(staging: Location) -> None:
            self.preprocessor.save(staging / "preprocessing")
            for split in ("train", "test"):
                (staging / split).write_parquet(
                    self.part(split).select(
                        "row_id", "label", *self.preprocessor.named_columns()
                    )
                )

        output_dir.create(write)

    def _training_data(self, df: DataFrame, counts: ClassCounts) -> TrainingData:
        df = materialize_as_parquet(
            df.select("is_synthetic", "row_id", "label", "features")
        )
        return TrainingData(
            df, counts, self.width, self.counts.positive_weight, self.seed
        )
