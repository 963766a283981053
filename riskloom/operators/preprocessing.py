"""Convert raw visit columns to model inputs: encode text, impute missing values and standardize.

Preprocessed rows store their inputs in a single array column, `features`, in a fixed order.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, expr, zip_with
from pyspark.sql.types import IntegralType

from riskloom.errors import InputError, StorageError
from riskloom.functions.columns import (
    column,
    double_array_literal,
    quote_identifier,
    require_columns,
    split_columns_by_type,
)
from riskloom.functions.values import as_number, parse_double, population_stddev
from riskloom.operators.encoding import TextEncoder, Vocabulary
from riskloom.operators.frames import explode_features
from riskloom.operators.profiling import (
    LOW_CARDINALITIES,
    exact_medians,
    is_sparse,
    unpivot_numeric_features,
)
from riskloom.presets import Preset
from riskloom.session import run_in_threads
from riskloom.sources.folders import Location

NUMERIC = "numeric"
CATEGORICAL = "categorical"


@dataclass(frozen=True)
class Feature:
    """A model input computed as `(x - center) / spread`, where x is encoded text or an imputed number.

    Attributes:
        role: Only numeric features are scaled. Models treat both roles as ordered numbers.
        is_integral: Whether the source contains only integers, as encoded text does.
        distinct_values: The distinct count after cleaning, if it was computed.
    """

    name: str
    role: str
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    is_integral: bool = False
    distinct_values: int | None = None


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state for transforming raw rows into model inputs without the training data."""

    features: Sequence[Feature]
    encoder: TextEncoder
    sparse_columns: Sequence[str] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], preset: Preset
    ) -> "Preprocessor":
        """Fit encodings, fill values and roles for `feature_cols`. Use `with_scaler` to add scaling."""
        text_cols, numeric_cols = split_columns_by_type(df, feature_cols)
        encoder, profiles = run_in_threads(
            df.sparkSession,
            lambda: TextEncoder.fit(df, text_cols),
            lambda: _collect_numeric_profiles(
                df, numeric_cols if preset.data_driven else []
            ),
        )
        sparse_cols = [
            name for name in numeric_cols if name in profiles and profiles[name].sparse
        ]

        def build_feature(name: str) -> Feature:
            fill, cardinality = 0.0, None
            if name in text_cols:
                cardinality = encoder.vocabularies[name].size
            elif name in profiles:
                fill = profiles[name].median
                cardinality = profiles[name].filled_distinct_values
            is_categorical = preset.names_categorical(name) or (
                preset.data_driven and cardinality in LOW_CARDINALITIES
            )
            is_integral = name in text_cols or isinstance(
                df.schema[name].dataType, IntegralType
            )
            role = CATEGORICAL if is_categorical else NUMERIC
            return Feature(
                name,
                role,
                fill,
                is_integral=is_integral and fill.is_integer(),
                distinct_values=cardinality,
            )

        return cls(
            [build_feature(name) for name in feature_cols if name not in sparse_cols],
            encoder,
            sparse_cols,
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def code_positions(self) -> list[int]:
        """Indices of the features that remain integer-valued after preprocessing."""
        return [
            i
            for i, feature in enumerate(self.features)
            if feature.is_integral and feature.role == CATEGORICAL
        ]

    def with_scaler(
        self, cleaned_df: DataFrame, repeatable: bool = False
    ) -> "Preprocessor":
        """Fit each numeric feature's mean and population standard deviation on the output of `clean`.

        Floating-point error in a distributed sum depends on task order, and training can amplify it.
        `repeatable` removes this variation by rounding to about eleven significant digits.
        """
        numeric_indices = [
            i for i, feature in enumerate(self.features) if feature.role == NUMERIC
        ]
        moments_df = (
            explode_features(cleaned_df.select("features"), self.names)
            .filter(col("feature_no").isin(numeric_indices))
            .groupBy("feature_no")
            .agg(avg("value"), population_stddev(col("value")))
        )
        features = list(self.features)
        for i, center, stddev in moments_df.collect():
            spread = stddev or 1.0
            if not math.isfinite(center + spread):
                raise InputError(
                    f"Feature {features[i].name} holds values too large to be scaled"
                )
            if repeatable:
                decimals = 10 - math.floor(math.log10(spread))
                center = round(center, decimals)
                spread = round(spread, decimals)
            features[i] = replace(features[i], center=center, spread=spread)
        return replace(self, features=features)

    def clean(self, df: DataFrame) -> DataFrame:
        """Add encoded and imputed `features` without scaling. Numeric features supplied as strings are parsed."""
        require_columns(df, self.names, "as input of the model")
        text_cols, _ = split_columns_by_type(df, self.names)
        joined_df, code_exprs = self.encoder.code_expressions(df)

        def to_numeric(name: str) -> Column:
            if name in code_exprs:
                return code_exprs[name]
            return (
                parse_double(column(name))
                if name in text_cols
                else expr(f"double({quote_identifier(name)})")
            )

        values = array(*map(to_numeric, self.names)).cast("array<double>")
        fill_values = double_array_literal(
            feature.fill_value for feature in self.features
        )
        imputed = zip_with(
            values, fill_values, lambda value, fill: coalesce(as_number(value), fill)
        )
        return joined_df.withColumn("features", imputed).drop(
            *set(joined_df.columns) - set(df.columns)
        )

    def scaled(self) -> Column:
        """Return an expression that standardizes the `features` column produced by `clean`."""
        centers = double_array_literal(feature.center for feature in self.features)
        spreads = double_array_literal(feature.spread for feature in self.features)
        return F.transform(
            "features", lambda value, i: (value - centers[i]) / spreads[i]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded, imputed and standardized `features` column to raw rows."""
        return self.clean(df).withColumn("features", self.scaled())

    def named_columns(self) -> list[Column]:
        """Return one column per element of `features`, aliased to its feature name."""
        return [
            expr(f"features[{i}] AS {quote_identifier(name)}")
            for i, name in enumerate(self.names)
        ]

    def save(self, folder: Location) -> None:
        """Save feature order, roles, fill values and scaler as JSON, and large vocabularies as Parquet."""

        def write(staging: Location) -> None:
            if self.encoder.dictionary is not None:
                (staging / "dictionary").write_parquet(self.encoder.dictionary)
            manifest = {
                "features": [asdict(feature) for feature in self.features],
                "vocabularies": {
                    name: asdict(vocab)
                    for name, vocab in self.encoder.vocabularies.items()
                },
                "sparse_columns": list(self.sparse_columns),
            }
            (staging / "features.json").write_json(manifest)

        folder.create(write)

    @classmethod
    def load(cls, folder: Location) -> "Preprocessor":
        """Load a saved preprocessor from `folder` or its latest version, raising an error if it is incomplete."""
        folder = folder.latest()
        manifest = (folder / "features.json").read_json()
        vocabularies = {
            name: Vocabulary(**vocab)
            for name, vocab in manifest["vocabularies"].items()
        }
        expected_count = sum(
            vocab.size for vocab in vocabularies.values() if vocab.texts is None
        )
        dictionary_df = (
            (folder / "dictionary").read_parquet() if expected_count else None
        )
        if expected_count and dictionary_df.count() != expected_count:
            raise StorageError(f"The dictionary in {folder.path} is incomplete")
        features = [Feature(**feature) for feature in manifest["features"]]
        return cls(
            features,
            TextEncoder(vocabularies, dictionary_df),
            manifest["sparse_columns"],
        )


def _collect_numeric_profiles(
    df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, Row]:
    if not numeric_cols:
        return {}
    sparse = is_sparse(col("total_rows") - col("present_rows"), col("total_rows"))
    profiles_df = exact_medians(
        unpivot_numeric_features(df, numeric_cols), ["feature"]
    ).withColumn("sparse", sparse)
    return {profile.feature: profile for profile in profiles_df.collect()}
