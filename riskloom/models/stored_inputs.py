"""Load preprocessing for stored models, with text features of any cardinality.

A feature's categories are stored in the `categories` array of its `stored_features` row or, if too large
for a single value, as rows of the optional `stored_categories` table. In both cases the size is checked first.
Only small vocabularies are collected to the driver; larger ones stay distributed and are joined to the visits.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    posexplode,
    when,
)

from riskloom.errors import StorageError
from riskloom.operators import encoding
from riskloom.operators.encoding import TextEncoder, Vocabulary, entry_bytes
from riskloom.operators.preprocessing import Feature, Preprocessor
from riskloom.sources.folders import Location
from riskloom.sources.tables import read_table

CATEGORY_TABLE = "stored_categories"


@dataclass(frozen=True)
class ModelInputs:
    """The preprocessor and per-feature coefficients of a stored model."""

    preprocessor: Preprocessor
    coefficients: Sequence[float]


@dataclass(frozen=True)
class StoredInputs:
    """The `features` table and optional `categories` table of a model catalogue.

    A null `categories` array means the feature's categories are stored in the `categories` table.
    """

    features: DataFrame
    categories: DataFrame | None

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        location = Location(spark, data_dir) / f"{CATEGORY_TABLE}.parquet"
        return cls(
            read_table(spark, data_dir, "stored_features"),
            location.read_parquet() if location.exists() else None,
        )

    def load(self, model_ids: Sequence[int]) -> dict[int, ModelInputs]:
        model_filter = col("model_id").isin(list(model_ids))
        array_bytes = aggregate(
            "categories", lit(0).cast("long"), lambda acc, text: acc + entry_bytes(text)
        )
        features_df = self.features.filter(model_filter).withColumns(
            {"size": array_size("categories"), "bytes": array_bytes}
        )
        fits_inline = col("bytes") <= encoding.INLINE_BYTES
        # Duplicate categories in an array use the index of their first occurrence as the code.
        entries_df = (
            features_df.filter(~fits_inline)
            .select(
                "model_id",
                "feature",
                posexplode("categories").alias("code", "text_value"),
            )
            .groupBy("model_id", "feature", "text_value")
            .agg(F.min("code").cast("bigint").alias("code"))
        )
        table_vocabularies = {}
        if self.categories is not None:
            entries_df = entries_df.unionByName(
                self.categories.select(*entries_df.columns)
            )
            by_feature = self.categories.filter(model_filter).groupBy(
                "model_id", "feature"
            )
            sizes = by_feature.agg(
                count("*"), F.sum(entry_bytes(col("text_value")))
            ).collect()
            table_vocabularies = {
                (model_id, name): Vocabulary(size, None, num_bytes)
                for model_id, name, size, num_bytes in sizes
            }

        def resolve_vocabulary(row: Row) -> Vocabulary:
            if row.size is not None:
                return (
                    Vocabulary.listing(row.categories)
                    if row.categories
                    else Vocabulary(row.size, None, row.bytes)
                )
            if (row.model_id, row.feature) not in table_vocabularies:
                raise StorageError(
                    f"The categories of {row.feature} in stored model {row.model_id} are missing"
                )
            return table_vocabularies[row.model_id, row.feature]

        def build_model_inputs(model_id: int, rows: Sequence[Row]) -> ModelInputs:
            vocabularies = {
                row.feature: resolve_vocabulary(row) for row in rows if row.size != 0
            }
            needs_join = any(
                vocabulary.texts is None for vocabulary in vocabularies.values()
            )
            dictionary_df = (
                entries_df.filter(col("model_id") == model_id).drop("model_id")
                if needs_join
                else None
            )
            features = [
                Feature(
                    row.feature,
                    row.feature_role,
                    row.fill_value,
                    row.center,
                    row.spread,
                )
                for row in rows
            ]
            preprocessor = Preprocessor(
                features, TextEncoder(vocabularies, dictionary_df)
            )
            return ModelInputs(preprocessor, [row.coefficient for row in rows])

        rows_by_model = defaultdict(list)
        feature_rows = features_df.withColumn(
            "categories", when(fits_inline, col("categories"))
        ).collect()
        for row in sorted(feature_rows, key=lambda row: (row.model_id, row.feature_no)):
            rows_by_model[row.model_id].append(row)
        return {
            model_id: build_model_inputs(model_id, rows)
            for model_id, rows in rows_by_model.items()
        }
