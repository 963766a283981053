"""Label extraction, class counts and class weights for imbalanced data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from riskloom.errors import InputError
from riskloom.functions.columns import column, require_columns, split_columns_by_type
from riskloom.functions.values import as_label, parse_double
from riskloom.presets import TARGET


class ClassCounts(NamedTuple):
    """Row counts per class, also indexable as `counts[label]`."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return 0 if self.negatives < self.positives else 1

    @property
    def positive_weight(self) -> float:
        """The positive class weight that gives both classes the same total weight."""
        return self.negatives / max(self.positives, 1)

    def without(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(
            self.negatives - other.negatives, self.positives - other.positives
        )

    def balanced(self) -> "ClassCounts":
        """Return the counts after oversampling the minority class."""
        return ClassCounts(max(self), max(self))

    def require(self, min_rows: int, purpose: str) -> None:
        """Raise `InputError` unless each class has at least `min_rows` rows."""
        if min(self) < min_rows:
            raise InputError(
                f"Label {self.minority} has {min(self)} rows; {purpose} needs at least {min_rows}"
            )


def target_value(visits_df: DataFrame, target_col: str = TARGET) -> Column:
    """Return the target as a double, parsing it if non-numeric CSV values caused it to be read as a string."""
    require_columns(visits_df, [target_col], "as the outcome to predict")
    string_cols, _ = split_columns_by_type(visits_df, [target_col])
    return (
        parse_double(column(target_col))
        if string_cols
        else column(target_col).cast("double")
    )


def filter_labelled(visits_df: DataFrame, target_col: str = TARGET) -> DataFrame:
    """Keep rows whose target is 0 or 1 and add that value as `label`."""
    value = target_value(visits_df, target_col)
    return visits_df.filter(value.isin(0, 1)).withColumn("label", as_label(value))


def label_counts() -> list[Column]:
    """Return aggregate expressions that count `negatives` and `positives`."""
    label = col("label")
    return [
        count_if(label == 0).alias("negatives"),
        count_if(label == 1).alias("positives"),
    ]


def count_classes(df: DataFrame) -> ClassCounts:
    return ClassCounts(*df.agg(*label_counts()).first())


def balanced_weight(counts: ClassCounts) -> Column:
    """Return a sample weight that gives each class present the same total weight."""
    num_classes = sum(count > 0 for count in counts)
    negative_weight, positive_weight = (
        counts.total / (num_classes * count) if count else 0.0 for count in counts
    )
    return when(col("label") == 1, positive_weight).otherwise(negative_weight)


def cost_weight(positive_weight: float) -> Column:
    """Return a sample weight of 1 for negatives and `positive_weight` for positives."""
    return when(col("label") == 1, float(positive_weight)).otherwise(1.0)
