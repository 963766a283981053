"""Quality filtering of documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    when,
    xxhash64,
)

from riskloom.llm.robust_covariance import MinCovDetEstimator, chi_square_quantile
from riskloom.llm.text_statistics import text_statistics
from riskloom.operators.joins import lookup, measure
from riskloom.sources.scratch import materialize_as_parquet

# Maps each feature expression to its scale: a typical difference between two prose documents.
COORDINATES = {
    "log(n_words)": 1.5,
    "log(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds, plus outlier detection settings for the documents that pass them.

    Attributes:
        confidence: Fraction of a normally distributed cohort that would be retained.
        support: Fraction of each cohort assumed to be inliers.
        min_cohort: Minimum documents per cohort. A smaller source falls back to its language's model, and a
            smaller language to the global model.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.999
    support: float = 0.6
    min_cohort: int = 30


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of `docs_df` (doc_id, text, lang, source). Texts are read once and never shuffled.

    Returns `doc_id`, the counts from `text_statistics`, `base_failed` (violates a fixed threshold), `kept`
    and `distance`, the robust Mahalanobis distance. `distance` is null when `base_failed` is true, as it is
    for null and empty texts. A null language or source is a valid grouping key, and rows are not
    deduplicated. Empty input gives empty output, and each text must fit in one task's memory.
    """
    cohort_keys = {
        "source_cohort": _cohort_key("lang", "source"),
        "language_cohort": _cohort_key("lang"),
    }
    keyed_df = docs_df.select(
        col("doc_id").alias("doc_id"),
        text_statistics("text").alias("counts"),
        *(key.alias(name) for name, key in cohort_keys.items()),
    )
    counts_df = materialize_as_parquet(keyed_df).select(
        "doc_id", "counts.*", *cohort_keys
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    features = array(*(expr(formula) / scale for formula, scale in COORDINATES.items()))
    df = counts_df.withColumns(
        {"base_failed": base_failed, "point": when(~base_failed, features)}
    )

    estimator = MinCovDetEstimator(len(COORDINATES), rules.support)
    global_key = xxhash64(lit("all documents"))
    train_df = df.filter(~col("base_failed")).select(
        "point", explode(array(*cohort_keys, global_key)).alias("cohort")
    )
    models_df = estimator.fit(
        train_df, when(col("cohort") == global_key, 1).otherwise(rules.min_cohort)
    )
    models_size = measure(models_df)
    for name in cohort_keys:
        fitted_df = models_df.select(
            col("cohort").alias(name), col("cohort").alias(f"fitted_{name}")
        )
        df = lookup(df, fitted_df, [name], "left", models_size)
    df = df.withColumn(
        "cohort", coalesce(*(f"fitted_{name}" for name in cohort_keys), global_key)
    )
    df = lookup(df, models_df, ["cohort"], "left", models_size).withColumn(
        "squared", estimator.squared_distance()
    )

    is_outlier = coalesce(
        col("squared") > chi_square_quantile(rules.confidence, len(COORDINATES)),
        lit(False),
    )
    return df.select(
        *counts_df.drop(*cohort_keys).columns,
        "base_failed",
        (~col("base_failed") & ~is_outlier).alias("kept"),
        sqrt("squared").alias("distance"),
    )


def _cohort_key(*col_names: str) -> Column:
    """Hash the columns into a fixed-width key. `xxhash64` skips nulls, so each value is paired with a null flag."""
    return xxhash64(*(part for name in col_names for part in (isnull(name), col(name))))
