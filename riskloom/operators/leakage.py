"""Data leakage checks that measure overlap between test sets and potential training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from riskloom.functions.columns import column, split_columns_by_type
from riskloom.functions.values import as_number, as_text
from riskloom.operators.joins import lookup
from riskloom.operators.splitting import subject_key
from riskloom.sources.scratch import materialize


def audit_test_sets(
    visits_df: DataFrame, test_ids_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Count each run's test visits whose subject or exact feature vector also occurs outside its test set.

    `test_ids_df` identifies each run's test visits by `run_id` and `row_id`. No pairwise comparison is
    needed: a subject or feature vector leaks exactly when its total visit count exceeds its test count.
    """
    string_cols, _ = split_columns_by_type(visits_df, feature_cols)
    feature_exprs = [
        (
            as_text(column(name))
            if name in string_cols
            else coalesce(as_number(column(name)), lit(0.0))
        ).alias(name)
        for name in feature_cols
    ]
    visits_df = visits_df.select(
        "row_id", "rid", struct(*feature_exprs).alias("inputs")
    )
    test_visits_df = materialize(
        test_ids_df.select("run_id", "row_id").distinct().join(visits_df, "row_id")
    )

    def group_key_counts_by_run(key: str) -> GroupedData:
        total_counts_df = materialize(
            visits_df.groupBy(key).agg(count("*").alias("all_rows"))
        )
        test_counts_df = test_visits_df.groupBy("run_id", key).agg(
            count("*").alias("rows")
        )
        return lookup(test_counts_df, total_counts_df, [key]).groupBy("run_id")

    is_leaked = col("all_rows") > col("rows")
    leaked_rows = F.sum(when(is_leaked, col("rows")).otherwise(0))
    feature_overlap_df = group_key_counts_by_run("inputs").agg(
        F.sum("rows").alias("test_rows"), leaked_rows.alias("twin_rows")
    )
    subject_overlap_df = group_key_counts_by_run("rid").agg(
        count("*").alias("test_subjects"),
        count_if(is_leaked).alias("leaked_subjects"),
        leaked_rows.alias("leaked_rows"),
    )
    return (
        feature_overlap_df.join(subject_overlap_df, "run_id", "left")
        .fillna(0)
        .select(
            "run_id",
            "test_rows",
            "test_subjects",
            "leaked_subjects",
            "leaked_rows",
            "twin_rows",
        )
    )


def subject_overlap(split_df: DataFrame) -> DataFrame:
    """Count rows and subjects overall and in the test split, plus subjects present in both splits."""
    subject_rows = col("rows")
    subject_test_rows = col("tested")
    return (
        split_df.groupBy(subject_key())
        .agg(count("*").alias("rows"), count_if(col("split") == "test").alias("tested"))
        .agg(
            F.sum(subject_rows).alias("labelled_rows"),
            count("*").alias("subjects"),
            F.sum(subject_test_rows).alias("test_rows"),
            count_if(subject_test_rows > 0).alias("test_subjects"),
            count_if(
                (subject_test_rows > 0) & (subject_test_rows < subject_rows)
            ).alias("shared_subjects"),
        )
    )
