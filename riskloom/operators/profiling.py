"""Feature profiling statistics. Each statistic reads all its columns in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.columns import (
    column,
    double_array_literal,
    array_element,
    split_columns_by_type,
)
from riskloom.functions.values import as_number, as_text, population_stddev
from riskloom.operators.frames import explode_records
from riskloom.operators.labels import label_counts
from riskloom.operators.ordering import running_totals

TOP_MISSING_FEATURES = 10

# Cardinalities that suggest a categorical feature. Constant features are excluded.
LOW_CARDINALITIES = (2, 3, 4, 5)

# The quantile sketch has a relative rank error of at most 1/4,000. Keeping only 2,000 of
# its quantiles adds another 1/4,000.
_SKETCH_ACCURACY = 4_000
_QUANTILES = 2_000
_SHARDS = 512

# The distinct-count sketch is exact up to 2**14 values, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def is_sparse(missing_rows: Column, total_rows: Column) -> Column:
    """Check whether a feature is too sparse to impute, meaning it is missing in at least half of the rows."""
    return 2 * missing_rows >= total_rows


def unpivot_numeric_features(
    df: DataFrame, feature_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `feature_cols` into `feature` and `value` rows, with null for missing values."""
    unpivot_expr = explode_records(
        {"feature": name, "value": as_number(column(name))} for name in feature_cols
    )
    return df.select(*keys, unpivot_expr)


def exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the interpolated `median` of each group's non-null `value`, for groups of any size.

    Also returns `total_rows`, `present_rows`, `distinct_values` and `filled_distinct_values`. The last is the
    distinct count after median imputation, which is one higher if the imputed median falls between two values.
    """
    counts_df = df.groupBy(*keys, "value").agg(
        count("*").alias("rows"), count("value").alias("present")
    )
    preceding_count = col("present_before")
    total = col("present_total")
    running_count = preceding_count + col("present")
    lower, upper = col("_lower"), col("_upper")
    imputes_new_value = (lower < upper) & (col("present_rows") < col("total_rows"))
    return (
        running_totals(counts_df, keys, "value", ["present"])
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("present").alias("present_rows"),
            count("value").alias("distinct_values"),
            F.min(when(2 * running_count >= total, col("value"))).alias("_lower"),
            F.min(when(2 * running_count > total, col("value"))).alias("_upper"),
        )
        .withColumn(
            "median", when(lower < upper, lower / 2 + upper / 2).otherwise(lower)
        )
        .withColumn(
            "filled_distinct_values",
            col("distinct_values") + when(imputes_new_value, 1).otherwise(0),
        )
        .drop("_lower", "_upper")
    )


def median_bracket(value_col: str) -> Column:
    """Build an aggregate giving guaranteed lower and upper bounds on the median, or null for small groups."""
    margin = 5 / _SKETCH_ACCURACY
    bracket = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    return when(count(value_col) >= _SKETCH_ACCURACY, bracket)


def clip_to_bracket(value_col: str, bracket_col: str) -> Column:
    """Clip non-null values to their `median_bracket`, preserving the median with far fewer distinct values to sort."""
    return least(
        greatest(value_col, array_element(bracket_col, 0)),
        array_element(bracket_col, 1),
    )


def approximate_medians(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's `present_rows` and a `median_estimate` with a rank error below 0.1 percent.

    Each input shard is summarized as evenly spaced quantiles. The estimate is the
    median of those quantiles, weighted by shard size.
    """
    probs = double_array_literal((i + 0.5) / _QUANTILES for i in range(_QUANTILES))
    shards_df = (
        unpivot_numeric_features(
            _with_shard(df, feature_cols), feature_cols, ["_shard"]
        )
        .groupBy("feature", "_shard")
        .agg(
            count("value").alias("rows"),
            percentile_approx("value", probs, _SKETCH_ACCURACY).alias("quantiles"),
        )
        .withColumn("present_rows", F.sum("rows").over(Window.partitionBy("feature")))
    )
    running_count = (
        F.sum("rows").over(Window.partitionBy("feature").orderBy("quantile"))
        / _QUANTILES
    )
    return (
        shards_df.select(
            "feature",
            "rows",
            "present_rows",
            explode_outer("quantiles").alias("quantile"),
        )
        .withColumn(
            "upper_half",
            when(2 * running_count >= col("present_rows"), col("quantile")),
        )
        .groupBy("feature", "present_rows")
        .agg(F.min("upper_half").alias("median_estimate"))
    )


def distinct_counts(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's exact `distinct_values` before imputation, and the row count of its mode."""
    text_cols, _ = split_columns_by_type(df, feature_cols)
    unpivot_expr = explode_records(
        {
            "feature": name,
            "text": as_text(column(name)) if name in text_cols else None,
            "number": None if name in text_cols else as_number(column(name)),
        }
        for name in feature_cols
    )
    non_null_count = count_if(col("text").isNotNull() | col("number").isNotNull())
    return (
        df.select(unpivot_expr)
        .groupBy("feature", "text", "number")
        .agg(non_null_count.alias("rows"))
        .groupBy("feature")
        .agg(
            count_if(col("rows") > 0).alias("distinct_values"),
            F.max("rows").alias("commonest_rows"),
        )
    )


def approximate_distinct_counts(
    df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's `distinct_estimate` (exact for small counts) and low-cardinality flag, `few_values`."""
    text_cols, _ = split_columns_by_type(df, feature_cols)

    def build_sketch(name: str) -> Column:
        value = as_text(column(name)) if name in text_cols else as_number(column(name))
        return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)

    return (
        _with_shard(df, feature_cols)
        .groupBy("_shard")
        .agg(
            explode_records(
                {"feature": name, "sketch": build_sketch(name)} for name in feature_cols
            )
        )
        .groupBy("feature")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "distinct_estimate"
            )
        )
        .withColumn("few_values", col("distinct_estimate").isin(*LOW_CARDINALITIES))
    )


def missing_profile(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's missing counts and sparsity flag, and rank those with the most missing values.

    Missing text is encoded as its own category, so it is counted only in `raw_missing`.
    """
    text_cols, _ = split_columns_by_type(df, feature_cols)

    def count_missing(position: int, name: str) -> dict[str, object]:
        null_count = count_if(
            (column(name) if name in text_cols else as_number(column(name))).isNull()
        )
        return {
            "feature": name,
            "position": position,
            "total_rows": count("*"),
            "raw_missing": null_count,
            "missing_rows": lit(0).cast("bigint") if name in text_cols else null_count,
        }

    missing = col("missing_rows")
    total = col("total_rows")
    rank = row_number().over(
        Window.partitionBy(total).orderBy(missing.desc(), "position")
    )
    return df.agg(
        explode_records(
            count_missing(position, name) for position, name in enumerate(feature_cols)
        )
    ).select(
        "feature",
        "raw_missing",
        "missing_rows",
        try_divide(100.0 * missing, total).alias("missing_pct"),
        is_sparse(missing, total).alias("sparse"),
        when(is_sparse(missing, total), 0).otherwise(missing).alias("cells_to_fill"),
        when((missing > 0) & (rank <= TOP_MISSING_FEATURES), rank).alias("top_place"),
    )


def numeric_profile(
    df: DataFrame, feature_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Compute missing and distinct counts, median, mean and standard deviation per feature and non-null group."""
    unpivoted_df = unpivot_numeric_features(df, feature_cols, [group_col])
    keys = [group_col, "feature"]
    moments_df = unpivoted_df.groupBy(*keys).agg(
        avg("value").alias("mean"), population_stddev(col("value")).alias("deviation")
    )
    missing = col("total_rows") - col("present_rows")
    return (
        exact_medians(unpivoted_df, keys)
        .join(moments_df, keys)
        .select(
            *keys,
            "total_rows",
            missing.alias("missing_rows"),
            is_sparse(missing, col("total_rows")).alias("sparse"),
            "distinct_values",
            "median",
            "mean",
            "deviation",
        )
    )


def label_balance(
    visits_df: DataFrame, targets: Mapping[int, str], group_col: str
) -> DataFrame:
    """Compute the class balance and the number of unlabelled rows dropped, per group and outcome horizon."""
    outcomes = explode_records(
        {"horizon_years": years, "label": column(name)}
        for years, name in targets.items()
    )
    negatives = col("negatives")
    positives = col("positives")
    labeled_count = negatives + positives
    return (
        visits_df.select(group_col, outcomes)
        .groupBy(group_col, "horizon_years")
        .agg(count("*").alias("total_rows"), *label_counts())
        .select(
            group_col,
            "horizon_years",
            labeled_count.alias("kept_rows"),
            (col("total_rows") - labeled_count).alias("dropped_rows"),
            negatives,
            positives,
            try_divide(positives, labeled_count).alias("positive_share"),
            try_divide(negatives, positives).alias("positive_weight"),
        )
    )


def _with_shard(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add `_shard` so per-partition sketches are merged in two stages, avoiding a single-task bottleneck."""
    return df.select(*map(column, feature_cols)).withColumn(
        "_shard", spark_partition_id() % _SHARDS
    )
