import numpy as np
import pytest
from pyspark.sql.functions import col
from riskloom.jobs import profiling
from riskloom.operators.profiling import (
    approximate_distinct_counts,
    approximate_medians,
    exact_medians,
)
from tests.helpers import to_pandas, table


def test_exact_medians_of_small_groups(spark, as_if_large):
    groups = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "odd": [5.0, None, 1.0, 9.0],
        "none": [None],
        "huge": [1.5e308, 1.7e308],
    }
    records = [(name, value) for name in groups for value in groups[name]]
    df = spark.createDataFrame(records, "name string, value double")
    medians = {row.name: row.median for row in exact_medians(df, ["name"]).collect()}
    assert medians == {
        "even": 2.5,
        "odd": 5.0,
        "none": None,
        "huge": pytest.approx(1.6e308),
    }


def test_approximate_medians_are_within_rank_tolerance(spark, awkward_dir):
    visits = table(awkward_dir, "extended_visits").query("target_2yr in (0, 1)")
    estimates = to_pandas(profiling.approx_feature_medians(spark, awkward_dir))
    assert len(estimates) == 19
    for feature, non_null_count, estimate in estimates.itertuples(index=False):
        values = visits[feature].dropna()
        assert non_null_count == len(values)
        assert np.isnan(estimate) == values.empty
        assert (
            min((values <= estimate).sum(), (values >= estimate).sum())
            >= 0.499 * non_null_count - 1
        )


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    visits = table(awkward_dir, "extended_visits").query("target_2yr in (0, 1)")
    estimates = to_pandas(profiling.approx_distinct_counts(spark, awkward_dir))
    assert len(estimates) == 27
    for feature, estimate, is_low_cardinality in estimates.itertuples(index=False):
        values = (
            visits[feature].fillna("nan")
            if visits[feature].dtype == object
            else visits[feature]
        )
        assert estimate == values.nunique()
        assert is_low_cardinality == (2 <= estimate <= 5)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(600_000).select(
        col("id").alias("rising"), (-col("id")).alias("falling")
    )
    for row in approximate_distinct_counts(df, df.columns).collect():
        assert row.distinct_estimate == pytest.approx(600_000, rel=0.05)
    for row in approximate_medians(df, df.columns).collect():
        assert abs(row.median_estimate) == pytest.approx(300_000, abs=600)
