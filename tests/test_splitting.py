import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskloom.errors import InputError
from riskloom.operators.labels import ClassCounts
from riskloom.operators.splitting import (
    sample_rows,
    stratified_folds,
    stratified_split,
    subject_split,
    train_quotas,
    validation_split,
)
from riskloom.plans.training_set import stage_counts
from tests.helpers import to_pandas


def make_labelled_rows(spark, counts):
    return spark.range(counts.total).select(
        col("id").alias("row_id"),
        (col("id") < counts.positives).cast("int").alias("label"),
    )


def count_by_split_and_label(df, split_col):
    return to_pandas(df).groupby([split_col, "label"]).size().to_dict()


def test_stage_counts_for_typical_cohort():
    assert stage_counts(ClassCounts(8_894, 3_036)) == {
        "labelled": (8_894, 3_036),
        "train": (7_115, 2_429),
        "test": (1_779, 607),
        "balanced": (7_115, 7_115),
    }


@given(st.integers(0, 10**13), st.integers(1, 10**13))
def test_train_quotas_use_largest_remainder_method(negatives, positives):
    total = negatives + positives
    train_size = total - -(-total // 5)
    (quota_0, remainder_0), (quota_1, remainder_1) = divmod(
        train_size * negatives, total
    ), divmod(train_size * positives, total)
    unallocated = train_size - quota_0 - quota_1
    expected = (
        (quota_0 + unallocated, quota_1)
        if remainder_0 >= remainder_1
        else (quota_0, quota_1 + unallocated)
    )
    assert train_quotas(ClassCounts(negatives, positives)) == expected


def test_stratified_split_counts_for_small_input(spark):
    counts = ClassCounts(7, 3)
    split_df = stratified_split(make_labelled_rows(spark, counts), counts)
    assert count_by_split_and_label(split_df, "split") == {
        ("train", 0): 6,
        ("train", 1): 2,
        ("test", 0): 1,
        ("test", 1): 1,
    }


def test_rejects_class_with_single_row(spark):
    counts = ClassCounts(9, 1)
    with pytest.raises(InputError, match="Label 1 has 1 rows"):
        stratified_split(make_labelled_rows(spark, counts), counts)


def test_large_split_is_exact_and_independent_of_partitioning(spark):
    counts = ClassCounts(140_003, 59_998)
    df = make_labelled_rows(spark, counts)
    baseline = to_pandas(stratified_split(df, counts)).sort_values(
        "row_id", ignore_index=True
    )
    repartitioned = to_pandas(stratified_split(df.repartition(5), counts)).sort_values(
        "row_id", ignore_index=True
    )
    assert baseline.equals(repartitioned)
    assert tuple(
        baseline[baseline["split"] == "train"].groupby("label").size()
    ) == train_quotas(counts)
    for chunk in np.array_split((baseline["split"] == "test").to_numpy(), 10):
        assert 0.19 < chunk.mean() < 0.21


def test_different_seeds_produce_different_splits(spark):
    counts = ClassCounts(70, 30)
    splits = [
        to_pandas(stratified_split(make_labelled_rows(spark, counts), counts, seed))[
            "split"
        ]
        for seed in (1, 2)
    ]
    assert not splits[0].equals(splits[1])


def test_remainder_rows_are_assigned_to_first_folds(spark, as_if_large):
    counts = ClassCounts(503, 101)
    fold_counts = count_by_split_and_label(
        stratified_folds(make_labelled_rows(spark, counts), counts, 5), "fold"
    )
    assert [fold_counts[fold, 0] for fold in range(1, 6)] == [101, 101, 101, 100, 100]
    assert [fold_counts[fold, 1] for fold in range(1, 6)] == [21, 20, 20, 20, 20]


def test_validation_rows_are_drawn_from_train_split(spark):
    counts = ClassCounts(71, 30)
    df = make_labelled_rows(spark, counts)
    three_way_split = to_pandas(validation_split(df, counts))["split"]
    two_way_split = to_pandas(stratified_split(df, counts))["split"]
    assert three_way_split.value_counts().to_dict() == {
        "train": 64,
        "test": 21,
        "validation": 16,
    }
    assert (three_way_split == "test").equals(two_way_split == "test")


def test_single_subject_is_held_out(spark):
    df = make_labelled_rows(spark, ClassCounts(3, 2)).withColumn("rid", lit(9))
    assert set(to_pandas(subject_split(df))["split"]) == {"test"}


def test_sample_selects_preferred_rows_first(spark):
    df = make_labelled_rows(spark, ClassCounts(50, 4))
    sample = to_pandas(
        sample_rows(df.repartition(4), 10, prefer=col("label") == 1)
    ).sort_values("sample_no")
    assert list(sample["sample_no"]) == list(range(1, 11))
    assert list(sample["label"]) == [1] * 4 + [0] * 6
    assert sample["row_id"].is_unique
