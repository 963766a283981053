"""Test that the kernel classifier's probabilities are calibrated on out-of-fold margins."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, reverse, when
from riskloom.jobs.common import load_core_cohort
from riskloom.models import learners
from riskloom.operators.labels import ClassCounts
from riskloom.operators.splitting import balanced_fold_counts
from tests.helpers import to_pandas, table

SMALL_SVM = replace(learners.KERNEL_SVM, landmarks=32)


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return load_core_cohort(spark, small_dir).split().balanced()


@given(st.integers(0, 50), st.integers(0, 50), st.integers(1, 7))
def test_fold_sizes_are_balanced_overall_and_per_class(negatives, positives, folds):
    sizes = np.array(
        list(balanced_fold_counts(ClassCounts(negatives, positives), folds).values())
    )
    assert sizes.sum(axis=0).tolist() == [negatives, positives] and sizes.min() >= 0
    assert np.ptp(sizes, axis=0).max() <= 1 and np.ptp(sizes.sum(axis=1)) <= 1


def test_calibration_margins_are_out_of_fold(data, monkeypatch):
    monkeypatch.setattr(
        learners.KernelSvmLearner, "_gamma", staticmethod(lambda _: 0.1)
    )
    _, held_out_df = SMALL_SVM.cross_fit(data)
    control_df = held_out_df.where("fold = 1 AND row_id % 5 = 0")
    is_perturbed = (col("fold") == 1) & (col("row_id") % 5 != 0)
    perturbed_df = held_out_df.withColumn(
        "features", when(is_perturbed, reverse("features")).otherwise(col("features"))
    )
    _, refit_df = SMALL_SVM.cross_fit(
        replace(data, rows=perturbed_df.select(data.rows.columns), layouts={})
    )
    before, after = (
        to_pandas(df).set_index("row_id").sort_index() for df in (held_out_df, refit_df)
    )
    margin_diff = (after["heldout_margin"] - before["heldout_margin"]).abs()
    assert len(margin_diff) == data.counts.total
    assert (
        margin_diff[to_pandas(control_df)["row_id"]].max()
        < 1e-8
        < 1e-2
        < margin_diff[before["fold"] != 1].mean()
    )
