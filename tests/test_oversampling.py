import numpy as np
import pytest
from pyspark.sql.functions import array, col, sqrt

from riskloom.errors import InputError
from riskloom.operators.labels import ClassCounts
from riskloom.operators.oversampling import Smote
from tests.brute_force import FEATURES, nearest_distances
from tests.helpers import to_pandas, table


def make_collinear_points(spark, counts):
    return spark.range(counts.total).select(
        col("id").alias("row_id"),
        (col("id") < counts.positives).cast("int").alias("label"),
        array(sqrt("id")).alias("features"),
    )


def check_and_score_neighbours(synthetic_pdf, original_pdf):
    """Validate SMOTE interpolation and return the fraction of neighbours among their parent's five nearest."""
    minority = original_pdf[original_pdf["label"] == 1][FEATURES]
    parents = minority.loc[synthetic_pdf["parent_id"]].to_numpy()
    neighbours = minority.loc[synthetic_pdf["neighbor_id"]].to_numpy()
    expected = parents + synthetic_pdf[["gap"]].to_numpy() * (neighbours - parents)
    expected[:, FEATURES.index("ptgender")] = np.trunc(
        expected[:, FEATURES.index("ptgender")]
    )
    np.testing.assert_allclose(synthetic_pdf[FEATURES], expected, atol=1e-9)
    assert synthetic_pdf["gap"].between(0, 1, inclusive="left").all()
    assert (synthetic_pdf["parent_id"] != synthetic_pdf["neighbor_id"]).all()
    fifth_nearest_distance = nearest_distances(minority.to_numpy())[
        minority.index.get_indexer(synthetic_pdf["parent_id"]), -1
    ]
    return (
        np.linalg.norm(neighbours - parents, axis=1) <= fifth_nearest_distance + 1e-9
    ).mean()


def test_sampling_is_uniform_and_deterministic(spark):
    counts = ClassCounts(6, 30_006)
    df = make_collinear_points(spark, counts)
    synthetic_df = Smote(width=1).synthesize(df, counts)
    assert sorted(synthetic_df.collect()) == sorted(
        Smote(width=1).synthesize(df.repartition(3), counts).collect()
    )
    synthetic_pdf = to_pandas(synthetic_df)
    pair_counts = synthetic_pdf.groupby(["parent_id", "neighbor_id"]).size()
    assert set(synthetic_pdf["label"]) == {0}
    assert len(pair_counts) == 30
    assert pair_counts.between(850, 1_150).all()
    np.testing.assert_allclose(
        synthetic_pdf["gap"].quantile([0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.02
    )


def test_rejects_too_few_minority_rows(spark):
    counts = ClassCounts(20, 5)
    with pytest.raises(InputError, match="Label 1 has 5 rows"):
        Smote(width=1).balance(make_collinear_points(spark, counts), counts)


def test_balanced_input_is_unchanged(spark):
    counts = ClassCounts(3, 3)
    df = make_collinear_points(spark, counts)
    assert (
        sorted(Smote(width=1).balance(df, counts).select(*df.columns).collect())
        == df.collect()
    )
