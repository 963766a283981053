import pytest

from riskloom.operators import metrics
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("measure", [metrics.best_thresholds, metrics.evaluate])
def test_partition_count_scales_with_input_without_changing_metrics(
    spark, monkeypatch, measure
):
    # Synthetic scores: a third are tied, leaving 802 distinct (model, score) pairs.
    scored = spark.range(0, 1_200, numPartitions=3).selectExpr(
        "id % 2 AS model",
        "int(id % 7 < 2) AS label",
        "int(id % 5 = 0) AS prediction",
        "if(id % 3 = 0, 600, id) / 1200 AS score",
    )
    expected = measure(scored, ["model"]).toArrow()
    monkeypatch.setattr("riskloom.operators.ordering.ROWS_PER_TASK", 100)
    actual = measure(scored, ["model"], row_count=1_200)
    assert ", 9), REPARTITION_BY_NUM" in get_executed_plan(actual)
    assert (
        metrics.counts_by_score(
            scored, ["model"], row_count=1_200
        ).rdd.getNumPartitions()
        == 12
    )
    assert_same_rows(actual, expected)
