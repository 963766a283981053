"""Statistical significance of the difference between two models' ROC-AUCs (DeLong et al., 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    var_samp,
    when,
)

from riskloom.functions.columns import array_of
from riskloom.functions.values import zero_if_negligible
from riskloom.operators.frames import union_all
from riskloom.operators.joins import lookup
from riskloom.operators.labels import label_counts
from riskloom.operators.ordering import running_totals
from riskloom.sources.scratch import materialize

# Runs with up to this many models are processed together. Larger runs are bucketed by powers of two.
_SMALL_ROSTER = 8


def paired_auc(scores_df: DataFrame) -> DataFrame:
    """Compute both ROC-AUCs and the standard error of their difference for each pair of models in a run.

    Only visits that both models scored with the same label are counted, once each. The standard error is derived
    from the differences in placement values: each visit's rank among visits of the opposite label. Each model's
    scores are ranked once for all its comparisons; pairs are formed only in the final aggregation.
    """
    models_df = materialize(
        scores_df.groupBy("run_id").agg(
            sort_array(collect_set("model")).alias("models")
        )
    )
    size_bucket = ceil(log2(greatest(size("models"), lit(_SMALL_ROSTER))))
    widths = models_df.groupBy(size_bucket).agg(F.max(size("models"))).collect() or [
        (0, 1)
    ]
    return union_all(
        _compare(scores_df, models_df.filter(size_bucket == key), range(width))
        for key, width in widths
    )


def _compare(scores_df: DataFrame, models_df: DataFrame, slots: range) -> DataFrame:
    """Compare all model pairs for the runs in `models_df`. `slots` must cover every model index in a run."""
    visits_df = materialize(
        lookup(scores_df, models_df, ["run_id"])
        .withColumn("slot", array_position("models", col("model")) - 1)
        .groupBy("run_id", "row_id", "label")
        .agg(
            array_of(f"max(if(slot = {slot}, score, null))" for slot in slots).alias(
                "scores"
            )
        )
    )

    def mask_by_label(label: int, value: Column) -> Column:
        return when(col("label") == label, value)

    placement_diff = col("below_a") - col("below_b")
    positives = col("positives")
    negatives = col("negatives")
    variance = (
        col("variance_1") / negatives**2 / positives
        + col("variance_0") / positives**2 / negatives
    )
    return (
        _placements(visits_df, slots)
        .select("*", inline("placed").alias("a", "below_a"))
        .select(
            "*",
            inline(F.filter("placed", lambda other: other.slot > col("a"))).alias(
                "b", "below_b"
            ),
        )
        .withColumns(
            {"below_a": col("below_a")[col("b")], "below_b": col("below_b")[col("a")]}
        )
        .groupBy("run_id", "a", "b")
        .agg(
            *label_counts(),
            *(
                avg(mask_by_label(1, col(f"below_{side}"))).alias(f"mean_{side}")
                for side in "ab"
            ),
            *(
                var_samp(mask_by_label(label, placement_diff)).alias(
                    f"variance_{label}"
                )
                for label in (0, 1)
            ),
        )
        .filter((positives >= 2) & (negatives >= 2))
        .join(models_df, "run_id")
        .select(
            "run_id",
            *(col("models")[col(side)].alias(f"model_{side}") for side in "ab"),
            positives,
            negatives,
            *((col(f"mean_{side}") / negatives).alias(f"auc_{side}") for side in "ab"),
            zero_if_negligible(sqrt(variance), 1e-9).alias("std_error"),
        )
    )


def _placements(visits_df: DataFrame, slots: range) -> DataFrame:
    """Compute each visit's placement values as `placed`: a `slot` and `below` array for each model that scored it.

    `below[b]` counts the opposite-label visits shared with model b that this model scores lower. Ties count as 0.5.
    """
    keys = ["run_id", "slot"]
    scores_df = visits_df.select(
        "*", posexplode("scores").alias("slot", "score")
    ).filter(col("score").isNotNull())
    shared_counts = {
        f"shared_{label}_{other_slot}": expr(
            f"count_if(label = {label} AND scores[{other_slot}] IS NOT NULL)"
        )
        for label in (0, 1)
        for other_slot in slots
    }
    counts_df = scores_df.groupBy(*keys, "score").agg(
        *(count.alias(name) for name, count in shared_counts.items())
    )
    rank_exprs = (
        array_of(f"shared_{label}_{b}_before + shared_{label}_{b} / 2" for b in slots)
        for label in (1, 0)
    )
    totals_df = running_totals(counts_df, keys, "score", list(shared_counts))
    ranks_df = materialize(
        totals_df.select(*keys, "score", array(*rank_exprs).alias("below"))
    )
    agg_expr = collect_list(
        struct("slot", col("below")[col("label")].alias("below"))
    ).alias("placed")
    return (
        lookup(scores_df.drop("scores"), ranks_df, [*keys, "score"])
        .groupBy("run_id", "row_id", "label")
        .agg(agg_expr)
    )
