"""Model-agnostic permutation importance: the drop in ROC-AUC when one feature is permuted."""

import math
from collections.abc import Iterable, Iterator
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.functions.arrays import Scorer, to_matrix
from riskloom.functions.hashing import seeded_hash, seeded_randint
from riskloom.models.bundle import ModelBundle
from riskloom.operators.frames import create_small_df, task_count
from riskloom.operators.labels import ClassCounts
from riskloom.operators.metrics import roc_auc
from riskloom.operators.score_runs import (
    RANGE_SCORES,
    RUN_SCHEMA,
    auc_from_runs,
    build_score_runs,
)
from riskloom.operators.splitting import sample_rows
from riskloom.presets import SEED

IMPORTANCE_SCHEMA = "feature string, place int, roc_auc double, auc_drop double"

# Values are permuted by cyclic shifts within random buckets (rings) of about this many rows.
RING_ROWS = 1_024

_BASELINE_VARIANT = -1

# Approximate size of the block of rows and donor features that a task scores and sorts at a time.
_BLOCK_BYTES = 16 * 2**20

# The sample only determines the score range bounds, which affect load balancing but never the result.
_SAMPLE_PER_RANGE = 50
_MAX_SAMPLE = 100_000


def compute_permutation_importance(
    model: ModelBundle,
    visits: DataFrame,
    class_counts: ClassCounts,
    shuffles: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Rank features by `auc_drop`: the baseline `roc_auc` minus its mean over `shuffles` permutations of the feature.

    `visits` holds raw rows with `label` and a unique `row_id`, and `class_counts` holds their label counts.
    Missing values are permuted like any other. Ties keep the model's feature order. The result is empty
    if either class has no rows.
    """
    spark = visits.sparkSession
    names = model.preprocessor.names
    if not min(class_counts):
        return create_small_df(spark, [], IMPORTANCE_SCHEMA)
    # Features are preprocessed independently, so permuting after preprocessing equals permuting the raw values.
    prepared_df = model.preprocessor.transform(visits)
    paired_df = add_donor_features(prepared_df, class_counts.total, shuffles, seed)
    if (
        names
        and hasattr(model.classifier, "scorer")
        and (scorer := model.classifier.scorer())
    ):
        variants = [
            (_BASELINE_VARIANT, 0),
            *product(range(len(names)), range(shuffles)),
        ]
        bounds = _estimate_range_bounds(
            scorer, prepared_df, class_counts.total, len(variants), shuffles
        )
        aucs = {
            variants[row.variant]: row.roc_auc
            for row in _compute_auc_by_block(scorer, paired_df, bounds).collect()
        }
    else:
        scored_df = model.classifier.score(
            _build_permuted_variants(paired_df, len(names), shuffles)
        )
        auc_rows = roc_auc(scored_df, ["feature_no", "shuffle_no"]).collect()
        aucs = {(row.feature_no, row.shuffle_no): row.roc_auc for row in auc_rows}
    baseline_auc = aucs[_BASELINE_VARIANT, 0]
    auc_drops = {
        name: fmean(baseline_auc - aucs[i, shuffle] for shuffle in range(shuffles))
        for i, name in enumerate(names)
    }
    ranked = enumerate(sorted(names, key=lambda name: -auc_drops[name]), start=1)
    return create_small_df(
        spark,
        [(name, rank, baseline_auc, auc_drops[name]) for rank, name in ranked],
        IMPORTANCE_SCHEMA,
    )


def add_donor_features(
    prepared_df: DataFrame, row_count: int, shuffles: int, seed: int = SEED
) -> DataFrame:
    """Return `label`, `features` and `donors`, which holds one replacement feature vector per permutation.

    Rows are hashed into randomly ordered rings, and permutation k rotates every ring by k positions. Each
    rotation permutes all rows with a uniformly random donor, and one Spark shuffle covers all permutations.
    """
    ring_no = seeded_randint(
        math.ceil(row_count / RING_ROWS), seed, "ring", "row_id"
    ).alias("ring_no")
    member = struct(
        seeded_hash(seed, "seat", "row_id").alias("seat"), "label", "features"
    ).alias("member")
    ring = col("ring")

    def attach_donors(row: Column, index: Column) -> Column:
        donors = (
            ring[(index + offset) % size(ring)]["features"]
            for offset in range(1, shuffles + 1)
        )
        return row.dropFields("seat").withField("donors", array(*donors))

    return (
        prepared_df.select(ring_no, member)
        .repartition(task_count(prepared_df.sparkSession), "ring_no")
        .groupBy("ring_no")
        .agg(sort_array(collect_list("member")).alias("ring"))
        .select(inline(transform(ring, attach_donors)))
    )


def _compute_auc_by_block(
    scorer: Scorer, paired_df: DataFrame, bounds: np.ndarray
) -> DataFrame:
    """Compute each variant's `roc_auc` without exploding variants into rows. The model must fit in task memory."""

    def generate_score_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            matrix = to_matrix(block["features"])
            labels = block["label"].to_numpy()
            donors = to_matrix(block["donors"]).reshape(
                len(matrix), -1, matrix.shape[1]
            )
            for variant, scores in enumerate(_score_variants(scorer, matrix, donors)):
                yield from build_score_runs(variant, scores, labels, bounds[variant])

    flattened_df = paired_df.withColumn("donors", flatten("donors"))
    return auc_from_runs(
        flattened_df.mapInArrow(generate_score_runs, RUN_SCHEMA),
        len(bounds),
        bounds.shape[1] + 1,
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _score_variants(
    scorer: Scorer, matrix: np.ndarray, donors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield baseline scores, then scores per feature and permutation. `donors` has shape (rows, shuffles, features)."""
    yield (baseline_scores := scorer(matrix))
    for feature, shuffle in product(range(matrix.shape[1]), range(donors.shape[1])):
        scores = baseline_scores.copy()
        donor_values = donors[:, shuffle, feature]
        if len(changed_indices := np.flatnonzero(donor_values != matrix[:, feature])):
            permuted_rows = matrix.take(changed_indices, axis=0)
            permuted_rows[:, feature] = donor_values[changed_indices]
            scores[changed_indices] = scorer(permuted_rows)
        yield scores


def _estimate_range_bounds(
    scorer: Scorer,
    prepared_df: DataFrame,
    row_count: int,
    num_variants: int,
    shuffles: int,
) -> np.ndarray:
    """Estimate the bounds that partition each variant's scores into ranges of about `RANGE_SCORES` values."""
    num_ranges = math.ceil(row_count / RANGE_SCORES)
    if num_ranges == 1:
        return np.empty((num_variants, 0))
    sample_df = sample_rows(
        prepared_df.select("row_id", "features"),
        min(_SAMPLE_PER_RANGE * num_ranges, _MAX_SAMPLE),
    )
    matrix = to_matrix(sample_df.toArrow()["features"])
    donors = np.stack(
        [np.roll(matrix, offset, axis=0) for offset in range(1, shuffles + 1)], axis=1
    )
    quantile_indices = np.arange(1, num_ranges) * len(matrix) // num_ranges
    return np.array(
        [
            np.sort(scores)[quantile_indices]
            for scores in _score_variants(scorer, matrix, donors)
        ]
    )


def _build_permuted_variants(
    paired_df: DataFrame, num_features: int, shuffles: int
) -> DataFrame:
    """Explode each row into a baseline row plus one row per feature and permutation, using the donor's value."""
    feature_no = col("feature_no")
    donor = col("donors")[col("shuffle_no")]
    shuffle_numbers = when(feature_no == _BASELINE_VARIANT, lit([0])).otherwise(
        lit(list(range(shuffles)))
    )
    values = (
        when(feature_no == i, donor[i]).otherwise(col("features")[i])
        for i in range(num_features)
    )
    return (
        paired_df.withColumn(
            "feature_no", explode(lit([_BASELINE_VARIANT, *range(num_features)]))
        )
        .withColumn("shuffle_no", explode(shuffle_numbers))
        .select("feature_no", "shuffle_no", "label", array(*values).alias("features"))
    )
