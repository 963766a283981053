"""Stratified splits with exact sizes.

Within each label, splits are contiguous ranges of a seeded hash. A few histogram passes find the
boundary hashes; the split assignment is then a plain column expression, so the rows are neither
sorted nor shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from riskloom.functions.hashing import seeded_hash, seeded_uniform
from riskloom.operators.joins import lookup
from riskloom.operators.labels import ClassCounts, count_classes
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize

TEST_FRACTION = Fraction(1, 5)

# Each pass resolves this many bits of a boundary hash and collects at most 2**10 counts per boundary.
BITS_PER_PASS = 10


def train_quotas(
    counts: ClassCounts, test_fraction: Fraction = TEST_FRACTION
) -> ClassCounts:
    """Return the number of training rows per label.

    The test size is rounded up, and the remaining rows are allocated by the largest remainder method.
    """
    if counts.total == 0:
        return counts
    train_size = counts.total - math.ceil(counts.total * test_fraction)
    negatives, remainder = divmod(train_size * counts.negatives, counts.total)
    negatives += 2 * remainder >= counts.total
    return ClassCounts(negatives, train_size - negatives)


def stratified_split(
    df: DataFrame,
    counts: ClassCounts,
    seed: int = SEED,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add a `split` column ("train" or "test") to labelled rows with the given class counts."""
    counts.require(2, "a stratified split")
    train_counts = train_quotas(counts, test_fraction)
    quotas = {"train": train_counts, "test": counts.without(train_counts)}
    return df.withColumn(
        "split",
        assign_stratified_parts(df, seeded_hash(seed, "split", "row_id"), quotas),
    )


def train_cutoffs(df: DataFrame, counts: ClassCounts, seed: int = SEED) -> list[int]:
    """Return each label's maximum training hash, so `split_by_cutoffs` can reproduce `stratified_split`."""
    train_df = stratified_split(df, counts, seed).where(col("split") == "train")
    hash_col = seeded_hash(seed, "split", "row_id")
    return list(
        train_df.agg(
            *(F.max(when(col("label") == label, hash_col)) for label in (0, 1))
        ).first()
    )


def split_by_cutoffs(cutoffs: Sequence[int], seed: int = SEED) -> Column:
    """Return an expression that derives `split` from `row_id` and `label`; null for unlabelled rows."""
    cutoff = when(col("label") == 0, cutoffs[0]).when(col("label") == 1, cutoffs[1])
    is_train = seeded_hash(seed, "split", "row_id") <= cutoff
    return when(is_train, "train").when(~is_train, "test")


def validation_split(df: DataFrame, counts: ClassCounts, seed: int = SEED) -> DataFrame:
    """Like `stratified_split`, but hold out 20% of the training rows as "validation"."""
    counts.require(3, "a stratified split in three")
    train_val = train_quotas(counts)
    train = train_quotas(train_val)
    quotas = {
        "train": train,
        "validation": train_val.without(train),
        "test": counts.without(train_val),
    }
    return df.withColumn(
        "split",
        assign_stratified_parts(df, seeded_hash(seed, "split", "row_id"), quotas),
    )


def stratified_folds(
    df: DataFrame, counts: ClassCounts, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` column, stratified by label. Remainder rows go to the lowest-numbered folds."""
    counts.require(num_folds, f"{num_folds}-fold validation")
    quotas = {
        fold: ClassCounts(
            *(count // num_folds + (fold <= count % num_folds) for count in counts)
        )
        for fold in range(1, num_folds + 1)
    }
    return df.withColumn(
        "fold", assign_stratified_parts(df, seeded_hash(seed, "fold", "row_id"), quotas)
    )


def balanced_fold_counts(counts: ClassCounts, num_folds: int) -> dict[int, ClassCounts]:
    """Return class counts for `assign_stratified_parts`, keyed by 1-based fold number.

    Fold sizes differ by at most one row, both overall and per label.
    """

    def fold_size(num_rows: int, fold: int) -> int:
        return num_rows // num_folds + (fold <= num_rows % num_folds)

    negatives = {
        fold: fold_size(counts.negatives, fold) for fold in range(1, num_folds + 1)
    }
    return {
        fold: ClassCounts(count, fold_size(counts.total, fold) - count)
        for fold, count in negatives.items()
    }


def subject_key() -> Column:
    """Return the subject grouping key: `rid`, falling back to `row_id` when `rid` is null."""
    return struct(
        col("rid").isNull().alias("anonymous"), coalesce("rid", "row_id").alias("id")
    )


def subject_split(
    df: DataFrame, seed: int = SEED, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add a `split` column that keeps all of a subject's rows in the same split.

    Quotas count subjects, stratified by their maximum label. That label and the subject's row
    count are added as `subject_label` and `subject_rows`.
    """
    df = df.withColumn("_subject", subject_key())
    subjects_df = materialize(
        df.groupBy("_subject").agg(
            F.max("label").alias("label"), F.count("*").alias("subject_rows")
        )
    )
    counts = count_classes(subjects_df)
    train_counts = train_quotas(counts, test_fraction)
    split_col = assign_stratified_parts(
        subjects_df,
        seeded_hash(seed, "subject", "_subject"),
        {"train": train_counts, "test": counts.without(train_counts)},
    )
    splits_df = subjects_df.withColumn("split", split_col).withColumnRenamed(
        "label", "subject_label"
    )
    return lookup(df, splits_df, ["_subject"], table_bytes=128 * counts.total).drop(
        "_subject"
    )


def assign_stratified_parts(
    df: DataFrame, hash_col: Column, quotas: Mapping[str | int, ClassCounts]
) -> Column:
    """Return an expression that assigns each row to a part (a split or fold) with exact class counts.

    `hash_col` must be a 64-bit hash that is unique per row, and `quotas` must sum to the class counts of `df`.
    """
    *leading_parts, last_part = quotas
    boundaries = []
    for label in (0, 1):
        *end_ranks, total = accumulate(counts[label] for counts in quotas.values())
        boundaries += [
            _Boundary(part, label, rank, total)
            for part, rank in zip(leading_parts, end_ranks)
            if rank
        ]
    _resolve_boundaries(df.select("label", hash_col.alias("hash")), boundaries)
    assignment = lit(last_part)
    for boundary in reversed(boundaries):
        within_boundary = (col("label") == boundary.label) & (hash_col <= boundary.high)
        assignment = when(within_boundary, boundary.part).otherwise(assignment)
    return assignment


@dataclass
class _Boundary:
    """Search state for the last row of a part within one label.

    The boundary row is the `rank`-th of the label's `rows` candidates with a hash in [low, high].
    """

    part: str | int
    label: int
    rank: int
    rows: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def covers(self) -> Column:
        return (col("label") == self.label) & col("hash").between(self.low, self.high)

    def narrow(self, histogram: pd.DataFrame, shift: int) -> None:
        """Narrow the range to the bucket of 2**shift hashes that contains the boundary row."""
        in_range = histogram["bucket"].between(self.low >> shift, self.high >> shift)
        buckets = histogram[(histogram["label"] == self.label) & in_range].sort_values(
            "bucket"
        )
        bucket_index = buckets["count"].cumsum().searchsorted(self.rank)
        self.rank -= int(buckets["count"].iloc[:bucket_index].sum())
        self.rows = int(buckets["count"].iloc[bucket_index])
        self.low = int(buckets["bucket"].iloc[bucket_index]) << shift
        self.high = self.low + (1 << shift) - 1


def _resolve_boundaries(hashes_df: DataFrame, boundaries: list[_Boundary]) -> None:
    """Narrow each boundary to a single hash, in place."""
    shift = 64
    while boundaries and shift:
        can_collect_hashes = all(
            boundary.rows <= 2**BITS_PER_PASS for boundary in boundaries
        )
        shift = 0 if can_collect_hashes else max(shift - BITS_PER_PASS, 0)
        histogram = (
            hashes_df.where(reduce(or_, (boundary.covers() for boundary in boundaries)))
            .groupBy("label", shiftright("hash", shift).alias("bucket"))
            .count()
            .toArrow()
            .to_pandas()
        )
        for boundary in boundaries:
            boundary.narrow(histogram, shift)


def sample_rows(
    df: DataFrame, size: int, seed: int = SEED, prefer: Column | None = None
) -> DataFrame:
    """Return a uniform sample of up to `size` rows, with a 1-based `sample_no` column.

    If `prefer` is given, rows where it is false are sampled only after the matching rows are exhausted.
    """
    is_preferred = lit(True) if prefer is None else prefer
    random_value = seeded_uniform(seed, "sample", "row_id")
    # Pre-filter so that each input partition does not send its own lowest `size` rows to a single task.
    # The probability that this cutoff excludes a row belonging in the sample is below 1e-40.
    cutoff = (2 * size + 200) / max(df.where(is_preferred).count(), 1)
    sort_keys = [is_preferred.desc(), random_value, col("row_id")]
    sample_df = (
        df.where(random_value < cutoff)
        .orderBy(*sort_keys)
        .limit(size)
        .coalesce(1)
        .sortWithinPartitions(*sort_keys)
    )
    return materialize(
        sample_df.withColumn(
            "sample_no", (monotonically_increasing_id() + 1).cast("int")
        )
    )
