"""Document fingerprints that are robust to edits. See `feature_digest` for the algorithm."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.columns import null_to_empty
from riskloom.llm.feature_digest import CLASSES, ByteWindows, likeness


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints. They are comparable only if built with the same `class_ranks`, so store both together.

    Attributes:
        class_ranks: Frequency rank of each entropy class, from rarest to most common.
    """

    class_ranks: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Rank entropy classes by window count across all texts, breaking ties by descending entropy.

        Duplicate rows are counted, and null texts are treated as empty. With empty input, all classes tie.
        """

        def count_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(CLASSES, np.int64)
            for batch in batches:
                counts += ByteWindows(batch[0].to_pylist()).class_counts()
            yield pa.record_batch(
                {"class": np.flatnonzero(counts), "windows": counts[counts > 0]}
            )

        texts = limit_arrow_batch_size(docs).select(
            null_to_empty("text").cast("binary")
        )
        totals = dict(
            texts.mapInArrow(count_classes, "class long, windows long")
            .groupBy("class")
            .sum("windows")
            .collect()
        )
        rarest_first = np.argsort(
            [totals.get(class_id, 0) for class_id in range(CLASSES)], kind="stable"
        )
        return cls(tuple(np.argsort(rarest_first).tolist()))

    def add_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a binary fingerprint column without a shuffle. For long texts, it is about 7% of the text size.

        The fingerprint depends only on the text and is empty for null or empty text. Empty input produces
        no rows. Each text must fit in a single task.
        """
        class_ranks = np.array(self.class_ranks, np.int32)

        @arrow_udf("binary")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return pa.array(
                ByteWindows(texts.to_pylist()).digests(class_ranks), pa.binary()
            )

        return limit_arrow_batch_size(docs).withColumn(
            output_col, fingerprint(null_to_empty(text_col).cast("binary"))
        )


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Score fingerprint similarity: 1 if equal, near 0 for unrelated texts. Nulls are treated as empty."""

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                likeness,
                left.fill_null(b"").to_pylist(),
                right.fill_null(b"").to_pylist(),
            ),
            pa.float64(),
        )

    return compare(left_col, right_col)
