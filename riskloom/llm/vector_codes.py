"""Product quantization (Jégou et al., 2011) for compressing embeddings to a few bytes each.

All arithmetic uses integers, so codebooks and codes do not depend on partitioning or retries.
Each training iteration is one scan, in which each task sums its vectors per centroid; no vector is shuffled.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    forall,
    length,
    lit,
    size,
    substring,
    when,
)

from riskloom.errors import InputError, StorageError
from riskloom.functions.arrays import BroadcastArrays, to_list_array, to_matrix
from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.columns import pack_row, unpack_row
from riskloom.llm.equal_average import nearest_entries
from riskloom.sources.folders import Location

# Each subvector is encoded in one byte.
MAX_ENTRIES = 256

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class VectorCodec:
    """A product quantizer with one codebook per contiguous, equal-length subvector.

    A vector is valid if it has `dimension` components, none of them null, NaN or too large for a 64-bit
    integer once scaled. Fitting and encoding drop all other rows, including those with a null or empty vector.

    Attributes:
        codebooks: Integer array indexed by subvector, centroid and component; at most 256 centroids each.
        dimension: Vector length. Vectors are zero-padded if it is not a multiple of the number of subvectors.
        scale: Fixed-point scale factor: a component x is represented as floor(scale * x).
    """

    codebooks: np.ndarray
    dimension: int
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        num_subvectors: int = 4,
        num_centroids: int = MAX_ENTRIES,
        num_iterations: int = 4,
        scale: int = 1024,
    ) -> Self:
        """Fit on every valid `embedding`, including duplicates, with `num_iterations` of Lloyd's algorithm.

        The dimension is the most common length, or the smallest on a tie. Centroids are initialized from the vectors
        with the smallest `vec_id`, nulls last and ties broken by vector. Each iteration sets a centroid to the floored
        mean of its assigned subvectors; one with none is unchanged. With no valid rows the codebooks are empty.
        """
        if not (
            1 <= num_centroids <= MAX_ENTRIES and num_subvectors >= 1 and scale >= 1
        ):
            raise InputError(
                f"A codec needs 1 to {MAX_ENTRIES} entries, at least one part and a positive scale"
            )
        valid_rows = (
            limit_arrow_batch_size(vectors)
            .select("vec_id", "embedding")
            .filter(_is_finite(scale))
        )
        length_counts = (
            valid_rows.groupBy(size("embedding").alias("length"))
            .count()
            .filter(col("length") > 0)
        )
        most_common = length_counts.orderBy(desc("count"), "length").first()
        codec = cls(
            np.zeros((num_subvectors, 0, 0), np.int64),
            most_common.length if most_common else 0,
            scale,
        )
        if not most_common:
            return codec
        valid_rows = valid_rows.filter(size("embedding") == codec.dimension)
        seeds = valid_rows.orderBy(asc_nulls_last("vec_id"), "embedding").take(
            num_centroids
        )
        codec = replace(
            codec, codebooks=codec._cut(np.array([seed.embedding for seed in seeds]))
        )
        for _ in range(num_iterations):
            codec = codec._improved(valid_rows.select("embedding"))
        return codec

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with `code`, one byte per subvector, and `error`, the total squared quantization error.

        Ties are broken by lowest centroid index. `error` is null if it overflows a 64-bit integer. No shuffle.
        """
        broadcast_codec = BroadcastArrays(vectors.sparkSession, self)

        @arrow_udf("code binary, error long")
        def encode_udf(embeddings: pa.Array) -> pa.Array:
            codec = broadcast_codec.value
            matches = list(
                map(nearest_entries, codec._cut(to_matrix(embeddings)), codec.codebooks)
            )
            codes = np.stack([match.entry for match in matches], axis=1).astype(
                np.uint8
            )
            errors = sum(match.squared.astype(object) for match in matches)
            fields = {
                "code": pa.array(map(bytes, codes), pa.binary()),
                "error": pa.array(
                    np.where(errors <= _MAX_LONG, errors, None), pa.int64()
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        is_valid = (
            _is_finite(self.scale)
            & (size("embedding") == self.dimension)
            & lit(self.dimension > 0)
        )
        encoded = pack_row(
            limit_arrow_batch_size(vectors).filter(is_valid),
            coded=encode_udf("embedding"),
        )
        return unpack_row(encoded, code=col("coded.code"), error=col("coded.error"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add `decoded`, the vector reconstructed from each `code` produced by `encode`.

        It is null if the code is null, has the wrong length or contains an out-of-range centroid index.
        """
        num_subvectors, num_centroids, _ = self.codebooks.shape
        if not num_centroids:
            return encoded.withColumn("decoded", lit(None).cast("array<double>"))
        broadcast_codec = BroadcastArrays(encoded.sparkSession, self)

        @arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            codec = broadcast_codec.value
            centroid_ids = np.frombuffer(
                b"".join(codes.fill_null(bytes(num_subvectors)).to_pylist()), np.uint8
            ).reshape(-1, num_subvectors)
            scaled = codec.codebooks[np.arange(num_subvectors), centroid_ids].reshape(
                len(codes), -1
            )
            return to_list_array(scaled[:, : codec.dimension] / codec.scale)

        max_centroid_id = array_max(
            array(*(substring("code", i + 1, 1) for i in range(num_subvectors)))
        )
        is_valid = (length("code") == num_subvectors) & (
            max_centroid_id <= lit(bytes([num_centroids - 1]))
        )
        return encoded.withColumn(
            "decoded", when(is_valid, decode_udf(when(is_valid, col("code"))))
        )

    def digest(self) -> str:
        """Return the SHA-256 of the comma-joined codebook values. Codes are compatible only if digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, folder: Location) -> None:
        """Save the codec atomically, so that another session can decode its codes or encode more vectors."""
        payload = {
            "dimension": self.dimension,
            "scale": self.scale,
            "digest": self.digest(),
            "shape": self.codebooks.shape,
            "codebooks": self.codebooks.ravel().tolist(),
        }
        folder.create(lambda staging: (staging / "codec.json").write_json(payload))

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load a codec from `folder` or its latest version, raising `StorageError` on a digest mismatch."""
        payload = (folder.latest() / "codec.json").read_json()
        codec = cls(
            np.array(payload["codebooks"], np.int64),
            payload["dimension"],
            payload["scale"],
        )
        if codec.digest() != payload["digest"]:
            raise StorageError(
                f"The codebooks in {folder.path} do not match their digest"
            )
        return replace(codec, codebooks=codec.codebooks.reshape(payload["shape"]))

    def _cut(self, vectors: np.ndarray) -> np.ndarray:
        """Scale vectors to integers and split them into an array indexed by subvector, row and component."""
        num_subvectors = len(self.codebooks)
        scaled = np.zeros(
            (len(vectors), num_subvectors * math.ceil(self.dimension / num_subvectors)),
            np.int64,
        )
        scaled[:, : self.dimension] = np.floor(vectors.astype(np.float64) * self.scale)
        return np.stack(np.split(scaled, num_subvectors, axis=1))

    def _improved(self, embeddings: DataFrame) -> Self:
        """Return the codec after one Lloyd iteration. The driver collects one sum per codebook element."""
        broadcast_codec = BroadcastArrays(embeddings.sparkSession, self)
        partial_sums = embeddings.mapInArrow(
            lambda batches: broadcast_codec.value._sums(batches),
            "cell long, total decimal(38, 0), members long",
        )
        sums = (
            partial_sums.groupBy("cell").agg(F.sum("total"), F.sum("members")).toArrow()
        )
        broadcast_codec.release()
        flat_indices, totals, counts = (column.to_pylist() for column in sums.columns)
        codebooks = self.codebooks.copy()
        codebooks.flat[flat_indices] = [
            int(total) // count for total, count in zip(totals, counts)
        ]
        return replace(self, codebooks=codebooks)

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's sum (`total`) and count (`members`) for each codebook element (`cell`) it uses."""
        totals = np.zeros(self.codebooks.shape, object)
        counts = np.zeros(self.codebooks.shape, np.int64)
        for batch in batches:
            for subspace, subvectors in enumerate(
                self._cut(to_matrix(batch["embedding"]))
            ):
                centroid_ids = nearest_entries(
                    subvectors, self.codebooks[subspace]
                ).entry
                dtype = (
                    np.int64
                    if int(np.abs(subvectors).max()) * len(subvectors) <= _MAX_LONG
                    else object
                )
                batch_sums = np.zeros(totals[subspace].shape, dtype)
                np.add.at(batch_sums, centroid_ids, subvectors.astype(dtype))
                totals[subspace] += batch_sums.astype(object)
                counts[subspace] += np.bincount(
                    centroid_ids, minlength=len(batch_sums)
                )[:, None]
        flat_indices = np.flatnonzero(counts)
        total = pa.array(totals.flat[flat_indices].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": flat_indices, "total": total, "members": counts.flat[flat_indices]}
        )


def _is_finite(scale: int) -> Column:
    # Spark orders NaN above every number, so this comparison rejects NaN as well as infinities.
    return forall(
        "embedding", lambda value: F.abs(value.cast("double")) < 2.0**63 / scale
    )
