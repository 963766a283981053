"""Word shingling and the Jaccard similarity threshold for near-duplicate texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from riskloom.errors import InputError
from riskloom.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    run_start_mask,
)
from riskloom.llm.columns import null_to_empty
from riskloom.llm.hashing import HashedWords, hash_ngrams

_LENGTH_BITS = 6
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of `words`-word shingles have a Jaccard index of at least `percent`.

    Only ASCII letters are lowercased. A text with fewer than `words` words yields one shingle, and a text
    with no words yields none. Shingles are compared by their length and a 57-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise InputError(
                "Shingles need at least one word, and the similarity must be 1 to 100 percent"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between similar sets."""
        return 1 - self.percent / 100

    def min_overlap(self, size: int) -> int:
        """Return the minimum overlap of a set of this size with a similar set, which is also that set's minimum size."""
        return -(-size * self.percent // 100)

    def witnesses(self, size: int) -> int:
        """Return how many of the first shingles shared with any similar set are guaranteed to be in the prefix."""
        return min(1 + (size - self.min_overlap(size)) // 4, self.min_overlap(size))

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles in ascending order. Long shingles, which tend to be rare, sort first."""
        words = HashedWords.of([text.lower() for text in texts]).padded(self.words)
        offsets = lengths_to_offsets(words.lengths)
        inverted_lengths = np.maximum(
            2**_LENGTH_BITS - 1 - (offsets[self.words :] - offsets[: -self.words]), 0
        )
        hashes = hash_ngrams(words.hashes, self.words) >> _LENGTH_BITS + 1
        shingles = inverted_lengths << 63 - _LENGTH_BITS | hashes.view(np.int64)
        bounds = pairwise(words.offsets.tolist())
        sorted_shingles = (
            np.sort(shingles[start : max(end - self.words + 1, start)])
            for start, end in bounds
        )
        return [values[run_start_mask(values)] for values in sorted_shingles]

    def sketch(self, text: Column | str, whole: bool) -> Column:
        """Return a struct of the shingle set's `size`, 128-bit `set_hash`, `needed` and `shingles`.

        `shingles` is the full set if `whole` is true, and its prefix otherwise. The prefixes of two similar
        sets share at least `needed` shingles, using either set's value.
        """

        @arrow_udf("size long, set_hash binary, needed long, shingles array<long>")
        def compute_sketches(column: pa.Array) -> pa.Array:
            texts = column.to_pylist()
            sets = [
                shingles
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
                for shingles in self.shingle_sets(texts[chunk])
            ]
            output_sets = (
                sets if whole else [self._prefix(shingles) for shingles in sets]
            )
            fields = {
                "size": pa.array(map(len, sets), pa.int64()),
                "set_hash": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "needed": pa.array(
                    [
                        self.witnesses(self.min_overlap(len(shingles)))
                        for shingles in sets
                    ],
                    pa.int64(),
                ),
                "shingles": build_list_array(
                    np.concatenate(output_sets),
                    lengths_to_offsets(map(len, output_sets)),
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return compute_sketches(null_to_empty(text).cast("binary"))

    def _prefix(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        return shingles[: size - self.min_overlap(size) + self.witnesses(size)]
