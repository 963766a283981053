"""Vectorized 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import lengths_to_offsets

# Odd constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class HashedWords:
    """Flattened word hashes for a batch of texts, split on ASCII whitespace.

    Attributes:
        lengths: Length of each word in bytes.
        offsets: Index of each text's first word, followed by the total word count.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Self:
        """Hash all words, reading those of up to 16 bytes in place as two integers to avoid per-word Python objects."""
        buffer = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(buffer, np.uint8)
        is_whitespace = (codes == ord(" ")) | (
            (codes >= ord("\t")) & (codes <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        head, tail = (
            uint64_view[positions] << excess_bits
            for positions in (starts, np.maximum(ends - 8, starts))
        )
        hashes = mix64(
            mix64(head + lengths.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)) ^ tail
        )
        long_indices = np.flatnonzero(lengths > 16)
        long_words = (
            buffer[start:end]
            for start, end in zip(
                starts[long_indices].tolist(), ends[long_indices].tolist()
            )
        )
        hashes[long_indices] = np.fromiter(
            map(xxh3_64_intdigest, long_words), np.uint64, len(long_indices)
        )
        return cls(
            hashes,
            lengths,
            starts.searchsorted(lengths_to_offsets(len(text) + 1 for text in texts)),
        )

    def padded(self, width: int) -> Self:
        """Right-pad each text to at least `width` words with empty words. Texts with no words stay empty."""
        counts = np.diff(self.offsets)
        pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        pad_positions = np.repeat(self.offsets[1:], pad_counts)
        hashes, lengths = (
            np.insert(values, pad_positions, 0)
            for values in (self.hashes, self.lengths)
        )
        return type(self)(hashes, lengths, lengths_to_offsets(counts + pad_counts))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive word hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, width):
        ngram_hashes *= np.uint64(GOLDEN_RATIO_64)
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
