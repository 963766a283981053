"""Similarity digests from statistically improbable features (Roussev, 2010), for batches of texts.

Each sliding window of `WINDOW` bytes is assigned an entropy class. In each run of `WINDOW` consecutive
windows, the one with the rarest class gets a vote. Windows with at least `MIN_VOTES` votes are selected
as features and inserted into a sequence of small Bloom filters, which forms the digest.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.llm.batches import lengths_to_offsets, run_start_mask
from riskloom.llm.hashing import mix64, sliding_minimum

# Half the published window size and vote threshold, so a paragraph still yields about a dozen features.
WINDOW = 32
MIN_VOTES = 8

FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# A window's class is the sum of 8 * c * log2(c) over its byte counts; class 0 has the highest entropy.
CLASS_WEIGHTS = np.round(
    [8 * count * np.log2(max(count, 1)) for count in range(WINDOW + 1)]
).astype(np.int16)
CLASSES = int(CLASS_WEIGHTS[-1]) + 1

_FILTER_BITS = 8 * FILTER_BYTES
_BLOCK_BYTES = 2**16
_POSITION_BITS = 17


def compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy class incrementally from the counts of the bytes entering and leaving it."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    weight_deltas = np.diff(CLASS_WEIGHTS)
    class_deltas = weight_deltas.take(matches_before)
    class_deltas[WINDOW:] -= weight_deltas.take(matches_after[:-WINDOW])
    return np.cumsum(class_deltas, dtype=np.int16)[WINDOW - 1 :]


class ByteWindows:
    """Sliding byte windows over a batch of texts. Short texts are padded to one window; empty texts have none."""

    def __init__(self, texts: Sequence[bytes]):
        texts = [text and text.ljust(WINDOW, b"\0") for text in texts]
        self._data = np.frombuffer(
            b"".join([bytes(WINDOW), *texts, bytes(2 * WINDOW)]), np.uint8
        )
        self._offsets = lengths_to_offsets(map(len, texts)) + WINDOW
        self._inside = np.zeros(len(self._data), bool)
        for start, text in zip(self._offsets, texts):
            self._inside[start : start + len(text) - WINDOW + 1] = True

    def class_counts(self) -> np.ndarray:
        counts = np.zeros(CLASSES, np.int64)
        for _, classes, in_text in self._blocks():
            counts += np.bincount(
                classes[WINDOW:-WINDOW][in_text[WINDOW:-WINDOW]], minlength=CLASSES
            )
        return counts

    def digests(self, class_ranks: np.ndarray) -> list[bytes]:
        """Return each text's concatenated Bloom filters. Lower `class_ranks` indicate rarer classes."""
        starts = np.concatenate([np.empty(0, np.int64), *self._features(class_ranks)])
        hashes = np.zeros(len(starts), np.uint64)
        for chunk in (
            np.lib.stride_tricks.sliding_window_view(self._data, WINDOW)[starts]
            .view("<u8")
            .T
        ):
            hashes = mix64(hashes + chunk + np.uint64(1))
        feature_offsets = starts.searchsorted(self._offsets)
        counts = np.diff(feature_offsets)
        filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
        ordinal = np.arange(len(starts)) - np.repeat(feature_offsets[:-1], counts)
        bit_offsets = (
            np.repeat(filter_offsets[:-1], counts) + ordinal // FEATURES_PER_FILTER
        ) * _FILTER_BITS
        bits = np.zeros(filter_offsets[-1] * _FILTER_BITS, bool)
        for _ in range(BITS_PER_FEATURE):
            bits[bit_offsets + (hashes & _FILTER_BITS - 1).view(np.int64)] = True
            hashes //= _FILTER_BITS
        return [
            digest.tobytes()
            for digest in np.split(
                np.packbits(bits), filter_offsets[1:-1] * FILTER_BYTES
            )
        ]

    def _blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (start offset, entropy classes, in-text mask) per block of windows, with a margin on both sides."""
        for block_start in range(WINDOW, self._offsets[-1], _BLOCK_BYTES):
            start = block_start - WINDOW
            end = min(block_start + _BLOCK_BYTES, self._offsets[-1]) + WINDOW
            yield start, compute_entropy_classes(
                self._data[start : end + WINDOW - 1]
            ), self._inside[start:end]

    def _features(self, class_ranks: np.ndarray) -> Iterator[np.ndarray]:
        # `WINDOW` - 1 windows span each text boundary, so windows of different texts never compete for a vote.
        for start, classes, in_text in self._blocks():
            ranks = np.where(in_text, class_ranks.take(classes), CLASSES).astype(
                np.int32, copy=False
            )
            minima = sliding_minimum(
                ranks << _POSITION_BITS | np.arange(len(ranks), dtype=np.int32), WINDOW
            )
            run_starts = np.flatnonzero(run_start_mask(minima))
            positions = (
                minima[run_starts[np.diff(run_starts, append=len(minima)) >= MIN_VOTES]]
                & 2**_POSITION_BITS - 1
            )
            is_valid = (
                in_text[positions]
                & (positions >= WINDOW)
                & (positions < len(ranks) - WINDOW)
            )
            yield positions[is_valid].astype(np.int64) + start


def likeness(one: bytes, other: bytes) -> float:
    """Return the chance-corrected fraction (0 to 1) of both digests' bits found in the other's best-matching filter."""
    if one == other or not one or not other:
        return float(one == other)
    left, right = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for digest in (one, other)
    )
    if len(left) > len(right):
        left, right = right, left
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float) for filters in (left, right)
    )
    left_score = 0.0
    right_scores = np.zeros(len(right))
    for bloom_filter, bits in zip(left, left_bits):
        excess_overlap = (
            np.bitwise_count(right & bloom_filter).sum(axis=1)
            - bits * right_bits / _FILTER_BITS
        )
        left_score += (excess_overlap / (1 - right_bits / _FILTER_BITS)).max(initial=0)
        np.maximum(
            right_scores, excess_overlap / (1 - bits / _FILTER_BITS), out=right_scores
        )
    return min(
        float((left_score + right_scores.sum()) / (left_bits.sum() + right_bits.sum())),
        1.0,
    )
