"""Counting quotient filters (Pandey et al., 2017) for exact counts of word-id n-grams.

Each n-gram is packed into a key and hashed with an invertible permutation. The leading bits of the hash
select the shard, the next bits are the quotient, and all remaining bits are stored as the remainder, so
there are no collisions and every n-gram can be decoded. Filters store their keys in sorted order, so they
can be merged as sorted runs. Keys are arrays of unsigned 64-bit limbs, one row per limb.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

from riskloom.llm.batches import run_start_mask
from riskloom.llm.hashing import GOLDEN_RATIO_64, MIX_MULTIPLIERS, mix64

# Minimum width of the first limb, so that there are enough bits to select a shard.
MIN_LEADING_BITS = 32


@dataclass(frozen=True)
class NgramKeyCodec:
    """Invertible key encoding for n-grams of `length` ids, each `id_bits` bits wide."""

    length: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The bit width of each limb."""
        first_width, *other_widths = (
            len(positions) * self.id_bits for positions in self._places
        )
        return [max(first_width, MIN_LEADING_BITS), *other_widths]

    def encode(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the keys of the n-grams that begin at offsets `starts` in `ids`."""
        keys = np.zeros((len(self._places), len(starts)), np.uint64)
        for limb, positions in zip(keys, self._places):
            for position in positions:
                limb <<= np.uint64(self.id_bits)
                limb |= ids[position:][starts]
        keys[0] = self._shuffled(keys[0] ^ self._summary(keys[1:]), MIX_MULTIPLIERS)
        return keys

    def decode(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into n-grams, one row of ids per key."""
        inverses = [
            pow(multiplier, -1, 2**64) for multiplier in reversed(MIX_MULTIPLIERS)
        ]
        limbs = [self._shuffled(keys[0], inverses) ^ self._summary(keys[1:]), *keys[1:]]
        ids = [
            limb >> np.uint64(self.id_bits * (positions[-1] - position))
            & _mask(self.id_bits)
            for limb, positions in zip(limbs, self._places)
            for position in positions
        ]
        return np.stack(ids, axis=1).astype(np.int64)

    def leading(self, keys: np.ndarray, num_bits: int) -> np.ndarray:
        """Return the leading `num_bits` bits of each key as a uniformly distributed integer."""
        return (keys[0] >> np.uint64(self.widths[0] - num_bits)).view(np.int64)

    @property
    def _places(self) -> list[tuple[int, ...]]:
        return list(batched(range(self.length), 64 // self.id_bits))

    def _summary(self, limbs: np.ndarray) -> np.ndarray:
        """Hash the trailing limbs. XORing this into the first limb makes the leading bits depend on every id."""
        digest = np.zeros(1, np.uint64)
        for limb in limbs:
            digest = mix64(digest * np.uint64(GOLDEN_RATIO_64) + limb)
        return digest & _mask(self.widths[0])

    def _shuffled(self, limb: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        """Apply an invertible multiply-xorshift-multiply mix using two odd multipliers."""
        mask = _mask(self.widths[0])
        shift = np.uint64((self.widths[0] + 1) // 2)
        limb = limb * np.uint64(multipliers[0]) & mask
        return (limb ^ limb >> shift) * np.uint64(multipliers[1]) & mask


class KeyCounts(NamedTuple):
    """Distinct `keys` in ascending order, with their `counts`."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        sorted_keys = (
            np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys[::-1])]
        )
        first_indices = _first_occurrence_indices(sorted_keys)
        return cls(
            sorted_keys[:, first_indices], np.diff(first_indices, append=keys.shape[1])
        )

    @classmethod
    def merged(cls, partial_counts: Iterable[Self]) -> Self:
        """Sum one or more partial counts by key. The stable sort detects and merges their sorted runs."""
        keys, counts = map(np.hstack, zip(*partial_counts))
        order = np.lexsort(keys[::-1])
        first_indices = _first_occurrence_indices(keys[:, order])
        return cls(
            keys[:, order[first_indices]], np.add.reduceat(counts[order], first_indices)
        )


class QuotientFilter(NamedTuple):
    """A serialized filter with the `size` keys of one `shard`. It is built in bulk, so it needs no empty slots.

    Attributes:
        occupied: One bit per quotient, set if any key has it. There are about as many quotients as keys.
        run_ends: One bit per key, set if it is the last key with its quotient.
        remainders: The bits after the quotient in each key, packed into the minimum number of bytes.
        repeated: One bit per key, set if its count is greater than 1.
        counters: The counts greater than 1, packed at the byte width of the largest count.
    """

    shard: int
    size: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes


FILTER_SCHEMA = "shard long, size long, occupied binary, run_ends binary, remainders binary, repeated binary, counters binary"


@dataclass(frozen=True)
class FilterLayout:
    """Partitions the keys of the `grams` codec into 2 ** `shard_bits` filters."""

    grams: NgramKeyCodec
    shard_bits: int

    def filters(self, key_counts: KeyCounts) -> Iterator[QuotientFilter]:
        """Yield one filter per non-empty shard."""
        shards = self.grams.leading(key_counts.keys, self.shard_bits)
        starts = np.flatnonzero(run_start_mask(shards)).tolist()
        for start, end in zip(starts, [*starts[1:], len(shards)]):
            yield self._filter(
                int(shards[start]),
                key_counts.keys[:, start:end],
                key_counts.counts[start:end],
            )

    def contents(self, qf: QuotientFilter) -> KeyCounts:
        """Decode a filter's keys and counts. The n-th run of remainders belongs to the n-th occupied quotient."""
        quotient_bits, widths = self._split(qf.size)
        run_ends = _unpack_bits(qf.run_ends, qf.size)
        quotients = np.flatnonzero(_unpack_bits(qf.occupied, 2**quotient_bits))[
            np.cumsum(run_ends) - run_ends
        ]
        limb_ends = np.cumsum([_bits_to_bytes(width) for width in widths])
        remainders = np.frombuffer(qf.remainders, np.uint8).reshape(
            qf.size, limb_ends[-1]
        )
        keys = np.stack(
            [
                _unpack_uint64(limb)
                for limb in np.split(remainders, limb_ends[:-1], axis=1)
            ]
        )
        keys[0] |= (quotients + (qf.shard << quotient_bits)).view(
            np.uint64
        ) << np.uint64(widths[0])
        counts = np.ones(qf.size, np.int64)
        repeated = _unpack_bits(qf.repeated, qf.size)
        if qf.counters:
            counts[repeated] = _unpack_uint64(
                np.frombuffer(qf.counters, np.uint8).reshape(repeated.sum(), -1)
            )
        return KeyCounts(keys, counts)

    def _filter(
        self, shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> QuotientFilter:
        quotient_bits, widths = self._split(len(counts))
        quotients = keys[0] >> np.uint64(widths[0]) & _mask(quotient_bits)
        occupied = np.zeros(2**quotient_bits, bool)
        occupied[quotients] = True
        remainders = np.hstack(
            [
                _pack_uint64(limb & _mask(width), width)
                for limb, width in zip(keys, widths)
            ]
        )
        return QuotientFilter(
            shard,
            len(counts),
            occupied=np.packbits(occupied).tobytes(),
            run_ends=np.packbits(np.roll(run_start_mask(quotients), -1)).tobytes(),
            remainders=remainders.tobytes(),
            repeated=np.packbits(counts > 1).tobytes(),
            counters=_pack_uint64(
                counts[counts > 1], int(counts.max()).bit_length()
            ).tobytes(),
        )

    def _split(self, num_keys: int) -> tuple[int, list[int]]:
        """Return the quotient width and per-limb remainder widths, in bits, for a filter of `num_keys` keys."""
        first_width, *other_widths = self.grams.widths
        quotient_bits = min(num_keys.bit_length(), first_width - self.shard_bits)
        return quotient_bits, [
            first_width - self.shard_bits - quotient_bits,
            *other_widths,
        ]


def _first_occurrence_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([run_start_mask(limb) for limb in sorted_keys])
    )


def _mask(num_bits: int) -> np.uint64:
    return np.uint64(2**num_bits - 1)


def _unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _bits_to_bytes(num_bits: int) -> int:
    return (num_bits + 7) // 8


def _pack_uint64(values: np.ndarray, num_bits: int) -> np.ndarray:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : _bits_to_bytes(num_bits)]
    )


def _unpack_uint64(packed: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(packed), 8), np.uint8)
    padded[:, : packed.shape[1]] = packed
    return padded.view("<u8").ravel()
