"""A blocked Bloom filter (Putze et al., 2007) as a table, built and probed with built-in functions."""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from riskloom.operators.joins import ROW_OVERHEAD_BYTES, lookup
from riskloom.sources.scratch import materialize

# A block is one cache line of 64-bit words, and a key sets one bit in each word of one block.
BLOCK_WORDS = tuple(f"_word_{number}" for number in range(8))

_BLOCK_BYTES = ROW_OVERHEAD_BYTES + 8 * len(BLOCK_WORDS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """One row per non-empty block. A probe needs a single block, so it is one equality join."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, keys: DataFrame, name: str, bits_per_key: float = 16) -> Self:
        """Insert the column `name`. At 16 bits per key, about one absent key in 1,000 seems present."""
        block_count = _block_count(keys.count(), bits_per_key)
        words = (bit_or(bit).alias(word) for word, bit in _bit_masks(name).items())
        return cls(
            materialize(
                keys.groupBy(_block_index(name, block_count).alias("_block")).agg(
                    *words
                )
            ),
            block_count,
        )

    def probe(self, rows: DataFrame, name: str, result: str) -> DataFrame:
        """Add `result`, which is true for every inserted key and false for most others and for null.

        The filter is broadcast while it is small enough; beyond that, rows are shuffled to their blocks.
        """
        placed = rows.withColumn("_block", _block_index(name, self.block_count))
        probed = lookup(
            placed, self.blocks, ["_block"], "left", self.block_count * _BLOCK_BYTES
        )
        all_set = reduce(
            operator.and_,
            (col(word).bitwiseAND(bit) != 0 for word, bit in _bit_masks(name).items()),
        )
        possible = isnotnull(name) & coalesce(all_set, lit(False))
        return probed.withColumn(result, possible).drop("_block", *BLOCK_WORDS)


def estimate_filter_bytes(keys: int, bits_per_key: float) -> int:
    """The most memory that a filter of this many keys takes."""
    return _block_count(keys, bits_per_key) * _BLOCK_BYTES


def _block_count(keys: int, bits_per_key: float) -> int:
    return max(math.ceil(keys * bits_per_key / (64 * len(BLOCK_WORDS))), 1)


def _block_index(name: str, block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), name), lit(block_count))


def _bit_masks(name: str) -> dict[str, Column]:
    """The key's bit in each word, chosen by six bits of its hash each."""
    hashed = xxhash64(lit("bits"), name)
    places = (
        shiftright(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(len(BLOCK_WORDS))
    )
    return {
        word: call_function("shiftleft", lit(1).cast("long"), at)
        for word, at in zip(BLOCK_WORDS, places)
    }
