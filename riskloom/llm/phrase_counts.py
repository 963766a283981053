"""Exact counts of frequent n-grams in an encoded corpus, computed one length at a time.

Each task pre-aggregates its n-grams into one quotient filter per shard, so even a hot key is reduced to a single
counter before the shuffle. Each shard's filters are then merged and decoded. An n-gram can be frequent only
if its (n-1)-gram prefix and suffix both are, which prunes most longer candidates (the Apriori property).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright

from riskloom.functions.arrays import BroadcastArrays, to_list_array
from riskloom.llm.quotient_filter import (
    FILTER_SCHEMA,
    FilterLayout,
    NgramKeyCodec,
    QuotientFilter,
    KeyCounts,
)
from riskloom.llm.word_ids import PHRASE_BREAK_ID, EncodedCorpus
from riskloom.operators.frames import create_small_df, union_all, task_count
from riskloom.sources.scratch import Workspace

# Number of n-grams a task buffers before flushing them to filters; also the approximate maximum per shard.
TASK_GRAMS = 2**21

# The broadcast bitmap filter has at most 2 ** 27 bits, or 16 MiB.
SIEVE_BITS = 27

_NGRAM_SCHEMA = "ids array<long>, count long"


def count_frequent_ngrams(
    corpus: EncodedCorpus, min_count: int, max_words: int, workspace: Workspace
) -> DataFrame:
    """Return `ids` and `count` for every n-gram of 2 to `max_words` words occurring at least `min_count` times."""
    spark = corpus.runs.sparkSession
    shard_bits = (
        max(task_count(spark), corpus.numbered_words // TASK_GRAMS, 2) - 1
    ).bit_length()
    result_dfs = [create_small_df(spark, [], _NGRAM_SCHEMA)]
    bitmap_bc = None
    for length in range(2, max_words + 1):
        layout = FilterLayout(
            NgramKeyCodec(length, max(corpus.vocabulary_size.bit_length(), 1)),
            shard_bits,
        )
        ngrams_df = workspace.store(
            _NgramCounter(layout, corpus.id_type, min_count, bitmap_bc).frequent(
                corpus.runs
            )
        )
        result_dfs.append(ngrams_df.drop("mark"))
        if bitmap_bc:
            bitmap_bc.release()
        if length == max_words or not (num_ngrams := ngrams_df.count()):
            break
        bitmap_bc = BroadcastArrays(spark, _BitmapFilter.of(ngrams_df, num_ngrams))
    return union_all(result_dfs)


@dataclass(frozen=True)
class _BitmapFilter:
    """Approximate membership filter for frequent n-grams, indexed by a key's leading `bits`.

    There are no false negatives. A saturated bitmap only causes more infrequent n-grams to be counted.
    """

    words: np.ndarray
    bits: int

    @classmethod
    def of(cls, ngrams_df: DataFrame, num_ngrams: int) -> Self:
        bits = min(num_ngrams.bit_length() + 6, SIEVE_BITS)
        bit_index = shiftright("mark", SIEVE_BITS - bits)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        nonzero_words = (
            ngrams_df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
        )
        words = np.zeros(2**bits // 64 + 1, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words, bits)

    def passes(self, codec: NgramKeyCodec, keys: np.ndarray) -> np.ndarray:
        bit_index = codec.leading(keys, self.bits)
        return self.words[bit_index >> 6] >> (bit_index & 63) & 1 == 1


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams of one length, pruning candidates with `sieve`, the bitmap filter of frequent (n-1)-grams."""

    layout: FilterLayout
    id_type: np.dtype
    min_count: int
    sieve: BroadcastArrays[_BitmapFilter] | None

    def frequent(self, runs_df: DataFrame) -> DataFrame:
        shards = runs_df.mapInArrow(self._filters, FILTER_SCHEMA).groupBy("shard")
        return shards.applyInArrow(
            lambda filters: self._merged(filters), f"{_NGRAM_SCHEMA}, mark long"
        )

    def _filters(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in self._keys(batches):
            yield pa.RecordBatch.from_pylist(
                [qf._asdict() for qf in self.layout.filters(KeyCounts.of(keys))]
            )

    def _keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the partition's n-gram keys in chunks of about `TASK_GRAMS`."""
        buffer, num_buffered = [], 0
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), self.id_type)
            buffer.append(self.layout.grams.encode(ids, self._starts(ids)))
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= TASK_GRAMS:
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield np.hstack(buffer)

    def _starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the start indices of n-grams whose (n-1)-gram prefix and suffix may both be frequent."""
        prefix_codec = NgramKeyCodec(
            self.layout.grams.length - 1, self.layout.grams.id_bits
        )
        within_phrase = ids != PHRASE_BREAK_ID
        for _ in range(prefix_codec.length - 1):
            within_phrase = within_phrase[:-1] & within_phrase[1:]
        starts = np.flatnonzero(within_phrase)
        if self.sieve:
            starts = starts[
                self.sieve.value.passes(prefix_codec, prefix_codec.encode(ids, starts))
            ]
        return starts[:-1][np.diff(starts) == 1]

    def _merged(self, filters: pa.Table) -> pa.Table:
        keys, counts = KeyCounts.merged(
            self.layout.contents(QuotientFilter(**row)) for row in filters.to_pylist()
        )
        is_frequent = counts >= self.min_count
        codec = self.layout.grams
        keys = keys[:, is_frequent]
        return pa.table(
            {
                "ids": to_list_array(codec.decode(keys)),
                "count": counts[is_frequent],
                "mark": codec.leading(keys, SIEVE_BITS),
            }
        )
