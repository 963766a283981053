"""Bin-pack document pieces into training sequences with minimal padding.

Only the histogram of piece lengths, at most `window` entries, is collected to the driver. The resulting
plan assigns a slot to the n-th piece of each length, so pieces only need to be ranked within their length.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.errors import InputError
from riskloom.llm.batches import build_list_array, limit_arrow_batch_size
from riskloom.llm.bin_slack import generate_packing_patterns
from riskloom.llm.columns import pack_row, unpack_row
from riskloom.llm.token_pieces import ID_BYTES
from riskloom.operators.frames import create_small_df
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import sum_before
from riskloom.sources.scratch import materialize, materialize_as_parquet

# The n pieces of each length are ranked in sqrt(n / BUCKET_SCALE) buckets. This spreads skewed lengths across
# many tasks, and both the bucket size and the bucket count grow sublinearly with the corpus.
BUCKET_SCALE = 16

_PLAN_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, copies long, first_offset long"


def pack_pieces(pieces_df: DataFrame, window: int = 4096) -> DataFrame:
    """Add a zero-based `sequence_id` and `offset` to pieces with `doc_id`, `start` and `length`.

    Pieces in a sequence are contiguous and total at most `window` tokens. Assignments are independent
    of partitioning, except that pieces tied on all three input columns may swap slots.
    Duplicate pieces each get their own slot, and empty input gives empty output.
    """
    df = materialize_as_parquet(
        pack_row(
            pieces_df,
            length=col("length").cast("long"),
            tie=monotonically_increasing_id(),
        )
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces do not have a length between 1 and {window}"
        )
    plan_df = create_small_df(
        pieces_df.sparkSession, _plan_slots(histogram, window), _PLAN_SCHEMA
    )
    slot_index = col("rank") - col("first_rank")
    joined_df = _rank_within_length(df, histogram).join(broadcast(plan_df), "length")
    return unpack_row(
        joined_df.filter((slot_index >= 0) & (col("rank") < col("end_rank"))),
        sequence_id=col("first_sequence")
        + call_function("div", slot_index, col("copies")),
        offset=col("first_offset") + slot_index % col("copies") * col("length"),
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces with `ids` into one row per sequence.

    Returns `sequence_id`, `pieces`, `n_tokens` and `input_ids`. `pieces` holds the document boundaries
    for attention masks. `input_ids` is padded to `window` unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def pad_sequences(contents: pa.Array) -> pa.Array:
        rows = [np.frombuffer(content, "<i4") for content in contents.to_pylist()]
        rows = [
            (
                ids
                if len(ids).bit_count() == 1
                else np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
            )
            for ids in rows
        ]
        return build_list_array(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))

    layout_cols = ("offset", "length", "doc_id", "start")
    parts = sort_array(collect_list(struct(*layout_cols, "ids"))).alias("parts")
    content = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part.ids))
    sequences_df = (
        limit_arrow_batch_size(packed_df)
        .groupBy("sequence_id")
        .agg(parts)
        .withColumn("content", content)
    )
    return sequences_df.select(
        "sequence_id",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        (octet_length("content") / ID_BYTES).cast("long").alias("n_tokens"),
        pad_sequences("content").alias("input_ids"),
    )


def _plan_slots(histogram: Mapping[int, int], window: int) -> Iterator[tuple[int, ...]]:
    """Yield plan rows that map rank ranges to sequences. Each length produces only a few rows."""
    next_rank = dict.fromkeys(histogram, 0)
    next_sequence_id = 0
    for pattern, repeats in generate_packing_patterns(histogram, window):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * copies, next_sequence_id, copies, offset
            next_rank[length] += repeats * copies
            offset += copies * length
        next_sequence_id += repeats


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each piece length, in pseudo-random order."""
    bucket_counts = (
        (length, 1 + math.isqrt(count // BUCKET_SCALE))
        for length, count in histogram.items()
    )
    buckets_df = broadcast(
        create_small_df(df.sparkSession, bucket_counts, "length long, buckets long")
    )
    piece_hash = xxhash64("row.doc_id", "row.start")
    df = df.join(buckets_df, "length").withColumn("bucket", pmod(piece_hash, "buckets"))
    bucket_offset = sum_before(
        "count", Window.partitionBy("length").orderBy("bucket")
    ).alias("earlier")
    offsets_df = materialize(
        df.groupBy("length", "bucket").count().select("*", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(piece_hash, "tie")
    numbered_df = df.withColumn("number", row_number().over(bucket_window))
    numbered_df = lookup(
        numbered_df, offsets_df, ["length", "bucket"], counted_in="count"
    )
    return numbered_df.select(
        "row", "length", (col("earlier") + col("number") - 1).alias("rank")
    )
