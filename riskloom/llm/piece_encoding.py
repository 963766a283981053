"""SentencePiece encoding with seeded merge dropout, and decoding. Neither shuffles."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from riskloom.errors import InputError
from riskloom.functions.arrays import BroadcastArrays
from riskloom.functions.hashing import seeded_hash
from riskloom.llm.batches import (
    flatten_list_array,
    limit_arrow_batch_size,
    map_with_prefetch,
)
from riskloom.llm.merge_agenda import MergeQueue
from riskloom.llm.piece_model import PieceModel


def encode_pieces(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add `ids`, a segmentation of `text` in which each candidate merge was skipped at rate `dropout`.

    The ids depend only on the seed, `doc_id` and the text, so a retried task or a repeated row gets
    the same ones; use a new seed for each epoch. Rate 0 gives the model's usual segmentation and
    rate 1 single characters. A null text has null ids, an empty one has none, and a null `doc_id`
    is a key like any other. An empty table stays empty, and one text must fit a task.
    """
    if not 0 <= dropout <= 1:
        raise InputError(f"The dropout rate must lie between 0 and 1, not {dropout}")
    shared = BroadcastArrays(docs.sparkSession, model)

    def encode_batch(batch: tuple[pa.Array, pa.Array]) -> pa.Array:
        pieces, (texts, keys) = shared.value, batch
        prefixed = [pieces.prefix + text if text else "" for text in texts.to_pylist()]
        ids, offsets = MergeQueue(pieces, dropout).encode(prefixed, keys.to_numpy())
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return map_with_prefetch(encode_batch, batches)

    key = seeded_hash(seed, "merge dropout", "doc_id")
    return limit_arrow_batch_size(docs).withColumn(
        "ids", encode(make_valid_utf8("text"), key)
    )


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add `decoded`, the text that `ids` spell; null for null. Control pieces spell nothing."""
    shared = BroadcastArrays(rows.sparkSession, model)

    def decode_batch(ids: pa.Array) -> pa.Array:
        pieces = shared.value
        texts = [
            text.removeprefix(pieces.prefix)
            for text in pieces.spell(*flatten_list_array(ids))
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_with_prefetch(decode_batch, batches)

    # Fed straight from another Python function, this one would be chained to a second run of it.
    return limit_arrow_batch_size(rows).withColumn(
        "decoded", decode(F.slice("ids", 1, size("ids")))
    )
