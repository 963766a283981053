"""Corpus encoding that maps frequent words to integer ids, for a vocabulary of any size.

Each block of texts is dictionary-encoded separately. Only the block dictionaries are aggregated and joined with
the vocabulary, so a word contributes one row per block, however often it occurs.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.arrays import group_indices_by_value
from riskloom.llm.batches import limit_arrow_batch_size, run_start_mask
from riskloom.llm.columns import null_to_empty
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import with_row_index
from riskloom.sources.scratch import Workspace

# Characters that end a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Id reserved for phrase delimiters and out-of-vocabulary words.
PHRASE_BREAK_ID = 0

_VOCABULARY_KEY = ("lang", "word")
_WORDS_PER_ROW = 1024
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(PHRASE_DELIMITERS),
)

# A block has one row per dictionary word, plus rows that hold only the `codes` of its texts.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "lang": pa.binary(),
        "word": pa.binary(),
        "code": pa.int64(),
        "uses": pa.int64(),
        "codes": pa.binary(),
    }
)


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus encoded as word ids and stored in a workspace. The same word has a different id in each language.

    Attributes:
        vocabulary: `lang`, `word`, its `count` and its 1-based `word_id`.
        totals: Total word count `n` per `lang`, including out-of-vocabulary words.
        runs: `ids`, arrays of `id_type` serialized as bytes. Phrases never span rows.
        numbered_words: Total number of occurrences of in-vocabulary words.
    """

    vocabulary: DataFrame
    totals: DataFrame
    runs: DataFrame
    vocabulary_size: int
    numbered_words: int

    @classmethod
    def of(cls, docs: DataFrame, min_count: int, workspace: Workspace) -> Self:
        """Encode ASCII lower-cased `text`, giving ids to words seen at least `min_count` times in a non-null `lang`."""
        texts = limit_arrow_batch_size(docs).select(
            col("lang").cast("binary"), null_to_empty("text").cast("binary")
        )
        blocks = workspace.store(
            texts.mapInArrow(_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        )
        words = blocks.where(isnotnull("word")).select(
            *(col(name).cast("string").alias(name) for name in _VOCABULARY_KEY),
            "block",
            "code",
            "uses"
        )
        counts = workspace.store(
            words.groupBy(*_VOCABULARY_KEY).agg(
                F.sum("uses").alias("count"), count("*").alias("blocks")
            )
        )
        frequent = with_row_index(
            counts.where(col("count") >= min_count),
            [],
            struct(*_VOCABULARY_KEY),
            "word_id",
        )
        vocabulary = workspace.store(frequent.withColumn("word_id", col("word_id") + 1))
        vocabulary_size, token_count = vocabulary.agg(
            count("*"), F.sum("count")
        ).first()

        # Look up each dictionary entry once, then shuffle each block's code-to-id mapping to its texts as one row.
        words_with_ids = lookup(
            words, vocabulary, _VOCABULARY_KEY, "left", counted_in="blocks"
        )
        mapping_entry = when(isnotnull("word_id"), struct("code", "word_id"))
        id_mappings = words_with_ids.groupBy("block").agg(
            collect_list(mapping_entry).alias("numbered")
        )
        encoded = blocks.where(isnotnull("codes")).select("block", "codes")
        by_block = id_mappings.unionByName(encoded, allowMissingColumns=True).groupBy(
            "block"
        )
        map_codes = partial(_map_to_word_ids, np.min_scalar_type(vocabulary_size))
        runs = workspace.store(
            by_block.applyInArrow(lambda block: map_codes(block), "ids binary")
        )
        totals = workspace.store(counts.groupBy("lang").agg(F.sum("count").alias("n")))
        return cls(
            vocabulary.drop("blocks"), totals, runs, vocabulary_size, token_count or 0
        )

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary_size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one dictionary-encoded block per language in each batch."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs = batch[0].dictionary_encode()
        texts = batch[1]
        for lang, rows in group_indices_by_value(langs.indices.to_numpy()):
            block += 1
            words, codes = _dictionary_encode(texts.take(rows).to_pylist())
            dictionary_columns = {
                "word": words,
                "code": np.arange(1, len(words) + 1),
                "uses": np.bincount(codes)[1:],
            }
            yield _encode_block(
                block,
                lang=pa.repeat(langs.dictionary[lang], len(words)),
                **dictionary_columns
            )
            yield _encode_block(block, codes=_split_into_rows(codes))


def _dictionary_encode(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the texts as 1-based codes, with `PHRASE_BREAK_ID` at each phrase boundary."""
    content = b"\n".join(texts).translate(_NORMALIZATION_TABLE).replace(b"\n", b" \n ")
    # Prepending a newline makes it the first dictionary entry, so every newline is encoded as PHRASE_BREAK_ID.
    tokens = pc.split_pattern(pa.array([b"\n " + content], pa.binary()), " ").flatten()
    encoded = tokens.filter(pc.greater(pc.binary_length(tokens), 0)).dictionary_encode()
    return encoded.dictionary[1:], encoded.indices.to_numpy()


def _encode_block(block: int, **arrays: pa.Array | np.ndarray) -> pa.RecordBatch:
    num_rows = len(next(iter(arrays.values())))
    arrays["block"] = np.full(num_rows, block)
    columns = [
        arrays.get(field.name, pa.nulls(num_rows, field.type))
        for field in _BLOCK_SCHEMA
    ]
    return pa.record_batch(columns, _BLOCK_SCHEMA)


def _split_into_rows(ids: np.ndarray) -> pa.Array:
    """Split `ids` into rows of about `_WORDS_PER_ROW`. The input must start with a phrase break, as each row will."""
    breaks = np.flatnonzero(ids == PHRASE_BREAK_ID)
    rows = np.split(ids, breaks[run_start_mask(breaks // _WORDS_PER_ROW)])
    return pa.array([row.tobytes() for row in rows if len(row)], pa.binary())


def _map_to_word_ids(id_type: np.dtype, block: pa.Table) -> pa.Table:
    """Map a block's codes to word ids. Words with no in-vocabulary neighbour cannot form a phrase and are dropped."""
    codes = np.frombuffer(b"".join(block["codes"].drop_null().to_pylist()), np.int32)
    code_to_id = np.full(codes.max() + 1, PHRASE_BREAK_ID, id_type)
    mapped_codes, word_ids = pc.list_flatten(block["numbered"]).flatten()
    code_to_id[mapped_codes.to_numpy()] = word_ids.to_numpy()
    ids = code_to_id[codes]
    starts_bigram = (ids != PHRASE_BREAK_ID) & (np.roll(ids, -1) != PHRASE_BREAK_ID)
    return pa.table(
        {
            "ids": _split_into_rows(
                ids[
                    starts_bigram
                    | np.roll(starts_bigram, 1)
                    | np.roll(starts_bigram, -1)
                ]
            )
        }
    )
