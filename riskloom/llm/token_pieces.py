"""Tokenize documents and split their token ids into pieces that fit a training context window."""

import re
import struct
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from riskloom.errors import InputError
from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.columns import null_to_empty

ID_BYTES = 4

# Each worker caches the token ids of up to this many words, which takes about 100 MB.
MAX_CACHED_WORDS = 700_000

_MAX_CACHED_WORD_LENGTH = 48
_WORD_AND_PUNCTUATION_PATTERN = re.compile(rb"(.*[A-Za-z])([!#$%&*,.:;?]+)")
_PROBE_TEXT = (
    "It's 12  o'clock,\n\tisn't it?! Déjà vu... (a.k.a. STOP). Plain WORDS stay plain."
)


class WordCache(dict):
    """Cache of packed token ids by word. Words recur throughout a corpus, so most are tokenized only once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        """Tokenize a word on a cache miss.

        Case and punctuation variants are cheap to derive, so they are cached only until the cache is a quarter full.
        """
        if word.isalpha() and word.islower():
            ids = _pack_ids([token.id for token in self._model.tokenize(word.decode())])
            cache_limit = MAX_CACHED_WORDS
        elif match := _WORD_AND_PUNCTUATION_PATTERN.fullmatch(word):
            ids = self[match[1]] + self[match[2]]
            cache_limit = MAX_CACHED_WORDS // 4
        elif word != word.lower() and word.decode().isalpha():
            ids = self[word.lower()]
            cache_limit = MAX_CACHED_WORDS // 4
        else:
            ids = self.whole(word)
            cache_limit = MAX_CACHED_WORDS
        if len(self) < cache_limit and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    window_size: int = 4096,
    eos_id: int = 2,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the token ids into full windows and a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    `ids`, packed as little-endian 32-bit integers. A null or empty text yields only `eos_id`. Every
    row yields its own pieces, even if its `doc_id` is null or duplicated.

    Args:
        by_word: Tokenize each distinct word once, which is many times faster. The tokenizer must drop whitespace,
            ignore case and split letters from punctuation; it is rejected if it fails a check on a sample text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        cache = _create_word_cache(tokenizer_json)
        if cache.by_word(_PROBE_TEXT.encode()) != cache.whole(_PROBE_TEXT.encode()):
            raise InputError(
                f"{tokenizer_path} does not tokenize words independently of each other"
            )
    # Workers reuse a broadcast value across tasks, so the cache stored in it is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "cache" not in broadcast_state.value:
            broadcast_state.value["cache"] = _create_word_cache(
                broadcast_state.value["definition"]
            )
        encode = (
            broadcast_state.value["cache"].by_word
            if by_word
            else broadcast_state.value["cache"].whole
        )
        for batch in batches:
            encoded_docs = [
                encode(text) + _pack_ids([eos_id]) for text in batch["text"].to_pylist()
            ]
            yield _split_into_pieces(batch["doc_id"], encoded_docs, window_size)

    text = make_valid_utf8(null_to_empty("text")).cast("binary").alias("text")
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("doc_id"), text
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _create_word_cache(tokenizer_json: str) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(tokenizer)


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[bytes], window_size: int
) -> pa.RecordBatch:
    window_bytes = window_size * ID_BYTES
    piece_offsets = [
        (row, start)
        for row, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), window_bytes)
    ]
    pieces = [
        encoded_docs[row][start : start + window_bytes] for row, start in piece_offsets
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take([row for row, _ in piece_offsets]),
            "start": [start // ID_BYTES for _, start in piece_offsets],
            "length": [len(piece) // ID_BYTES for piece in pieces],
            "doc_tokens": [
                len(encoded_docs[row]) // ID_BYTES for row, _ in piece_offsets
            ],
            "ids": pieces,
        }
    )
