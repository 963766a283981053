"""Compression-based language identification: a text compresses best with its own language's dictionary."""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from riskloom.errors import InputError
from riskloom.functions.hashing import seeded_hash
from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.columns import UNDETERMINED, pack_row, unpack_row
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import running_totals, with_row_index
from riskloom.sources.scratch import Workspace

# Compression block size. In larger blocks, back-references into the text itself would outweigh the dictionary.
BLOCK_BYTES = 2048

_MAX_WORD_LENGTH = 32
_COMPRESSION_LEVEL = 5
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def has_letter(col_name: str) -> Column:
    """Return whether the column contains a letter, or null for null input."""
    return col(col_name).rlike(r"\p{L}")


def tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation, which carry little language signal."""
    return text.lower().encode().translate(_TO_SPACES).split()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier backed by one zstandard raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_docs: int = 2000,
        dictionary_bytes: int = 2**16,
        max_languages: int = 1024,
        seed: int = 0,
    ) -> Self:
        """Train on `text` and `lang`, ignoring rows where either is null or the text has no letters.

        Each dictionary holds the words with the highest document frequency in its language. The most
        frequent come last, where they are cheapest to reference. A few mislabelled rows therefore have
        little effect, and duplicate rows have none. Empty input produces no dictionaries.

        Args:
            sample_docs: Number of distinct texts to sample per language, selected by smallest hash.
            max_languages: Exceeding this limit raises `InputError`. The broadcast size is bounded by
                `max_languages * dictionary_bytes`.
        """
        texts_df = (
            limit_arrow_batch_size(labelled_df)
            .select(col("lang").cast("string").alias("lang"), "text")
            .filter(isnotnull("lang") & has_letter("text"))
            .withColumn("hash", seeded_hash(seed, "language sample", "text"))
        )
        with Workspace(labelled_df.sparkSession) as workspace:
            ranked_df = with_row_index(
                texts_df.select("lang", "hash").distinct(), ["lang"], "hash", "place"
            )
            keys_df = workspace.store(ranked_df.filter(col("place") < sample_docs))
            if keys_df.filter(col("place") == 0).count() > max_languages:
                raise InputError(
                    f"The column lang has more than {max_languages} values"
                )
            sample_df = lookup(texts_df, keys_df, ["lang", "hash"]).select(
                "lang", make_valid_utf8("text").alias("text")
            )
            words_df = sample_df.distinct().mapInArrow(
                _extract_distinct_words, "lang string, words array<binary>"
            )
            top_words = (
                _select_dictionary_words(words_df, dictionary_bytes)
                .toArrow()
                .sort_by("lang")
            )
        contents = (
            b" ".join([*words.as_py(), b""]).rjust(8)[-dictionary_bytes:]
            for words in top_words["words"]
        )
        return cls(dict(zip(top_words["lang"].to_pylist(), contents)))

    def identify(self, docs_df: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add `lang_pred`, `score` and `rejected`, based only on each row's full `text`. Does not shuffle.

        The score, from 0 to 1, is the fraction of bytes the best language saves over the runner-up, or
        over no dictionary if there is only one language. Rows scoring below `min_margin` are rejected
        but keep their prediction; ties are broken by language name. Null texts and texts without letters
        are rejected as `UNDETERMINED` with score 0, as are all texts if the model has no languages. Rows are
        classified independently, empty input gives empty output, and each text must fit in one task's memory.
        """
        dictionaries_bc = docs_df.sparkSession.sparkContext.broadcast(
            dict(self.dictionaries)
        )

        @arrow_udf("lang string, score double")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = {
                language: _build_compressor(content)
                for language, content in dictionaries_bc.value.items()
            }
            for texts in batches:
                predictions = [
                    _predict_language(text or "", compressors)
                    for text in texts.to_pylist()
                ]
                yield pa.array(
                    predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
                )

        # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
        prediction = classify.asNondeterministic()(make_valid_utf8("text"))
        return unpack_row(
            pack_row(limit_arrow_batch_size(docs_df), guess=prediction),
            lang_pred=coalesce("guess.lang", lit(UNDETERMINED)),
            score=col("guess.score"),
            rejected=isnull("guess.lang") | (col("guess.score") < min_margin),
        )


def _select_dictionary_words(words_df: DataFrame, dictionary_bytes: int) -> DataFrame:
    """Select the top `words` per `lang` by document frequency, enough to fill `dictionary_bytes`."""
    counts_df = (
        words_df.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    sort_key = struct((-col("count")).alias("count"), "word")
    offsets_df = running_totals(
        counts_df.withColumn("bytes", length("word") + 1), ["lang"], sort_key, ["bytes"]
    )
    sorted_words = sort_array(collect_list(struct("bytes_before", "word")), asc=False)[
        "word"
    ]
    return (
        offsets_df.filter(col("bytes_before") < dictionary_bytes)
        .groupBy("lang")
        .agg(sorted_words.alias("words"))
    )


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words. Very long words, as in scripts without spaces, are split into chunks."""

    def build_vocabulary(text: str) -> list[bytes]:
        words = set(tokenize_words(text))
        return list(
            {
                word[i : i + _MAX_WORD_LENGTH]
                for word in words
                for i in range(0, len(word), _MAX_WORD_LENGTH)
            }
        )

    for batch in batches:
        words = pa.array(
            map(build_vocabulary, batch["text"].to_pylist()), pa.list_(pa.binary())
        )
        yield pa.record_batch({"lang": batch["lang"], "words": words})


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that omits frame header fields, whose fixed overhead would skew margins on short texts."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str | None, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return None, 0.0
    content = b" ".join([b"", *tokenize_words(text), b""])
    blocks = [
        content[start : start + BLOCK_BYTES]
        for start in range(0, len(content), BLOCK_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(block)) for block in blocks)

    (best_size, language), *others = sorted(
        (compressed_size(compressor), name) for name, compressor in compressors.items()
    )
    runner_up_size = (
        others[0][0] if others else compressed_size(_build_compressor(bytes(8)))
    )
    return language, max(1 - best_size / runner_up_size, 0.0)
