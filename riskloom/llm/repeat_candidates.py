"""Candidate generation: select the passages to index in each reference shard and those to probe it with.

Probing every shard with every document would be quadratic. Instead, each word window gets an anchor:
the minimum hash of its half-length n-grams (winnowing; Schleimer et al., 2003). Identical windows have
the same anchor, so only passages that share an anchor need to be compared. These are grouped into a
family, keyed by the first document that contains the anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from riskloom.llm.batches import iter_chunk_slices, run_start_mask
from riskloom.llm.columns import split_words
from riskloom.llm.hashing import HashedWords, hash_ngrams, sliding_minimum
from riskloom.llm.sparse_join import bloom_filtered_lookup
from riskloom.operators.joins import LARGE_SIZE_BYTES, lookup
from riskloom.sources.scratch import Workspace

# An anchor with more occurrences than this (e.g. boilerplate) is a hot key that would group too many distinct
# passages. Its windows are keyed by their full content instead, and only the first document is a reference.
MAX_HOLDERS = 32

# Passages and families are split at these word intervals to distribute long documents across shards.
PASSAGE_WORDS = 512
FAMILY_WORDS = 4096

_CHUNK_BYTES = 2**18
_RUN_SCHEMA = "anchor long, doc_id long, start long, end long"


def find_candidate_passages(
    texts: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Find passages of `texts` (doc_id, text) that may share `min_words` consecutive words with another document.

    Returns distinct, materialized rows of `family`, `doc_id`, `text_hash` (of the document), `start` (word offset),
    `text`, its size in `bytes`, `is_reference` and `is_probe`. Every repeated window is contained in a probe, and
    its first occurrence in a reference of the same family. The texts are scanned twice and joined once.
    """
    zero_offset = lit(0).cast("long")
    anchor_runs = workspace.store(
        _find_shared_anchors(_winnow_texts(texts, min_words, workspace), workspace)
    ).withColumn("origin", zero_offset)
    is_hot_anchor = col("holders") > MAX_HOLDERS
    spans = _group_into_families(
        anchor_runs.filter(~is_hot_anchor), "anchor", col("doc_id") < col("last_doc")
    )
    spans = spans.unionByName(
        _merge_nearby_runs(anchor_runs.filter(is_hot_anchor)), allowMissingColumns=True
    )
    documents = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": zero_offset}
    )
    passages = _extract_passages(documents, spans, workspace)

    # Passages with hot anchors have no family yet. A second pass extracts their repeated windows.
    hot_passages = passages.filter(isnull("family")).select(
        "doc_id", "text_hash", col("start").alias("origin"), "text"
    )
    if hot_passages.isEmpty():
        return passages
    spans = _group_into_families(
        _find_repeated_windows(hot_passages, min_words, workspace),
        "window",
        col("doc_id") == col("first_doc"),
    )
    return passages.filter(isnotnull("family")).unionByName(
        _extract_passages(hot_passages, spans, workspace)
    )


def find_anchor_runs(
    texts: list[bytes], ngram_size: int, min_words: int
) -> dict[str, np.ndarray]:
    """Return the `anchor`, text `row`, `start` and `end` of each run of consecutive windows with the same anchor."""
    words = HashedWords.of(texts)
    anchors = sliding_minimum(
        hash_ngrams(words.hashes, ngram_size), min_words - ngram_size + 1
    )
    word_rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    rows = word_rows[: len(anchors)]
    rows = np.where(rows == word_rows[min_words - 1 :], rows, -1)
    starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(rows))
    ends = np.append(starts, len(anchors))[1:] + min_words - 1
    within_text = rows[starts] >= 0
    starts = starts[within_text]
    ends = ends[within_text]
    base = words.offsets[rows[starts]]
    return {
        "anchor": anchors[starts].view(np.int64),
        "row": rows[starts],
        "start": starts - base,
        "end": ends - base,
    }


def _locate_anchor_runs(
    passages: pa.RecordBatch, ngram_size: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchor runs with document-relative offsets, along with their passage's start offset as `origin`."""
    texts = passages["text"].to_pylist()
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        runs = find_anchor_runs(texts[chunk], ngram_size, min_words)
        doc_ids, origins = (
            passages[name].to_numpy()[chunk][runs["row"]]
            for name in ("doc_id", "origin")
        )
        columns = [
            runs["anchor"],
            doc_ids,
            runs["start"] + origins,
            runs["end"] + origins,
            origins,
        ]
        yield pa.record_batch(columns, ["anchor", "doc_id", "start", "end", "origin"])


def _winnow_texts(texts: DataFrame, min_words: int, workspace: Workspace) -> DataFrame:
    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in _locate_anchor_runs(batch, -(-min_words // 2), min_words):
                yield runs.drop_columns("origin")

    full_texts = texts.select(
        "doc_id", lit(0).alias("origin"), col("text").cast("binary")
    )
    return workspace.store(full_texts.mapInArrow(winnow, _RUN_SCHEMA))


def _find_repeated_windows(
    passages: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Find spans of windows shared by multiple documents, with the `first_doc` and `place` of a first occurrence."""

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _preaggregate_windows(
                pa.Table.from_batches(_locate_anchor_runs(batch, min_words, min_words))
            ).to_batches()

    encoded = passages.select("doc_id", "origin", col("text").cast("binary"))
    windows = workspace.store(
        encoded.mapInArrow(
            preaggregate, f"{_RUN_SCHEMA}, origin long, first_doc long, place long"
        )
    )
    matched = windows.filter(isnull("anchor")).drop("anchor")
    unmatched = windows.filter(isnotnull("anchor")).drop("first_doc", "place")
    return matched.union(
        _find_shared_anchors(unmatched, workspace).select(matched.columns)
    )


def _preaggregate_windows(windows: pa.Table) -> pa.Table:
    """Match duplicate windows within a batch, so that a frequent window is shuffled once per batch.

    Returns each window's rows from its first document in the batch, followed by the matched spans (null anchor).
    """
    anchors, doc_ids, starts = (
        windows[name].to_numpy() for name in ("anchor", "doc_id", "start")
    )
    order = np.lexsort((doc_ids, anchors))
    is_first = run_start_mask(anchors[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    is_duplicate = doc_ids > doc_ids[first_idx]
    is_matched = is_duplicate.copy()
    is_matched[first_idx[is_duplicate]] = True
    keys = {
        "first_doc": doc_ids[first_idx],
        "place": starts[first_idx] // FAMILY_WORDS,
        "near": starts // PASSAGE_WORDS,
    }
    spans = (
        pa.table(
            {name: windows[name] for name in ("doc_id", "origin", "start", "end")}
            | keys
        )
        .filter(is_matched)
        .group_by(["doc_id", "origin", *keys], use_threads=False)
        .aggregate([("start", "min"), ("end", "max")])
        .rename_columns({"start_min": "start", "end_max": "end"})
    )
    return pa.concat_tables(
        [windows.filter(~is_duplicate), spans.drop_columns("near")],
        promote_options="default",
    )


def _find_shared_anchors(runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep runs whose anchor occurs in multiple documents, adding `holders`, `first_doc`, `last_doc` and `place`."""
    anchor_stats = runs.groupBy("anchor").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.min(floor(col("start") / FAMILY_WORDS)).alias("place"),
    )
    shared_anchors = workspace.store(
        anchor_stats.filter(col("first_doc") < col("last_doc"))
    )
    return lookup(
        runs,
        shared_anchors,
        ["anchor"],
        table_bytes=LARGE_SIZE_BYTES,
        counted_in="holders",
    ).drop("anchor")


def _group_into_families(runs: DataFrame, kind: str, is_reference: Column) -> DataFrame:
    return _merge_nearby_runs(
        runs,
        xxhash64(lit(kind), "first_doc", "place").alias("family"),
        is_reference=is_reference,
        is_probe=col("doc_id") > col("first_doc"),
    )


def _merge_nearby_runs(runs: DataFrame, *keys: Column, **flags: Column) -> DataFrame:
    """Merge runs that start in the same offset bucket into one span.

    Including the words between runs is safe because the automaton does the exact matching.
    """
    bucket = floor(col("start") / PASSAGE_WORDS).alias("near")
    flag_aggs = (bool_or(flag).alias(name) for name, flag in flags.items())
    grouped = runs.groupBy("doc_id", "origin", bucket, *keys)
    return grouped.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *flag_aggs
    ).drop("near")


def _extract_passages(
    texts: DataFrame, spans: DataFrame, workspace: Workspace
) -> DataFrame:
    """Extract and materialize each span's passage from `texts`, which start at word `origin` of their document."""
    join_keys = ["doc_id", "origin"]
    span_list = collect_list(struct(*spans.drop(*join_keys).columns)).alias("stretches")
    with_spans = bloom_filtered_lookup(
        texts, workspace.store(spans.groupBy(*join_keys).agg(span_list)), join_keys
    )
    tokenized = with_spans.select(
        *join_keys, "text_hash", split_words("text").alias("words"), "stretches"
    )
    start_pos = col("start") - col("origin") + 1
    length = col("end") - col("start")
    passages = (
        tokenized.select(*join_keys, "text_hash", "words", inline("stretches"))
        .withColumn(
            "text",
            array_join(
                F.slice("words", start_pos.cast("int"), length.cast("int")), " "
            ),
        )
        .drop("origin", "words", "end")
    )
    # Deduplicate so that repeated rows do not inflate their family's references.
    return workspace.store(
        passages.distinct().withColumn("bytes", octet_length("text") + 1)
    )
