"""Remove passages that already occur in an earlier document, using suffix automata over reference shards.

The most frequently duplicated references form a fixed-size shard that is broadcast, so their duplicates
are matched without a shuffle. The remaining shards grow with the corpus in total and cannot be broadcast;
each is built in a task that also receives the passages to match against it.
"""

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.errors import InputError
from riskloom.functions.arrays import BroadcastArrays
from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.columns import pack_row, null_to_empty, unpack_row
from riskloom.llm.repeat_candidates import find_candidate_passages
from riskloom.llm.sparse_join import bloom_filtered_lookup
from riskloom.llm.suffix_automaton import SuffixAutomaton
from riskloom.operators.frames import create_small_df
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import Workspace, materialize

# Bytes of reference text per shard. The automaton uses about 60 times as much memory.
SHARD_BYTES = 2**19

# Bytes of probe text per shard replica. Larger families are salted across several replicas.
PROBE_BYTES = 2**21

# Minimum ratio of probe bytes to reference bytes for a family to be worth broadcasting.
MIN_POPULARITY = 4

_MAX_BROADCAST_FAMILIES = 10_000
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every run of at least `min_words` words that also occurs under a smaller `doc_id`.

    Adds `removed_spans`, the maximal [start, end) word ranges removed, and `n_removed`. Words must match
    exactly, and duplicates are detected against the original input, not the remaining text. Each word is
    removed with its trailing whitespace; everything else is unchanged.

    Null texts and rows with a null `doc_id` are neither modified nor used as references. Rows that share a
    `doc_id` are not matched against each other, and each is evaluated on its own text. Empty input gives
    empty output. Each text must fit in a single task.
    """
    if min_words < 1:
        raise InputError(f"A repeat must have at least one word, not {min_words}")
    doc_id = col("doc_id").cast("long")
    texts = (
        limit_arrow_batch_size(docs)
        .select(doc_id.alias("doc_id"), null_to_empty("text").alias("text"))
        .dropna()
    )
    repeated_spans = _find_repeated_spans(texts, min_words)
    packed_docs = pack_row(docs, doc_id=doc_id, text_hash=xxhash64("text"))
    packed_docs = bloom_filtered_lookup(
        packed_docs, repeated_spans, ["doc_id", "text_hash"], "left"
    )
    affected_text = when(col("spans").isNotNull(), col("row.text").cast("binary"))
    removed_spans = coalesce("cut.spans", array().cast(_SPANS_TYPE))
    return unpack_row(
        packed_docs.withColumn("cut", _remove_spans(affected_text, col("spans"))),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        removed_spans=removed_spans,
        n_removed=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
    )


def _find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return `doc_id`, `text_hash` and the sorted, possibly overlapping `spans` of each text with duplicates."""
    with Workspace(texts.sparkSession) as workspace:
        passages = find_candidate_passages(texts, min_words, workspace)
        byte_totals = (
            F.sum(col(f"is_{role}").cast("int") * col("bytes")).alias(role)
            for role in ("reference", "probe")
        )
        families = workspace.store(passages.groupBy("family").agg(*byte_totals))
        hot_families = broadcast(_select_broadcast_families(families))
        cold_passages, cold_families = (
            df.join(hot_families, "family", "left_anti") for df in (passages, families)
        )
        spans = _match_by_broadcast(
            passages.join(hot_families, "family", "left_semi"), min_words
        )
        spans = spans.unionByName(
            _match_in_shards(cold_passages, cold_families, min_words)
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        return materialize(
            spans.groupBy("doc_id", "text_hash").agg(sorted_spans.alias("spans"))
        )


def _select_broadcast_families(families: DataFrame) -> DataFrame:
    """Greedily select the families with the most probe text whose references together fit in one shard."""
    candidates = families.filter(col("probe") >= MIN_POPULARITY * col("reference"))
    selected, remaining_bytes = [], SHARD_BYTES
    for row in candidates.orderBy(desc("probe"), "family").take(
        _MAX_BROADCAST_FAMILIES
    ):
        if row.reference <= remaining_bytes:
            selected.append([row.family])
            remaining_bytes -= row.reference
    return create_small_df(families.sparkSession, selected, "family long")


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    passages = passages.withColumn("text", col("text").cast("binary"))
    references = passages.filter("is_reference").select("doc_id", "text").collect()
    broadcast_automaton = BroadcastArrays(
        passages.sparkSession,
        SuffixAutomaton.of((doc_id, bytes(text)) for doc_id, text in references),
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _match_probes(broadcast_automaton.value, batch.to_pylist(), min_words)

    return (
        passages.filter("is_probe")
        .select("doc_id", "text_hash", "start", "text")
        .mapInArrow(match_batches, _SPAN_SCHEMA)
    )


def _match_in_shards(
    passages: DataFrame, families: DataFrame, min_words: int
) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        automaton = SuffixAutomaton.of(
            (row["doc_id"], row["text"]) for row in rows if row["is_reference"]
        )
        return pa.table(
            _match_probes(
                automaton, (row for row in rows if row["is_probe"]), min_words
            )
        )

    families = families.withColumn(
        "copies", greatest(ceil(col("probe") / PROBE_BYTES), lit(1))
    )
    total_load = F.sum(
        col("reference") * col("copies") / SHARD_BYTES + col("probe") / PROBE_BYTES
    )
    num_shards = math.ceil(families.agg(total_load).first()[0] or 1)
    num_replicas = coalesce("copies", lit(1))
    salt = pmod(xxhash64("doc_id", "text_hash", "start"), num_replicas)
    replica_ids = when(
        col("is_reference"), sequence(lit(0), num_replicas - 1)
    ).otherwise(array(salt))
    return (
        lookup(
            passages,
            families.filter(col("copies") > 1).select("family", "copies"),
            ["family"],
            "left",
        )
        .withColumn("copy", explode(replica_ids))
        .select(
            pmod(xxhash64("family", "copy"), lit(num_shards)).alias("shard"),
            *(
                "doc_id",
                "text_hash",
                "start",
                col("text").cast("binary"),
                "is_reference",
            ),
            (col("is_probe") & (col("copy") == salt)).alias("is_probe"),
        )
        .groupBy("shard")
        .applyInArrow(match_shard, _SPAN_SCHEMA)
    )


def _match_probes(
    automaton: SuffixAutomaton, probes: Iterable[dict], min_words: int
) -> pa.RecordBatch:
    spans = [
        probe | {"start": probe["start"] + start, "end": probe["start"] + end}
        for probe in probes
        for start, end in automaton.matches(
            probe["doc_id"], probe["text"].split(), min_words
        )
    ]
    schema = pa.schema(
        dict.fromkeys(("doc_id", "text_hash", "start", "end"), pa.int64())
    )
    return pa.RecordBatch.from_pylist(spans, schema)


def _remove_spans(text: Column, spans: Column) -> Column:
    result_type = pa.struct(
        {
            "text": pa.binary(),
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        }
    )

    @arrow_udf(f"text binary, spans {_SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                _cut(doc_text, doc_spans) if doc_spans else {}
                for doc_text, doc_spans in pairs
            ],
            result_type,
        )

    # Mark the UDF as nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return remove_spans_udf.asNondeterministic()(text, spans)


def _cut(text: bytes, spans: list[dict[str, int]]) -> dict:
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    words = _WORD_AND_WHITESPACE_PATTERN.findall(text)
    output_parts = [text[: len(text) - len(text.lstrip())]]
    cursor = 0
    for span in merged:
        output_parts += words[cursor : span["start"]]
        cursor = span["end"]
    return {"text": b"".join(output_parts + words[cursor:]), "spans": merged}
