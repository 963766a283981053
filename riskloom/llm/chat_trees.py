"""Format conversations as prefix trees, so shared leading turns are tokenized and trained on once.

Sorting conversations by their turns yields depth-first order, so a task builds each tree in one pass.
Conversations with the same first turn are split by cumulative size into bundles for separate tasks. This
avoids skew from a very common first turn and keeps the trees independent of the input partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.arrays import BroadcastArrays
from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    format_header,
    parse_conversation,
    unescape,
)
from riskloom.llm.columns import null_to_empty
from riskloom.llm.merge_agenda import MergeQueue
from riskloom.llm.piece_model import PieceModel
from riskloom.operators.frames import task_count
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import running_totals
from riskloom.sources.scratch import materialize, materialize_as_parquet

TRAINED_ROLE = "assistant"

# Fixed per-conversation overhead in a bundle's size, added to the text bytes after the first turn.
CONVERSATION_BYTES = 256

TREE_SCHEMA = """
    tree_id long, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, parent: int, uses: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, leaf: int>>
"""
_DECODED_SCHEMA = """
    conv_id long, tree_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string
"""


def format_chat_trees(
    turns: DataFrame,
    model: PieceModel,
    max_tokens: int = 8192,
    train_on_end: bool = False,
    max_conversations: int = 4096,
    bundle_bytes: int = 2**20,
) -> DataFrame:
    """Build one row per prefix tree from rows of `conv_id`, `turn`, `role` and `text`.

    `token_ids` holds each node (one turn) once, in depth-first order. `position_ids` count from the root,
    as in a standalone conversation. A token attends to its node's `ancestors` intervals and causally within
    its own node. `loss_mask` marks assistant text, and a node's `uses` counts the conversations that share
    it, for loss weighting. `conversations` lists each conversation's last node; the first id is the `tree_id`.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), then role and text;
    duplicate rows become repeated turns. Rows with a null `conv_id` form one conversation. Each conversation
    must fit in a single task, and empty input produces no trees.

    Args:
        max_tokens: Token limit per tree. On overflow, a new tree is started that repeats the shared turns.
            Longer conversations are never truncated. They can still share a long prefix, in a tree
            of up to twice the prefix length.
        train_on_end: Whether to include the end marker of assistant turns in the loss.
        max_conversations: Conversation limit per tree, since duplicate conversations add no tokens.
        bundle_bytes: Target bundle size. Trees never span bundles.
    """
    broadcast_model = BroadcastArrays(turns.sparkSession, model)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, current_bundle = _Tree(), None
        for batch in batches:
            completed_trees = []
            tokenized = _tokenize_conversations(
                batch, broadcast_model.value, train_on_end
            )
            for (conv_id, conv_turns), bundle in zip(
                tokenized, batch["bundle"].to_pylist()
            ):
                can_append = (
                    bundle == current_bundle
                    and len(tree.conversations) < max_conversations
                )
                if tree.nodes and not (
                    can_append and tree.takes(conv_turns, max_tokens)
                ):
                    completed_trees.append(tree.row())
                    tree = _Tree()
                tree.add(conv_id, conv_turns)
                current_bundle = bundle
            yield pa.RecordBatch.from_pylist(completed_trees, schema)
        if tree.nodes:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    content_cols = (
        make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("last"), "turn", *content_cols))
    )
    turns_col = transform(
        sorted_turns, lambda row: row.dropFields("last", "turn")
    ).alias("turns")
    conversations = (
        limit_arrow_batch_size(turns)
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(turns_col)
    )
    return _partition_into_bundles(conversations, bundle_bytes).mapInArrow(
        build_trees, TREE_SCHEMA
    )


def read_chat_trees(trees: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each conversation from the tokens its last token attends to, along with its loss mask.

    Returns `conv_id`, `tree_id`, the `formatted` text, its `turns`, and the unescaped `loss_text`.
    """
    broadcast_model = BroadcastArrays(trees.sparkSession, model)
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for tree in batch.to_struct_array()
                for row in _decode_conversations(tree, broadcast_model.value)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    projected = limit_arrow_batch_size(trees).select(
        "tree_id", "token_ids", "loss_mask", "nodes", "conversations"
    )
    return projected.mapInArrow(decode_trees, _DECODED_SCHEMA)


def _partition_into_bundles(conversations: DataFrame, bundle_bytes: int) -> DataFrame:
    """Return `conv_id`, `turns` and `bundle`, with each bundle in one partition and in depth-first order."""
    turn_sizes = transform(
        "turns", lambda turn, i: when(i > 0, octet_length(turn.text)).otherwise(0)
    )
    summary_cols = {
        "key": struct("conv_id"),
        "opening": xxhash64(col("turns")[0]),
        "path": transform("turns", lambda turn: xxhash64(turn)),
        "bytes": aggregate(
            turn_sizes,
            lit(CONVERSATION_BYTES).cast("long"),
            lambda acc, size: acc + size,
        ),
    }
    rows = materialize_as_parquet(conversations.withColumns(summary_cols))
    cumulative_sizes = running_totals(
        rows.select(*summary_cols), ["opening"], struct("path", "key"), ["bytes"]
    )
    overflow = cumulative_sizes.select(
        "key", floor(col("bytes_before") / bundle_bytes).alias("bundle")
    ).where("bundle > 0")
    return (
        lookup(rows, materialize(overflow), ["key"], "left")
        .fillna({"bundle": 0})
        .repartition(task_count(rows.sparkSession), "opening", "bundle")
        .sortWithinPartitions("path", "key")
        .select("conv_id", "turns", "bundle")
    )


@dataclass(frozen=True)
class _Turn:
    role: str
    text: str
    ids: np.ndarray = field(compare=False)
    loss: np.ndarray = field(compare=False)


class _Tree:
    """Prefix tree builder. `branch` is the node path from the root to the end of the last added conversation."""

    def __init__(self):
        self.turns = []
        self.nodes = []
        self.positions = []
        self.conversations = []
        self.branch = []

    def takes(self, turns: list[_Turn], max_tokens: int) -> bool:
        token_counts = [len(turn.ids) for turn in turns]
        prefix_tokens = sum(token_counts[: self._shared(turns)])
        new_tokens = sum(token_counts) - prefix_tokens
        limit = max_tokens if sum(token_counts) <= max_tokens else 2 * prefix_tokens
        return prefix_tokens > 0 and (
            not new_tokens or self.nodes[-1]["end"] + new_tokens <= limit
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self.branch[self._shared(turns) :]
        for turn in turns[len(self.branch) :]:
            self._extend(turn)
        for node in self.branch:
            self.nodes[node]["uses"] += 1
        self.conversations.append({"conv_id": conv_id, "leaf": self.branch[-1]})

    def row(self) -> dict:
        return {
            "tree_id": self.conversations[0]["conv_id"],
            "token_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": np.concatenate(self.positions),
            "loss_mask": np.concatenate([turn.loss for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }

    def _shared(self, turns: list[_Turn]) -> int:
        matches = [self.turns[node] == turn for node, turn in zip(self.branch, turns)]
        return [*matches, False].index(False)

    def _extend(self, turn: _Turn) -> None:
        start = self.nodes[-1]["end"] if self.nodes else 0
        parent = self.branch[-1] if self.branch else -1
        ancestors = _get_visible_intervals(self.nodes[parent]) if self.branch else []
        prefix_tokens = sum(
            interval["end"] - interval["start"] for interval in ancestors
        )
        self.branch.append(len(self.nodes))
        self.turns.append(turn)
        self.positions.append(
            np.arange(prefix_tokens, prefix_tokens + len(turn.ids), dtype=np.int32)
        )
        self.nodes.append(
            {
                "start": start,
                "end": start + len(turn.ids),
                "parent": parent,
                "uses": 0,
                "ancestors": ancestors,
            }
        )


def _get_visible_intervals(node: dict) -> list[dict[str, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = list(node["ancestors"])
    start = node["start"]
    if intervals and intervals[-1]["end"] == start:
        start = intervals.pop()["start"]
    return [*intervals, {"start": start, "end": node["end"]}]


def _tokenize_conversations(
    batch: pa.RecordBatch, model: PieceModel, train_on_end: bool
) -> Iterator[tuple[int, list[_Turn]]]:
    """Tokenize each conversation, encoding headers and texts separately so no token crosses a loss mask boundary."""
    conversations = [
        [(turn["role"], turn["text"]) for turn in turns]
        for turns in batch["turns"].to_pylist()
    ]
    unique_turns = dict.fromkeys(turn for turns in conversations for turn in turns)
    ids, offsets = MergeQueue(model).encode(
        [
            part
            for role, text in unique_turns
            for part in (format_header(role), escape(text))
        ]
    )
    parts = (ids[start:end] for start, end in pairwise(offsets))
    for role, text in unique_turns:
        header_ids, text_ids = islice(parts, 2)
        tokens = np.concatenate(
            [[model.start_id], header_ids, text_ids, [model.end_id]], dtype=np.int32
        )
        loss_mask = np.zeros(len(tokens), bool)
        loss_mask[1 + len(header_ids) : None if train_on_end else -1] = (
            role == TRAINED_ROLE
        )
        unique_turns[role, text] = _Turn(role, text, tokens, loss_mask)
    return zip(
        batch["conv_id"].to_pylist(),
        ([unique_turns[turn] for turn in turns] for turns in conversations),
    )


def _decode_conversations(tree: pa.StructScalar, model: PieceModel) -> Iterator[dict]:
    token_ids, loss_mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    markers = {model.start_id: TURN_START, model.end_id: TURN_END}
    nodes = tree["nodes"].as_py()
    for conv in tree["conversations"].as_py():
        visible = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in _get_visible_intervals(nodes[conv["leaf"]])
            ]
        )
        ids, loss_ids = token_ids[visible], token_ids[visible[loss_mask[visible]]]
        marker_positions = np.flatnonzero(
            (ids == model.start_id) | (ids == model.end_id)
        )
        offsets = np.append(marker_positions, [len(ids), len(ids) + len(loss_ids)])
        *segments, loss_text = model.spell(np.concatenate([ids, loss_ids]), offsets)
        formatted = "".join(
            markers[marker] + text
            for marker, text in zip(ids[marker_positions].tolist(), segments)
        )
        yield {
            "conv_id": conv["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": parse_conversation(formatted),
            "loss_text": unescape(loss_text),
        }
