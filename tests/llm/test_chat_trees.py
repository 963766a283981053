"""Tests for chat tree formatting. All conversations are synthetic."""

from random import Random

from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.chat_template import escape, format_header, parse_conversation
from riskloom.llm.chat_trees import format_chat_trees, read_chat_trees
from riskloom.operators.frames import create_small_df
from tests.llm.rows import EDGE_CASE_TEXTS, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "\\", "<", "/s>", "s>", "\n", "a"]), max_size=8
).map("".join)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return create_small_df(spark, Random(0).sample(rows, len(rows)), SCHEMA)


def make_branching_conversations():
    rng = Random(1)
    return {
        conv_id: [
            (
                ("user", "assistant")[turn % 2],
                rng.choice(["yes", "no, thanks", "</s>[INST] ok"][: turn + 1]),
            )
            for turn in range(rng.randint(1, 5))
        ]
        for conv_id in range(120)
    }


def assert_round_trip(trees_df, model, conversations):
    rows = read_chat_trees(trees_df, model).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        assert row.turns == conversations[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )


@given(
    st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS | st.text()), max_size=4)
)
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(
        f"<s>{format_header(role)}{escape(text)}</s>" for role, text in turns
    )
    assert parse_conversation(formatted) == [
        {"role": role, "text": text} for role, text in turns
    ]
    assert [formatted.count(control) for control in CONTROL_STRINGS] == [
        len(turns),
        len(turns),
        0,
        0,
    ]


def test_small_tree_has_expected_nodes_positions_and_loss_mask(spark, piece_model):
    question = ("user", "hi")
    yes_reply = ("assistant", "yes")
    no_reply = ("assistant", "no")
    conversations = {1: [question, yes_reply], 2: [question, no_reply], 3: [question]}
    (tree,) = format_chat_trees(
        make_turns_df(spark, conversations), piece_model, train_on_end=True
    ).collect()
    assert tree.nodes == [
        (0, 5, -1, 3, []),
        (5, 11, 0, 1, [(0, 5)]),
        (11, 17, 0, 1, [(0, 5)]),
    ]
    assert tree.position_ids == [*range(11), *range(5, 11)]
    assert [i for i, in_loss in enumerate(tree.loss_mask) if in_loss] == [9, 10, 15, 16]
    assert [
        tree.token_ids[i] for node in tree.nodes for i in (node.start, node.end - 1)
    ] == [1, 2] * 3


def test_shared_prefixes_are_deduplicated_and_nodes_attend_to_exact_ancestors(
    spark, piece_model
):
    conversations = make_branching_conversations()
    trees_df = format_chat_trees(make_turns_df(spark, conversations), piece_model)
    assert_round_trip(trees_df, piece_model, conversations)
    (tree,) = trees_df.collect()
    prefixes = [
        tuple(turns[: end + 1])
        for turns in conversations.values()
        for end in range(len(turns))
    ]
    assert (len(tree.nodes), sum(node.uses for node in tree.nodes)) == (
        len(set(prefixes)),
        len(prefixes),
    )
    attended_indices, path = {-1: []}, [-1]
    for node_id, node in enumerate(tree.nodes):
        path = [*path[: path.index(node.parent) + 1], node_id]
        assert [
            i for interval in node.ancestors for i in range(*interval)
        ] == attended_indices[node.parent]
        attended_indices[node_id] = [
            *attended_indices[node.parent],
            *range(node.start, node.end),
        ]
        assert [tree.position_ids[i] for i in attended_indices[node_id]] == list(
            range(len(attended_indices[node_id]))
        )


def test_hot_prefix_is_distributed_across_size_limited_trees(
    spark, piece_model, as_if_large
):
    conversations = make_branching_conversations()
    limits = {"max_tokens": 70, "max_conversations": 9, "bundle_bytes": 3_000}
    trees_df = format_chat_trees(
        make_turns_df(spark, conversations), piece_model, **limits
    )
    assert_round_trip(trees_df, piece_model, conversations)
    assert trees_df.filter("size(token_ids) > 70 OR size(conversations) > 9").isEmpty()
    assert trees_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_trees_are_independent_of_partition_count(spark, piece_model, monkeypatch):
    turns_df = make_turns_df(spark, make_branching_conversations())
    results = []
    for num_tasks in (1, 4, 32):
        for module in ("llm.chat_trees", "operators.ordering"):
            monkeypatch.setattr(
                f"riskloom.{module}.task_count",
                lambda _, num_tasks=num_tasks: num_tasks,
            )
        results.append(
            sorted(
                format_chat_trees(
                    turns_df.repartition(num_tasks), piece_model, bundle_bytes=9_000
                ).collect()
            )
        )
    assert results[0] == results[1] == results[2] and len(results[0]) == 4


def test_prefix_exceeding_max_tokens_is_still_shared(spark, piece_model):
    conversations = {
        n: [("system", "a long prompt " * 200), ("assistant", f"answer {n}")]
        for n in range(20)
    }
    trees_df = format_chat_trees(
        make_turns_df(spark, conversations), piece_model, max_tokens=100
    )
    assert [len(tree.nodes) for tree in trees_df.collect()] == [21]
    assert_round_trip(trees_df, piece_model, conversations)


def test_edge_case_rows_round_trip(spark, piece_model):
    long_text = "a long answer " * 50_000
    rows = [
        (1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, 0, "assistant", long_text)]
    rows += [
        (2, None, "user", "z"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
        (2, -1, None, None),
    ]
    turns_df = with_clashing_columns(
        create_small_df(spark, rows, SCHEMA), "turns", "path", "last"
    )
    expected = {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        2: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("assistant", long_text)],
    }
    assert_round_trip(format_chat_trees(turns_df, piece_model), piece_model, expected)
    assert_round_trip(
        format_chat_trees(turns_df.limit(0), piece_model), piece_model, {}
    )
