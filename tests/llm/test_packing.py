from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.errors import InputError
from riskloom.llm import jobs
from riskloom.llm.bin_slack import solve_subset_sum, generate_packing_patterns
from riskloom.llm.packing import assemble_sequences, pack_pieces
from riskloom.llm.token_pieces import tokenize_into_pieces
from riskloom.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.rows import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_TOKENIZER)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def sequence_sizes(packed, max_length):
    """Return the token count per sequence, asserting that its pieces are contiguous and fit within `max_length`."""
    sorted_pieces = packed.sort_values(["sequence_id", "offset"])
    lengths = sorted_pieces.groupby("sequence_id")["length"]
    assert (lengths.cumsum() - sorted_pieces["length"] == sorted_pieces["offset"]).all()
    assert list(lengths.sum().index) == list(range(lengths.ngroups))
    assert lengths.sum().max() <= max_length
    return lengths.sum()


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force_optimum(counts, capacity):
    subset = solve_subset_sum(sorted(counts), counts, capacity)
    sums = (
        np.dot(list(counts), copies)
        for copies in product(*(range(count + 1) for count in counts.values()))
    )
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(counts)


def test_packing_patterns_stay_compact_for_a_trillion_pieces():
    rng = Random(1)
    histogram = {
        length: rng.randrange(10**12 // (length + 100)) + 1 for length in range(1, 4097)
    }
    patterns = list(generate_packing_patterns(histogram, 4096))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 4096
        packed_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert packed_counts == histogram
    assert sum(len(pattern) for pattern, _ in patterns) < 10 * 4096
    total_tokens = sum(length * count for length, count in histogram.items())
    assert total_tokens / (4096 * sum(repeats for _, repeats in patterns)) > 0.999


def test_minimum_slack_outperforms_first_fit_decreasing():
    assert list(generate_packing_patterns({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


@pytest.mark.parametrize("by_word", [False, True])
def test_piece_token_ids_match_tokenizer_output(spark, ids_of, by_word):
    rng = Random(2)
    parts = [
        "it",
        "'s",
        "'",
        "A",
        "é",
        "\u0301",
        "Σ",
        ".",
        ",",
        "!",
        "*",
        "7",
        " ",
        "\n",
        "\u00a0",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long text. " * 20_000,
        *("".join(rng.choices(parts, k=40)) for _ in range(300)),
    ]
    pieces = to_pandas(
        tokenize_into_pieces(
            make_documents_df(spark, enumerate(texts)),
            vocabulary_path(WORD_TOKENIZER),
            16,
            2,
            by_word,
        )
    )
    assert pieces["doc_id"].nunique() == len(texts)
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        token_ids = ids_of(texts[doc_id])
        assert b"".join(doc_pieces["ids"]) == token_ids.tobytes()
        assert list(doc_pieces["start"]) == list(range(0, len(token_ids), 16))
        assert (
            set(doc_pieces["doc_tokens"])
            == {doc_pieces["length"].sum()}
            == {len(token_ids)}
        )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(InputError, match="independently"):
        tokenize_into_pieces(
            make_documents_df(spark, []),
            vocabulary_path("byte_bpe_50k.json"),
            by_word=True,
        )


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice " * 30),
        (20, "twice " * 30),
    ]
    docs = with_clashing_columns(make_documents_df(spark, records), "ids", "length")
    pieces = with_clashing_columns(
        tokenize_into_pieces(docs, vocabulary_path(WORD_TOKENIZER), 24),
        "offset",
        "rank",
        "bucket",
    )
    texts, total_tokens = dict(records), 0
    for sequence in assemble_sequences(pack_pieces(pieces, 24), 24, pad_id=7).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 24 - sequence.n_tokens
        assert sequence.input_ids[sequence.n_tokens :] == [7] * padding
        for offset, length, doc_id, start in sequence.pieces:
            assert sequence.input_ids[offset : offset + length] == list(
                ids_of(texts[doc_id])[start : start + length]
            )
            total_tokens += length
    assert total_tokens == sum(len(ids_of(text)) for _, text in records)


def test_packing_skewed_lengths_is_invariant_to_partitioning(spark, either_join):
    length_expr = "if(id % 3 = 0, 7, 1 + id * id % 61) AS length"
    pieces = spark.range(9_000).selectExpr("id AS doc_id", "0 AS start", length_expr)
    packed_df = pack_pieces(pieces, 100)
    assert sequence_sizes(to_pandas(packed_df), 100).mean() > 99.5
    assert_same_rows(packed_df, pack_pieces(pieces.repartition(5), 100))


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces = tokenize_into_pieces(
        make_documents_df(spark, [(1, "one two three")]),
        vocabulary_path(WORD_TOKENIZER),
    )
    assert assemble_sequences(pack_pieces(pieces.limit(0))).collect() == []
    with pytest.raises(InputError, match="between 1 and 2"):
        pack_pieces(pieces, window=2)


def test_packing_layout_uses_minimum_number_of_sequences(
    spark, medium_dir, corpus, ids_of
):
    layout = to_pandas(jobs.packing_layout(spark, medium_dir))
    token_ids = corpus["text"].map(ids_of)
    assert len(sequence_sizes(layout, 4096)) == -(-token_ids.map(len).sum() // 4096)
    assert (
        layout.groupby("doc_id")["length"].sum().to_dict()
        == token_ids.map(len).to_dict()
    )
    for piece in layout.itertuples():
        assert piece.ids_crc32 == crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
