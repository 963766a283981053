from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows, duckdb_over
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_clashing_columns,
)


def split(text):
    return tuple((text or "").encode().split())


def find_duplicate_positions(records, width):
    """Return each record's word positions covered by an n-gram that also occurs in a document with a lower ID."""
    tokenized_texts = (split(text) for _, text in records)
    ngrams_per_doc = [
        [words[i : i + width] for i in range(len(words) - width + 1)]
        for words in tokenized_texts
    ]
    min_ids = {}
    for (doc_id, _), ngrams in zip(records, ngrams_per_doc):
        for ngram in ngrams if doc_id is not None else ():
            min_ids[ngram] = min(min_ids.get(ngram, doc_id), doc_id)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_ids[ngram] < doc_id
            for j in range(width)
        }
        for (doc_id, _), ngrams in zip(records, ngrams_per_doc)
    ]


def assert_matches_brute_force(docs, records, width):
    expected = Counter(
        (
            doc_id,
            frozenset(positions),
            tuple(word for i, word in enumerate(split(text)) if i not in positions),
        )
        for (doc_id, text), positions in zip(
            records, find_duplicate_positions(records, width)
        )
    )
    actual = Counter()
    for row in remove_duplicate_substrings(docs, width).collect():
        positions = frozenset(i for span in row.removed_spans for i in range(*span))
        assert row.n_removed == len(positions)
        assert not any(span.end in positions for span in row.removed_spans)
        actual[row.doc_id, positions, split(row.text)] += 1
    assert actual == expected


def make_near_duplicate_corpus(width):
    """Return exact and near-duplicates, excerpts near the length threshold, embedded boilerplate and periodic texts."""
    rng = Random(width)
    source = generate_words(rng, 30 * width)
    boilerplate = generate_words(rng, width - 1)
    texts = [source[: 2 * width]] * 60 + [
        replace_random_words(rng, source[-4 * width :], 2) for _ in range(60)
    ]
    texts += [
        generate_words(rng, 3, 4) + boilerplate + generate_words(rng, 3, 4)
        for _ in range(60)
    ]
    for length in [width - 1, width, width + 1, 3 * width] * 10:
        start = rng.randrange(len(source) - length)
        texts.append(
            generate_words(rng, width)
            + source[start : start + length]
            + generate_words(rng, 9)
        )
    texts += [
        ["la"] * 3 * width,
        ["la"] * width,
        ["tick", "tock"] * width,
        ["tock", "tick"] * width,
    ]
    texts += [generate_words(rng, 2 * width) * 2, source]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.text("ab", max_size=14).map(" ".join)),
        max_size=6,
    ),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force(records, width):
    automaton = SuffixAutomaton.of((doc_id, text.encode()) for doc_id, text in records)
    matches = [
        automaton.matches(doc_id, split(text), width) for doc_id, text in records
    ]
    assert [
        {i for span in spans for i in range(*span)} for spans in matches
    ] == find_duplicate_positions(records, width)
    assert len(automaton.edges) <= 1 + 2 * sum(len(split(text)) for _, text in records)


@pytest.mark.parametrize("width", [1, 50])
def test_substring_removal_matches_brute_force(spark, width):
    records = make_near_duplicate_corpus(width)
    assert_matches_brute_force(make_documents_df(spark, records), records, width)


def test_result_is_unchanged_with_small_replicated_shards(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.substring_dedup.SHARD_BYTES", 200)
    monkeypatch.setattr("riskloom.llm.substring_dedup.PROBE_BYTES", 500)
    monkeypatch.setattr("riskloom.llm.repeat_candidates.MAX_HOLDERS", 3)
    monkeypatch.setattr("riskloom.llm.repeat_candidates.PASSAGE_WORDS", 7)
    monkeypatch.setattr("riskloom.llm.repeat_candidates.FAMILY_WORDS", 40)
    records = make_near_duplicate_corpus(12)
    assert_matches_brute_force(make_documents_df(spark, records), records, 12)


def test_removes_frequently_repeated_passage_at_any_offset(spark):
    rng = Random(2)
    passage = generate_words(rng, 1200)
    texts = [generate_words(rng, 29 * i) + passage[i : 1200 - i] for i in range(45)]
    texts += [passage[:60] + generate_words(rng, 600) + passage[500:560]]
    records = [
        (i // 2, " ".join(words))
        for i, words in enumerate(rng.sample(texts, len(texts)))
    ]
    assert_matches_brute_force(make_documents_df(spark, records), records, 50)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(Random(1), 100_000))
    records = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "p q r"),
        (30, "p q r s"),
        (30, "p q r s"),
        (31, "x q r s"),
    ]
    records += [
        (31, "x q y z"),
        (None, "p q r"),
        (2**62, long_text),
        (2**62 + 1, "again " + long_text),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, records), "spans", "text_hash", "n_removed"
    )
    assert_matches_brute_force(docs, records, 2)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents_df(
        spark, enumerate(["b c d", "\n a\tb  c\nd e \n", "B c d", None])
    )
    assert [
        row.text
        for row in remove_duplicate_substrings(docs, 3).orderBy("doc_id").collect()
    ] == [
        "b c d",
        "\n a\te \n",
        "B c d",
        None,
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = duckdb_over(medium_dir).sql(jobs.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(jobs.repeated_passages(spark, medium_dir), expected)
