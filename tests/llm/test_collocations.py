"""Tests for collocation mining against a brute-force reference. All texts defined here are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs, word_ids
from riskloom.llm.collocations import (
    PhraseRules,
    split_cohesion_score,
    mine_collocations,
)
from riskloom.llm.quotient_filter import FilterLayout, NgramKeyCodec, KeyCounts
from riskloom.operators.frames import create_small_df
from riskloom.sources.scratch import Workspace
from tests.helpers import assert_same_rows, duckdb_over
from tests.llm.rows import EDGE_CASE_TEXTS, with_clashing_columns

SCHEMA = "lang string, text string"


def iter_ngrams(words, max_length):
    return (
        words[i : i + size]
        for size in range(1, max_length + 1)
        for i in range(len(words) - size + 1)
    )


def brute_force_collocations(records, rules):
    counts_by_lang, rows = defaultdict(Counter), []
    for lang, text in records:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(words, rules.max_words)
            )
    for lang, counts in counts_by_lang.items():
        n = sum(freq for ngram, freq in counts.items() if len(ngram) == 1)
        candidates = {
            ngram
            for ngram, freq in counts.items()
            if len(ngram) > 1 and freq >= rules.min_count
        }
        subsumed = {
            subgram
            for ngram in candidates
            for subgram in iter_ngrams(ngram, len(ngram) - 1)
            if 100 * counts[ngram] >= rules.absorbed_percent * counts[subgram]
        }
        scored = []
        for ngram in candidates - subsumed:
            splits = [
                (i, counts[ngram[:i]], counts[ngram[i:]]) for i in range(1, len(ngram))
            ]
            score, _, *split_freqs = min(
                (1000 * counts[ngram] * n // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append((-score, -counts[ngram], b" ".join(ngram), split_freqs))
        ranked = enumerate(sorted(scored)[: rules.top], 1)
        rows += [
            (lang, rank, phrase.decode(), -freq, *split_freqs, n, -score)
            for rank, (score, freq, phrase, split_freqs) in ranked
        ]
    return sorted(rows)


def make_corpus():
    rng = Random(1)
    phrases = ["New York", "NEW", "york", "a", "b", "é", "É", "😀", "\uffee"]
    phrases += ["a a a a a a", "one two three four five six"]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "?!", "\u00a0"]

    def generate_text(num_phrases):
        sampled = (
            rng.choice(phrases) if rng.random() < 0.8 else f"w{rng.randrange(400)}"
            for _ in range(num_phrases)
        )
        return "".join(phrase + rng.choice(separators) for phrase in sampled)

    records = [
        (
            rng.choice(["en", "en", "fr", "", "und", None]),
            generate_text(rng.randrange(60)),
        )
        for _ in range(400)
    ]
    records += [
        (lang, text) for text in EDGE_CASE_TEXTS for lang in ("en", None, "odd")
    ] * 6
    return [
        *records,
        *[records[0]] * 200,
        ("en", generate_text(30_000)),
        ("fr", "ha " * 20_000),
    ]


@settings(deadline=None, max_examples=80)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 40), st.integers(1, 12))
def test_merged_filters_preserve_all_ngram_counts(seed, length, id_bits, shard_bits):
    rng = np.random.default_rng(seed)
    layout = FilterLayout(NgramKeyCodec(length, id_bits), shard_bits)
    alphabet = np.append(
        rng.integers(0, 2**id_bits, 3), [0, 2**id_bits - 1]
    ).astype(np.uint64)
    expected, shards = Counter(), defaultdict(list)
    for size in (length, 50, 3000):
        ids, starts = rng.choice(
            alphabet, size, p=[0.8, 0.05, 0.05, 0.05, 0.05]
        ), np.arange(size - length + 1)
        expected.update(tuple(ids[start : start + length].tolist()) for start in starts)
        for shard_filter in layout.filters(
            KeyCounts.of(layout.grams.encode(ids, starts))
        ):
            shards[shard_filter.shard].append(shard_filter)
    merged = [
        KeyCounts.merged(map(layout.contents, filters)) for filters in shards.values()
    ]
    actual = [
        pair
        for keys, counts in merged
        for pair in zip(map(tuple, layout.grams.decode(keys).tolist()), counts)
    ]
    assert sorted(actual) == sorted(expected.items())


def test_keys_with_same_first_limb_are_counted_separately():
    keys = np.array([[7, 7, 7, 7], [2, 1, 2, 1]], np.uint64)
    layout = FilterLayout(NgramKeyCodec(5, 16), shard_bits=2)
    (shard_filter,) = layout.filters(KeyCounts.of(keys))
    merged = KeyCounts.merged([layout.contents(shard_filter)] * 2)
    assert (merged.keys.tolist(), merged.counts.tolist()) == ([[7, 7], [1, 2]], [4, 4])


def test_filters_are_balanced_and_smaller_than_bit_packed_ngrams():
    layout = FilterLayout(NgramKeyCodec(2, 20), shard_bits=3)
    ids = np.arange(100_001, dtype=np.uint32)
    filters = list(
        layout.filters(KeyCounts.of(layout.grams.encode(ids, np.arange(100_000))))
    )
    assert all(12_000 < shard_filter.size < 13_000 for shard_filter in filters)
    assert (
        8 * sum(len(field) for shard_filter in filters for field in shard_filter[2:])
        < 100_000 * 30
    )


@pytest.mark.parametrize(
    "rules",
    [PhraseRules(5), PhraseRules(1, max_words=7, absorbed_percent=60, top=40)],
    ids=repr,
)
def test_collocations_match_brute_force(spark, rules):
    records = make_corpus()
    docs_df = with_clashing_columns(
        create_small_df(spark, records, SCHEMA),
        "word",
        "words",
        "n",
        "a",
        "rank",
        "block",
    )
    assert sorted(
        map(tuple, mine_collocations(docs_df, rules).collect())
    ) == brute_force_collocations(records, rules)


def test_results_unchanged_with_many_shards_shuffle_join_and_saturated_prefilter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.phrase_counts.TASK_GRAMS", 1000)
    monkeypatch.setattr("riskloom.llm.phrase_counts.SIEVE_BITS", 7)
    records, rules = make_corpus(), PhraseRules(3)
    result_df = mine_collocations(
        create_small_df(spark, records, SCHEMA).repartition(5), rules
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_collocations(
        records, rules
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone. alone"] * 3], ids=len)
def test_input_without_phrases_returns_no_rows(spark, texts):
    assert mine_collocations(
        create_small_df(spark, [(None, text) for text in texts], SCHEMA), PhraseRules(2)
    ).isEmpty()


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    counts = [
        (10**15 + 1, 10**15 + 3, 10**16 + 7, 10**17),
        (3 * 10**10, 3 * 10**10, 10**13, 10**13 - 1),
    ]
    scores_df = create_small_df(spark, counts, "a long, l long, r long, n long").select(
        split_cohesion_score("a", "l", "r", "n")
    )
    assert [score for (score,) in scores_df.collect()] == [
        1000 * a * n // (left * right) for a, left, right, n in counts
    ]


def test_top_collocations_matches_reference_sql(spark, medium_dir):
    result_df = jobs.top_collocations(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert not result_df.isEmpty()
    assert_same_rows(
        result_df,
        duckdb_over(medium_dir).sql(jobs.TOP_COLLOCATIONS_SQL).to_arrow_table(),
    )


def test_vocabulary_join_preserves_row_count_regardless_of_word_frequency(
    spark, monkeypatch
):
    row_counts, original_lookup = [], word_ids.lookup

    def lookup_spy(df, *args, **kwargs):
        joined_df = original_lookup(df, *args, **kwargs)
        row_counts.append((df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr(word_ids, "lookup", lookup_spy)
    with Workspace(spark) as workspace:
        docs_df = create_small_df(
            spark, [("en", "a b a b rare. once"), ("fr", "seul")], SCHEMA
        )
        corpus = word_ids.EncodedCorpus.of(docs_df, 2, workspace)
        assert [list(row.ids) for row in corpus.runs.collect()] == [[0, 1, 2, 1, 2]]
    assert row_counts == [(5, 5)]
