"""Test toxicity scores against dense cosine similarity and held-out labels. All texts and insults here are synthetic."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.errors import StorageError
from riskloom.llm import jobs
from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.block_max import BlockMaxIndex, SparseRows
from riskloom.llm.term_vectors import VocabularySettings, compute_tfidf_vectors
from riskloom.llm.toxicity import VOTE_SMOOTHING, ToxicityScorer, ToxicitySettings
from riskloom.operators.frames import create_small_df
from tests.helpers import to_pandas, get_executed_plan, table
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)

INSULTS = ("blorg", "snerk", "fnörd", "grue", "zlub", "quag")


def sparse(matrix):
    rows, terms = np.nonzero(matrix)
    counts = SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)), terms, matrix[rows, terms]
    )
    return compute_tfidf_vectors(counts, np.ones(matrix.shape[1]))


def dense_unit_vectors(counts, idf=1.0):
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


def top_k_indices(cosines, k):
    return [
        row
        for row in np.argsort(-cosines.round(9), kind="stable")[:k]
        if cosines[row] > 0
    ]


def make_labels_df(spark, records):
    return create_small_df(spark, records, "doc_id long, toxic int")


def generate_texts(count, toxic_rate=0.25, seed=0):
    """Return two dicts keyed by document ID: the generated texts and whether each contains insults."""
    rng, texts, is_toxic = Random(seed), {}, {}
    for doc_id in range(count):
        is_toxic[doc_id] = rng.random() < toxic_rate
        insults = [
            rng.choice(INSULTS).title() + "!"
            for _ in range(rng.randint(2, 4) * is_toxic[doc_id])
        ]
        texts[doc_id] = " ".join(generate_words(rng, 25, vocabulary=150) + insults)
    return texts, is_toxic


@pytest.fixture(scope="module")
def scorer(spark):
    texts, is_toxic = generate_texts(400)
    return ToxicityScorer.fit(
        make_documents_df(spark, texts.items()),
        make_labels_df(spark, [(n, int(is_toxic[n])) for n in texts]),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(0, 400), st.integers(1, 12), st.integers(1, 40)
)
def test_index_search_matches_brute_force(seed, num_rows, num_terms, k):
    rng = np.random.default_rng(seed)
    indexed, queries = (rng.poisson(0.4, (size, num_terms)) for size in (num_rows, 30))
    result = BlockMaxIndex.build(sparse(indexed), num_terms).search(sparse(queries), k)
    for cosines, neighbor_rows, scores in zip(
        dense_unit_vectors(queries) @ dense_unit_vectors(indexed).T, *result[:2]
    ):
        expected = top_k_indices(cosines, k)
        assert neighbor_rows[scores > 0].tolist() == expected
        np.testing.assert_allclose(
            scores[: len(expected)], cosines[expected], atol=1e-9
        )


def test_index_search_prunes_most_blocks():
    rng = np.random.default_rng(1)
    indexed, queries = (rng.poisson(0.02, (size, 100)) for size in (20_000, 500))
    index = BlockMaxIndex.build(sparse(indexed), 100)
    result = index.search(sparse(queries), 10)
    assert result.opened_blocks < 0.05 * len(queries) * len(index.row_at)
    cosines = dense_unit_vectors(queries) @ dense_unit_vectors(indexed).T
    np.testing.assert_allclose(result.scores, -np.sort(-cosines)[:, :10], atol=1e-9)


@pytest.mark.parametrize(
    "choice",
    [VocabularySettings(), VocabularySettings(min_evidence=0, min_lift=0)],
    ids=["chosen", "all"],
)
def test_votes_and_evidence_match_dense_cosine_similarity(spark, choice):
    texts, is_toxic = generate_texts(500)
    train_ids = np.arange(0, 500, 2)
    docs = make_documents_df(spark, texts.items())
    labels = make_labels_df(spark, [(int(n), int(is_toxic[n])) for n in train_ids])
    fitted = ToxicityScorer.fit(
        docs, labels, ToxicitySettings(neighbors=7, terms=choice)
    )
    term_counts = [Counter(re.findall(r"\w+", text.lower())) for text in texts.values()]
    vocabulary = sorted(
        INSULTS
        if choice.min_lift
        else set().union(*(term_counts[n] for n in train_ids))
    )
    assert (
        sorted(term for term, weight in zip(fitted.vocabulary, fitted.idf) if weight)
        == vocabulary
    )

    counts = np.array(
        [[doc_counts[term] for term in vocabulary] for doc_counts in term_counts]
    )
    vectors = dense_unit_vectors(
        counts, 1 + np.log(501 / (1 + (counts > 0).sum(axis=0)))
    )
    for row in fitted.score(docs, evidence=7).collect():
        cosines = vectors[train_ids] @ vectors[row.doc_id]
        nearest = top_k_indices(cosines, 7)
        assert [(neighbor.doc_id, neighbor.toxic) for neighbor in row.evidence] == [
            (n, is_toxic[n]) for n in train_ids[nearest]
        ]
        assert [neighbor.similarity for neighbor in row.evidence] == pytest.approx(
            list(cosines[nearest])
        )
        vote = sum(cosines[n] for n in nearest if is_toxic[train_ids[n]]) / (
            cosines[nearest].sum() + VOTE_SMOOTHING
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-fitted.slope * vote - fitted.intercept))
        )
        assert sorted(row.terms) == sorted(term_counts[row.doc_id].keys() & vocabulary)


def test_scores_are_calibrated_when_sample_size_is_capped(spark, as_if_large):
    texts, is_toxic = generate_texts(4000)
    rng = Random(1)
    labels = [(n, int(rng.random() < (0.6 if is_toxic[n] else 0.02))) for n in texts]
    docs = make_documents_df(spark, texts.items())
    capped_settings = ToxicitySettings(
        examples_per_label=600, max_postings=1200, terms=VocabularySettings(min_lift=3)
    )
    fitted = ToxicityScorer.fit(docs, make_labels_df(spark, labels), capped_settings)
    assert 1100 < len(fitted.index.weights) <= 1200 and fitted.toxic.mean() == 0.5
    means = (
        to_pandas(fitted.score(docs).select("doc_id", "score"))
        .set_index("doc_id")["score"]
        .groupby(is_toxic)
        .mean()
    )
    assert means[True] == pytest.approx(0.6, abs=0.1) and means[False] == pytest.approx(
        0.02, abs=0.015
    )


def test_fit_deduplicates_examples_and_ignores_invalid_labels(spark, scorer):
    texts, is_toxic = generate_texts(400)
    duplicates = [(1000 + n, texts[0]) for n in range(3000)]
    docs = make_documents_df(
        spark,
        [
            *texts.items(),
            *texts.items(),
            *duplicates,
            (None, "blorg"),
            (-1, "a"),
            (-2, "b"),
        ],
    )
    labels = [(n, int(is_toxic[n])) for n in texts] * 2 + [
        (n, int(is_toxic[0]) ^ (n % 3 == 0)) for n, _ in duplicates
    ]
    labels = make_labels_df(spark, [*labels, (None, 1), (-1, None), (-2, 9), (-3, 1)])
    clashing = ("hash", "label", "fold", "place", "balance")
    docs = with_clashing_columns(docs, *clashing, "toxic")
    labels = with_clashing_columns(labels, *clashing, "text")
    fitted = ToxicityScorer.fit(docs, labels, ToxicitySettings(examples_per_label=400))
    assert (fitted.doc_ids.tolist(), fitted.toxic.tolist()) == (
        list(texts),
        list(is_toxic.values()),
    )
    assert fitted.vocabulary == scorer.vocabulary


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, scorer):
    long_text = "calm words " * 500_000 + "«BLORG», snerk… FNÖRD"
    docs = with_clashing_columns(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text)]),
        "score",
        "verdict",
    )
    scored = scorer.score(docs)
    assert "Exchange" not in get_executed_plan(scored)
    *edge_case_rows, long_row = scored.drop("text").collect()
    assert all(
        (row.vote, row.evidence, row.terms, row.verdict) == (0, [], [], "kept")
        for row in edge_case_rows
    )
    assert all(0 < row.score < 0.05 for row in edge_case_rows)
    assert long_row.score > 0.9 and sorted(long_row.terms) == [
        "blorg",
        "fnörd",
        "snerk",
    ]
    assert scorer.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 0), (1, 0)], 0.25)],
    ids=["none", "one class"],
)
def test_insufficient_labels_fall_back_to_smoothed_prior(spark, labels, score):
    docs = make_documents_df(spark, [(0, None), (1, "blorg"), (2, "snerk")])
    scored = ToxicityScorer.fit(docs, make_labels_df(spark, labels)).score(docs)
    assert to_pandas(scored.select("score"))["score"].tolist() == pytest.approx(
        [score] * 3, abs=1e-6
    )


def test_fit_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        ToxicityScorer.fit(docs, make_labels_df(spark, [(1, 1)])).score(docs).isEmpty()
    )


def test_save_and_load_preserves_scores_and_evidence(spark, scorer, output):
    texts, _ = generate_texts(60, seed=1)
    docs = make_documents_df(spark, enumerate([*texts.values(), *EDGE_CASE_TEXTS]))
    scorer.save(output)
    scored = ToxicityScorer.load(output).score(docs).collect()
    assert scored == scorer.score(docs).collect() and any(
        row.evidence for row in scored
    )


def test_save_and_load_handles_scorer_without_examples(spark, output):
    docs = make_documents_df(spark, [(1, "blorg")])
    ToxicityScorer.fit(docs, make_labels_df(spark, [])).save(output)
    assert ToxicityScorer.load(output).score(docs).first().score == 0.5


def test_load_rejects_scorer_with_missing_examples(scorer, output):
    scorer.save(output / "whole")
    (output / "cut/examples").write_parquet(
        (output / "whole/examples").read_parquet().where("place > 0")
    )
    (output / "cut/scorer.json").write_text((output / "whole/scorer.json").read_text())
    with pytest.raises(StorageError, match="incomplete"):
        ToxicityScorer.load(output / "cut")


def test_job_detects_held_out_toxic_documents_without_label_leakage(
    spark, medium_dir, corpus, tmp_path
):
    result = jobs.held_out_toxicity(spark, medium_dir)
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    scored = to_pandas(result).set_index("doc_id").sort_index()
    labels = table(medium_dir, "labels")
    assert scored["held_out"].tolist() == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in sorted(corpus.index)
    ]
    assert (scored["predicted"] == (scored["score"] >= 0.7)).all()
    flagged_rate = (
        labels.join(scored, on="doc_id")
        .query("held_out")
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert flagged_rate[1] > 0.7 and flagged_rate[0] < 0.02

    corpus.to_parquet(tmp_path / "documents.parquet", index=False)
    labels.assign(
        toxic=labels["toxic"] ^ labels["doc_id"].map(scored["held_out"]).astype("int32")
    ).to_parquet(tmp_path / "labels.parquet")
    rescored = (
        to_pandas(jobs.held_out_toxicity(spark, str(tmp_path)))
        .set_index("doc_id")
        .sort_index()
    )
    np.testing.assert_allclose(rescored["score"], scored["score"], atol=1e-7)
