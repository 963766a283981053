import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm.feature_digest import (
    CLASSES,
    FILTER_BYTES,
    ByteWindows,
    compute_entropy_classes,
    likeness,
)
from riskloom.llm.fingerprints import Fingerprinter, fingerprint_similarity
from riskloom.llm.hashing import mix64
from riskloom.sources.tables import read_table
from tests.llm.rows import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

EDGE_CASE_BYTES = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [
    b"x" * size for size in (31, 32, 33, 500)
]


@pytest.fixture(scope="module")
def class_ranks(spark, medium_dir):
    return np.array(
        Fingerprinter.fit(read_table(spark, medium_dir, "documents")).class_ranks
    )


def sliding_windows(text):
    padded = text and text.ljust(32, b"\0")
    return [padded[start : start + 32] for start in range(len(padded) - 31)]


def class_of(window):
    return sum(
        round(8 * count * math.log2(count)) for count in Counter(window).values()
    )


def reference_digest(text, class_ranks):
    windows = sliding_windows(text)
    ranks = [
        (class_ranks[class_of(window)], start) for start, window in enumerate(windows)
    ]
    votes = Counter(
        min(ranks[max(offset, 0) : offset + 32])[1]
        for offset in range(-31, len(ranks))
        if ranks
    )
    features = [windows[start] for start in sorted(votes) if votes[start] >= 8]
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for index, feature in enumerate(features):
        feature_hash = np.zeros(1, np.uint64)
        for chunk in np.frombuffer(feature, "<u8"):
            feature_hash = mix64(feature_hash + chunk + 1)
        bloom_filters[
            index // 160, [int(feature_hash[0]) >> 11 * n & 2047 for n in range(5)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


def test_rolling_entropy_classes_match_per_window_computation():
    rng = Random(1)
    data = b"".join(
        bytes(rng.choices(range(alphabet_size), k=100))
        for alphabet_size in (1, 2, 256, 7, 30)
    )
    assert compute_entropy_classes(np.frombuffer(data, np.uint8)).tolist() == list(
        map(class_of, sliding_windows(data))
    )


@pytest.mark.parametrize("block_bytes", [50, 2**16])
def test_batched_digests_match_reference(corpus, class_ranks, monkeypatch, block_bytes):
    monkeypatch.setattr("riskloom.llm.feature_digest._BLOCK_BYTES", block_bytes)
    texts = [text.encode() for text in corpus["text"][:10]] + EDGE_CASE_BYTES
    digests = ByteWindows(texts).digests(class_ranks)
    assert digests == [reference_digest(text, class_ranks) for text in texts]
    assert max(map(len, digests)) > FILTER_BYTES


def test_entropy_classes_are_ranked_by_corpus_frequency(spark, corpus):
    texts = [*corpus["text"][:20], *EDGE_CASE_TEXTS]
    counts = Counter(
        class_of(window)
        for text in texts
        for window in sliding_windows((text or "").encode())
    )
    ranks = Fingerprinter.fit(make_documents_df(spark, enumerate(texts))).class_ranks
    assert list(np.argsort(ranks)) == sorted(range(CLASSES), key=counts.__getitem__)


def test_similarity_tracks_overlap_and_tolerates_shifts(corpus, class_ranks):
    text, replacement = (corpus["text"][doc_id].encode()[:5000] for doc_id in (8, 9))
    variants = [
        text[:prefix_length] + replacement[prefix_length:]
        for prefix_length in (5000, 4000, 2500, 1000, 0)
    ]
    original, shifted, *digests = ByteWindows(
        [text, b"A new opening. " + text, *variants]
    ).digests(class_ranks)
    scores = [likeness(original, digest) for digest in digests]
    assert scores == pytest.approx([1, 0.8, 0.5, 0.2, 0], abs=0.08)
    assert scores == pytest.approx([likeness(digest, original) for digest in digests])
    assert likeness(original, shifted) > 0.95


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, Random(2).randbytes(1_000_000).hex()]
    docs = with_clashing_columns(
        make_documents_df(spark, ((None, text) for text in texts)), "fingerprint"
    )
    df = Fingerprinter.fit(docs).add_fingerprint(docs)
    null_col = lit(None).cast("binary")
    scores_df = df.select(
        "fingerprint",
        *(
            fingerprint_similarity("fingerprint", col)
            for col in ("fingerprint", null_col)
        ),
    )
    fingerprints, self_similarities, null_similarities = zip(*scores_df.collect())
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) : -1]
    )
    assert set(self_similarities) == {1.0}
    assert list(null_similarities) == [float(not text) for text in texts]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_yields_empty_fingerprints(spark, texts):
    docs = make_documents_df(spark, enumerate(texts))
    assert [
        row.fingerprint
        for row in Fingerprinter.fit(docs).add_fingerprint(docs).collect()
    ] == [b""] * len(texts)


def test_similarity_matches_set_based_reference(spark, corpus, class_ranks):
    def to_bitsets(text):
        bits = np.unpackbits(
            np.frombuffer(reference_digest(text.encode(), class_ranks), np.uint8)
        )
        return [set(np.flatnonzero(row)) for row in bits.reshape(-1, 2048)]

    def chance_adjusted_overlap(query, targets):
        return max(
            0,
            *(
                (len(query & bits) - len(query) * len(bits) / 2048)
                / (1 - len(bits) / 2048)
                for bits in targets
            ),
        )

    def reference_similarity(a, b):
        overlaps = [
            chance_adjusted_overlap(query, targets)
            for queries, targets in ((a, b), (b, a))
            for query in queries
        ]
        return min(sum(overlaps) / sum(map(len, a + b)), 1)

    texts = list(corpus["text"][corpus["n_chars"].between(2_000, 12_000)][:4])
    pairs = [
        (text, other)
        for text in texts[1:]
        for other in (texts[0], text[:1_500] + texts[0])
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    for column in pairs_df.columns:
        pairs_df = Fingerprinter(class_ranks.tolist()).add_fingerprint(
            pairs_df, column, f"of_{column}"
        )
    actual = [
        score
        for (score,) in pairs_df.select(
            fingerprint_similarity("of_text", "of_other")
        ).collect()
    ]
    assert actual == pytest.approx(
        [reference_similarity(*map(to_bitsets, pair)) for pair in pairs]
    )
