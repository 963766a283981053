"""Tests for secret scanning and masking. All keys, tokens and passwords in this file are fake."""

import math
import re
import time
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, size

from riskloom.llm import jobs
from riskloom.llm.secret_scan import (
    CHARACTER_CLASSES,
    mask_secrets,
    peak_entropy,
    scan_secrets,
)
from tests.helpers import get_executed_plan
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    with_clashing_columns,
)

HEX = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Ky6Wm3Hs5Jd"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def shaped_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def find_secret_spans(spark, texts, **scan_options):
    rows = scan_secrets(
        make_documents_df(spark, enumerate(texts)), **scan_options
    ).collect()
    return [[tuple(span)[:3] for span in row.secrets] for row in rows]


def test_pattern_detection_matches_reference_regex_search(spark):
    rng = Random(1)
    parts = [
        "token",
        "API_Key",
        "passwd",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "short",
        "AKIA",
        "ZX81QP",
        HEX[:16],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefghij",
        *("".join(rng.choices(parts, k=120)) for _ in range(300)),
    ]
    assert find_secret_spans(spark, texts, classes=()) == list(map(shaped_spans, texts))
    assert {kind for text in texts for kind, *_ in shaped_spans(text)} == set(PATTERNS)


@pytest.mark.parametrize(
    "character_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_per_window_computation(spark, character_class):
    rng = Random(2)
    window_size = character_class.window
    texts = [
        "".join(rng.choices(character_class.alphabet[: 1 + n], k=window_size + n))
        for n in range(70)
    ]
    actual = (
        make_documents_df(spark, enumerate(texts))
        .select(peak_entropy(col("text"), character_class))
        .collect()
    )
    expected = [
        max(
            entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        for text in texts
    ]
    assert [bits for (bits,) in actual] == pytest.approx(expected, abs=1e-8)


def test_entropy_detects_unknown_key_formats_even_inside_padding(spark):
    texts = [
        f"é {RANDOM_KEY}.",
        "z" * 300 + RANDOM_KEY + "z" * 300,
        HEX[:24].upper(),
        "ab" * 15,
        RANDOM_KEY[:23],
    ]
    expected = [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 628)],
        [("entropy_hex", 0, 24)],
        [],
        [],
    ]
    assert find_secret_spans(spark, texts) == expected


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = ["31415926535897932384626", "quick_brown_fox/JumpsOverLazy"]
    false_positives += [f"sha512-{RANDOM_KEY}", f"EXAMPLE{RANDOM_KEY}"]
    assert not any(find_secret_spans(spark, false_positives))
    assert all(find_secret_spans(spark, false_positives, allow_list=()))
    assert find_secret_spans(
        spark, [f"token={RANDOM_KEY}"], allow_list=[RANDOM_KEY]
    ) == [[("assign", 0, 34)]]


def test_allow_list_applies_per_path_segment(spark):
    texts = [
        f"/examples/{RANDOM_KEY}",
        f"/{RANDOM_KEY}/placeholder",
        f"/docs/{RANDOM_KEY}example/x",
    ]
    assert find_secret_spans(spark, texts) == [
        [("entropy_base64", 0, 38)],
        [("entropy_base64", 0, 41)],
        [],
    ]


def test_masking_long_text_has_bounded_overhead_relative_to_scanning(spark):
    text = f"{'wörd😀' * 50} secret: abcdefgh\n" * 8_000
    scanned_df = scan_secrets(make_documents_df(spark, [(1, text)]).repartition(1))
    start_time = time.perf_counter()
    scanned_df.select(size("secrets")).collect()
    scan_seconds = time.perf_counter() - start_time
    assert mask_secrets(scanned_df).select("text").collect() == [
        (text.replace("abcdefgh", "[SECRET]"),)
    ]
    assert time.perf_counter() - start_time < 8 * scan_seconds


def test_masking_replaces_only_secrets(spark):
    expected_by_input = {
        f'😀 token = "{HEX}" end': '😀 token = "[SECRET]" end',
        f"{HEX}\n{RANDOM_KEY}": "[SECRET]\n[SECRET]",
        f"password: x.{HEX}.{HEX}.y z": "password: [SECRET] z",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = with_clashing_columns(
        make_documents_df(spark, ((None, text) for text in expected_by_input)),
        "secrets",
    )
    masked_df = mask_secrets(scan_secrets(docs))
    assert [row.text for row in masked_df.collect()] == list(expected_by_input.values())
    assert scan_secrets(masked_df).filter("size(secrets) > 0").isEmpty()
    assert mask_secrets(scan_secrets(docs.limit(0))).collect() == []


def test_detects_all_secrets_in_long_text(spark):
    text = f"{'word ' * 50}secret: abcdefgh\n" * 5_000
    assert find_secret_spans(spark, [text]) == [shaped_spans(text)]


def test_secret_report_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_dir, corpus
):
    report = jobs.secret_report(spark, medium_dir)
    assert_no_python_udfs(report)
    assert "Exchange" not in get_executed_plan(report)
    rows = report.collect()
    assert len(rows) == len(corpus)
    assert any(row.spans for row in rows)
    for row in rows:
        spans = shaped_spans(corpus["text"][row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
