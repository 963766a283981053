"""Detect and mask credentials using regex patterns and entropy. Uses only built-in functions and no shuffle."""

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    col,
    concat,
    element_at,
    exists,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.llm.columns import let, null_to_empty, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule: a match is a secret if `group`, which must end the match, has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from `alphabet`.

    A run is a secret if any substring of length `window` has at least `min_bits` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Common high-entropy false positives: numbers, UUIDs, integrity hashes, paths and
# identifiers made of words, sequential characters, and placeholders.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-.*",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|xxxxxx",
)

# Fixed-point scale for sums of c * log2(c), which avoids floating-point drift on long runs.
_UNITS_PER_BIT = 2**32

# Indexing into a string scans it from the start, so masking first splits the text into chunks of this many characters.
_CHUNK_SIZE = 128


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column with the spans detected in `text`, sorted by start and then by rule order.

    A span has `kind`, `start`, `end` (zero-based code point offsets, end exclusive) and `value_start`, where
    the secret value begins. Spans of the same kind never overlap; spans of different kinds may. The
    allow list suppresses entropy findings only: a match excludes the slash-delimited segments of a run
    that it overlaps. Null and empty texts have no spans, and each row is scanned independently. Empty
    input produces empty output, and each text must fit in a single task.
    """
    text = null_to_empty("text")
    span_arrays = [_find_pattern_spans(text, rule) for rule in patterns]
    span_arrays += [
        _find_entropy_spans(text, character_class, allow_list)
        for character_class in classes
    ]
    # The sort is stable, so spans with the same start stay in rule order.
    return docs.withColumn(
        "secrets",
        array_sort(concat(*span_arrays), lambda left, right: left.start - right.start),
    )


def mask_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping spans. Texts without secrets are unchanged."""
    text = col("text")

    def replace_spans(spans: Column, chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            chunk_text = array_join(
                transform(sequence(first, last), lambda index: get(chunks, index)), ""
            )
            return chunk_text.substr(start % _CHUNK_SIZE + 1, end - start)

        def build_masked_text(max_ends: Column) -> Column:
            def mask_span(span: Column, i: Column) -> Column:
                prev_end = when(i > 0, max_ends[i - 1]).otherwise(0)
                return when(
                    (i == 0) | (span.start > prev_end),
                    concat(slice_text(prev_end, span.start), lit(mask)),
                )

            suffix = slice_text(element_at(max_ends, -1), length(text))
            return concat(array_join(transform(spans, mask_span), ""), suffix)

        return let(prefix_scan(spans["end"], greatest), build_masked_text)

    def chunk_and_mask(spans: Column) -> Column:
        return let(
            regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
            lambda chunks: replace_spans(spans, chunks),
        )

    value_spans = transform(
        "secrets",
        lambda span: struct(span.value_start.alias("start"), span.end.alias("end")),
    )
    masked = when(size("secrets") > 0, let(sort_array(value_spans), chunk_and_mask))
    return scanned.withColumn("text", masked.otherwise(text))


def peak_entropy(
    candidate: Column,
    character_class: CharacterClass,
    early_stop_bits: float = math.inf,
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over the sliding windows of `candidate`.

    `candidate` must be a run of the character class at least one window long. A single pass maintains the
    window's character counts and their sum of c * log2(c), updating both for the incoming and outgoing
    characters. Updates stop at the first window that reaches `early_stop_bits`.
    """
    alphabet = character_class.alphabet
    window = character_class.window
    weights = [
        round(count * math.log2(max(count, 1)) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = array(*(lit(curr - prev).cast("long") for prev, curr in pairwise(weights)))

    def build_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("lowest")
        )

    def to_entropy(weight: Column) -> Column:
        return (weights[window] - weight) / (window * _UNITS_PER_BIT)

    def find_min_weight(codes: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = codes[i]
            outgoing = when(i >= window, codes[i - window]).otherwise(-1)
            decrement = when(outgoing >= 0, deltas[acc.counts[outgoing] - 1]).otherwise(
                0
            )
            weight = acc.weight + when(
                incoming != outgoing, deltas[acc.counts[incoming]] - decrement
            ).otherwise(0)
            counts = transform(
                acc.counts,
                lambda count, code: count
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            next_state = build_state(
                counts, weight, when(i >= window - 1, least(acc.lowest, weight))
            )
            return when(to_entropy(acc.lowest) >= early_stop_bits, acc).otherwise(
                next_state
            )

        initial = build_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("long"),
            lit(None).cast("long"),
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial, slide_window
        ).lowest

    codes = transform(
        split(candidate, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return to_entropy(let(codes, find_min_weight))


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def to_span(match: Column) -> Column:
        return _build_span(
            rule.kind,
            match,
            match.end - length(regexp_extract(match.text, rule.pattern, rule.group)),
        )

    spans = transform(_find_matches(text, rule.pattern), to_span)
    return F.filter(spans, lambda span: span.end - span.value_start >= rule.min_length)


def _find_entropy_spans(
    text: Column, character_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def has_high_entropy(candidate: Column) -> Column:
        min_bits = character_class.min_bits
        return (length(candidate) >= character_class.window) & (
            peak_entropy(candidate, character_class, min_bits) >= min_bits
        )

    def is_secret(match: Column) -> Column:
        return exists(
            _remove_allowlisted_parts(match.text, allow_list), has_high_entropy
        )

    runs = _find_matches(
        text,
        f"{_to_regex_class(character_class.alphabet)}{{{character_class.window},}}",
    )
    return transform(
        F.filter(runs, is_secret),
        lambda match: _build_span(character_class.kind, match, match.start),
    )


def _remove_allowlisted_parts(run: Column, allow_list: Sequence[str]) -> Column:
    """Remove the slash-delimited segments that overlap an allow list match and return the remaining substrings."""
    if not allow_list:
        return array(run)
    marked = regexp_replace(
        run, "|".join(f"(?:{pattern})" for pattern in allow_list), "\n"
    )
    parts = transform(
        split(marked, "/"), lambda part: when(part.contains("\n"), "\n").otherwise(part)
    )
    return split(array_join(parts, "/"), "\n")


def _to_regex_class(alphabet: str) -> str:
    return f"[{re.escape(alphabet)}]"


def _build_span(kind: str, match: Column, value_start: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        value_start.alias("value_start"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `text`, `start` and `end` of the leftmost non-overlapping matches.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_match(match: Column, end: Column) -> Column:
        return struct(
            match.alias("text"), (end - length(match)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_match)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
