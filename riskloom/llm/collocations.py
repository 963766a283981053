"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from riskloom.errors import InputError
from riskloom.llm.columns import UNDETERMINED
from riskloom.llm.phrase_counts import count_frequent_ngrams
from riskloom.llm.word_ids import EncodedCorpus
from riskloom.operators.joins import lookup, measure
from riskloom.operators.ordering import with_row_index
from riskloom.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds that control which phrases are reported.

    Attributes:
        min_count: Minimum frequency of a candidate phrase of 2 to `max_words` words.
        absorbed_percent: Drop a candidate if a longer one containing it covers at least this share of its count.
        top: Maximum number of phrases returned per language.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    top: int = 2000

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise InputError("Phrases need at least two words and one occurrence")


def mine_collocations(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return the most cohesive phrases per language, using exact counts over the full `text` of every row.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span any of
    `.,;:!?` or a line break. A phrase that occurs `a` times among the `n` words of its `lang` is split in two
    at each word boundary. With left and right counts `l` and `r`, a split scores exactly floor(1000 a n / (l r)).
    The phrase's `score` comes from its lowest-scoring split, the first on ties. `rank` starts at 1 and is
    ordered by descending score, then descending count, then the bytes of `phrase`.

    Null text is treated as empty and null language as `und`. Overlapping occurrences and duplicate rows count.
    Other columns are ignored, and empty input produces no rows. Each text must fit in a single task.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"), "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        corpus = EncodedCorpus.of(texts, rules.min_count, workspace)
        ngrams = count_frequent_ngrams(
            corpus, rules.min_count, rules.max_words, workspace
        )
        counts = workspace.store(_decode_ngrams(ngrams, corpus.vocabulary))
        candidates = _drop_subsumed_phrases(
            counts.filter(size("words") > 1), rules.absorbed_percent, workspace
        )
        scored = _compute_min_split_scores(
            lookup(candidates, corpus.totals, ["lang"]), counts
        )
        sort_key = struct(
            (-col("score")).alias("score"), (-col("a")).alias("a"), "phrase"
        )
        ranked = with_row_index(scored, ["lang"], sort_key, "place").filter(
            col("place") < rules.top
        )
        rank = (col("place") + 1).alias("rank")
        return materialize(
            ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score")
        )


def _decode_ngrams(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return `lang`, `words` and `count` for the frequent n-grams and unigrams."""
    exploded = ngrams.select(
        "ids", "count", posexplode("ids").alias("place", "word_id")
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"].alias(
        "words"
    )
    phrases = (
        lookup(exploded, vocabulary.drop("count"), ["word_id"])
        .groupBy("lang", "ids", "count")
        .agg(ordered_words)
    )
    return phrases.drop("ids").unionByName(
        vocabulary.select("lang", "count", array("word").alias("words"))
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Drop subsumed phrases. Counts never increase with length, so checking one-word extensions is enough."""
    subphrases = array(
        *(F.slice("words", start, size("words") - 1) for start in (1, 2))
    )
    exploded = candidates.filter(size("words") > 2).select(
        "lang", explode(subphrases).alias("words"), "count"
    )
    extension_counts = workspace.store(
        exploded.groupBy("lang", "words").agg(F.max("count").alias("longer"))
    )
    joined = lookup(candidates, extension_counts, ["lang", "words"], "left")
    not_subsumed = isnull("longer") | (100 * col("longer") < percent * col("count"))
    return joined.filter(not_subsumed).select("lang", "words", col("count").alias("a"))


def _compute_min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. Both sides of a frequent phrase are frequent, so `counts` has them."""
    split_pos = col("cut")
    counts_bytes = measure(counts)
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    for name, side in (
        ("l", F.slice("words", 1, split_pos)),
        ("r", F.slice("words", split_pos + 1, size("words"))),
    ):
        side_counts = counts.select(
            "lang", col("words").alias("side"), col("count").alias(name)
        )
        splits = lookup(
            splits.withColumn("side", side),
            side_counts,
            ["lang", "side"],
            table_bytes=counts_bytes,
        ).drop("side")
    min_split = F.min(
        struct(split_cohesion_score("a", "l", "r", "n").alias("score"), "cut", "l", "r")
    ).alias("weakest")
    phrases = splits.groupBy(
        "lang", array_join("words", " ").alias("phrase"), "a", "n"
    ).agg(min_split)
    return phrases.select("lang", "phrase", "a", "n", "weakest.*")


def split_cohesion_score(joint: str, left: str, right: str, total: str) -> Column:
    """Compute floor(1000 * joint * total / (left * right)) from count columns, exact up to 10 ** 17 words."""
    joint, left, right, total = (
        col(name).cast("decimal(19, 0)") for name in (joint, left, right, total)
    )
    return call_function("div", 1000 * joint * total, left * right)
