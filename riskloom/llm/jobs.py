"""Predefined jobs that run on the tables in a data directory.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding, label).
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    sha2,
    size,
    spark_partition_id,
    struct,
    transform,
    try_sum,
)

from riskloom.llm.collocations import mine_collocations
from riskloom.llm.columns import split_words
from riskloom.llm.jaccard_join import find_near_duplicate_groups
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.packing import pack_pieces
from riskloom.llm.piece_encoding import decode_pieces, encode_pieces
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.quality import evaluate_quality
from riskloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from riskloom.llm.shingles import Similarity
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.token_pieces import tokenize_into_pieces
from riskloom.llm.toxicity import ToxicityScorer
from riskloom.llm.vector_codes import VectorCodec
from riskloom.llm.vocabularies import PIECE_MODEL, WORD_TOKENIZER, vocabulary_path
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table

# DuckDB reference queries that the tests use to verify the results of three jobs.
REPEATED_PASSAGES_SQL = (
    files(__package__) / "sql" / "repeated_passages.sql"
).read_text(encoding="utf-8")
NEAR_COPY_GROUPS_SQL = (files(__package__) / "sql" / "near_copy_groups.sql").read_text(
    encoding="utf-8"
)
TOP_COLLOCATIONS_SQL = (files(__package__) / "sql" / "top_collocations.sql").read_text(
    encoding="utf-8"
)

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7


def dropout_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that its token ids decode to the original text."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL, tokenizer_dir))
    decoded = decode_pieces(
        encode_pieces(_read_documents(spark, data_dir), model, dropout=0.1), model
    )
    return decoded.select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's checksum instead of its token ids."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir),
        vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        by_word=True,
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and report word counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_words=50
    ).withColumn("kept", split_words("text"))
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document using fixed thresholds and its distance from its language and source group."""
    results = evaluate_quality(_read_documents(spark, data_dir))
    detail_cols = ("distance", "n_lines", "n_capitals")
    return results.select(*results.drop(*detail_cols).columns, *detail_cols)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 90% Jaccard similarity threshold on three-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), Similarity(words=3, percent=90)
    )


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict the language of all documents."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    identifier = LanguageIdentifier.fit(docs.filter(~col("held_out")))
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to four bytes, and report its error and the total error for its label."""
    vectors = _read_and_repartition(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codec = VectorCodec.fit(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = materialize(
        codec.encode(vectors).select(
            "vec_id", "code", "error", struct("label").alias("group")
        )
    )
    totals = encoded.groupBy("group").agg(
        try_sum("error").alias("label_error"), count("*").alias("vectors")
    )
    return lookup(encoded, materialize(totals), ["group"], counted_in="vectors").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codec.digest()).alias("codebooks_sha256"),
    )


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity scorer on two thirds of the labels, and return each document's score and contributing terms."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    scorer = ToxicityScorer.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return scorer.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's 2,000 most cohesive phrases of two to five words that occur at least 100 times."""
    return mine_collocations(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_and_repartition(spark, data_dir, "documents")


def _read_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning only if it has too few files and row groups for the scan to use all cores."""
    rows = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(rows.inputFiles()) >= parallelism
        or rows.select(spark_partition_id()).distinct().count() >= parallelism
    ):
        return rows
    return rows.repartition(parallelism)
