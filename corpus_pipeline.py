"""Clean raw documents and pack them into training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the input columns.
In every stage, empty input gives empty output. Each text is processed whole, so it must fit in one task.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, when

from riskloom.llm.columns import pack_row, unpack_row
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.language_id import LanguageIdentifier, has_letter
from riskloom.llm.packing import assemble_sequences, pack_pieces
from riskloom.llm.secret_scan import mask_secrets, scan_secrets
from riskloom.llm.shingles import Similarity
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.token_pieces import tokenize_into_pieces
from riskloom.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from riskloom.operators.frames import spread
from riskloom.session import build_session
from riskloom.sources.folders import Location
from riskloom.sources.scratch import Workspace
from riskloom.sources.tables import read_table


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep the documents it identifies confidently.

    Texts that are null, empty, have no letters or tie between two languages are dropped. Duplicate rows are
    kept or dropped together. If no row has a label to train on, every document containing a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.dictionaries:
        return docs.filter(has_letter("text"))
    identified_df = identifier.identify(pack_row(docs, text=col("text")))
    return unpack_row(identified_df.filter(~col("rejected")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, using an 80% Jaccard similarity threshold on five-word shingles.

    Each cluster keeps its first document, ordered by id and then text, and duplicate rows are kept once.
    Rows with a null text, no words or no id never match and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document that contains them.

    Documents that lose every word are dropped, but texts that were already null or empty are kept. Only a
    strictly smaller id takes precedence, so rows that share an id are not deduplicated against each other.
    """
    deduped_df = remove_duplicate_substrings(_pack_text_rows(docs), min_words=50)
    return _unpack_text_rows(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S")),
        changed="n_removed > 0",
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows, even duplicates. Null and empty texts are unchanged."""
    return _unpack_text_rows(
        mask_secrets(scan_secrets(_pack_text_rows(docs))), changed="size(secrets) > 0"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4,096-token sequence.

    A null or empty text produces only an end token, a long text is split into several pieces, and duplicate
    rows are all packed.
    """
    pieces = tokenize_into_pieces(docs, vocabulary_path(WORD_TOKENIZER), by_word=True)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_clear_languages),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`, materializing each intermediate result."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, spread(docs), sf_dir))
        # Packing materializes its pieces, so its result remains valid after the workspace is closed.
        return packing_stage(spark, spread(docs), sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into padded training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    options = parser.parse_args(argv)
    spark = build_session()
    Location(spark, options.output).write_parquet(
        assemble_sequences(run(spark, options.data_dir))
    )


def _pack_text_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a struct so operators cannot overwrite them."""
    packed_df = pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    return packed_df.withColumn("row", col("row").withField("text", lit("")))


def _unpack_text_rows(packed_df: DataFrame, changed: str) -> DataFrame:
    n_chars = when(expr(changed), length("text")).otherwise(col("row.n_chars"))
    return unpack_row(packed_df, text=col("text"), n_chars=n_chars)


if __name__ == "__main__":
    main()
