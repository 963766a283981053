import re
from zlib import crc32

import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from riskloom.errors import InputError
from riskloom.llm import jobs
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.operators.frames import create_small_df
from riskloom.sources.tables import read_table
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.rows import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

SENTENCES = {
    "en": "the children walked through their garden while another morning brought heavy weather",
    "de": "während die kinder durch ihren garten liefen brachte der nächste morgen schlechtes wetter",
    "ja": "子供たちが庭を歩いている間に次の朝は悪い天気になりました",
}


def make_labelled_df(spark, records):
    return create_small_df(spark, records, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_records = [(None, "no label"), ("xx", None), ("xx", "123 €")]
    train_df = make_labelled_df(spark, [*SENTENCES.items(), *invalid_records])
    return LanguageIdentifier.fit(with_clashing_columns(train_df, "docs", "word"))


def predict_languages(spark, identifier, texts):
    docs = with_clashing_columns(
        make_documents_df(spark, ((None, text) for text in texts)), "guess", "score"
    )
    return [
        (row.lang_pred, row.rejected) for row in identifier.identify(docs).collect()
    ]


def test_rejects_only_low_confidence_predictions(spark, identifier):
    texts = [
        "THE CHILDREN walked, through their garden!",
        "der nächste Morgen",
        "次の朝は悪い天気",
        "zzz qqq",
    ]
    assert list(identifier.dictionaries) == ["de", "en", "ja"]
    assert predict_languages(spark, identifier, texts) == [
        ("en", False),
        ("de", False),
        ("ja", False),
        ("de", True),
    ]


def test_prediction_uses_full_text_of_long_document(spark, identifier):
    text = f"{SENTENCES['de']} " * 1_000 + f"{SENTENCES['en']} " * 20_000
    assert predict_languages(spark, identifier, [text]) == [("en", False)]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    undetermined = [
        prediction == ("und", True)
        for prediction in predict_languages(spark, identifier, EDGE_CASE_TEXTS)
    ]
    assert undetermined == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_handles_single_language_and_empty_training_sets(spark):
    texts = [SENTENCES["en"], SENTENCES["ja"]]
    en_model, empty_model = (
        LanguageIdentifier.fit(make_labelled_df(spark, records))
        for records in ([("en", texts[0])], [])
    )
    assert predict_languages(spark, en_model, texts) == [("en", False), ("en", True)]
    assert predict_languages(spark, empty_model, texts) == [("und", True)] * 2
    assert predict_languages(spark, en_model, []) == []


def test_fit_is_invariant_to_duplicates_and_partitioning(spark, identifier):
    train_df = make_labelled_df(
        spark, [*SENTENCES.items(), *[("en", SENTENCES["en"])] * 50]
    ).repartition(5)
    assert LanguageIdentifier.fit(train_df) == identifier


def test_null_non_alphabetic_and_duplicate_rows_do_not_skew_sampling(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("lang", "text")
    duplicate = (
        docs.where("lang = 'de' AND text RLIKE '[a-z]'")
        .orderBy(length("text"))
        .first()
        .text
    )
    noise_df = spark.range(1_000_000).select(
        lit("de"), lit([None, "404", duplicate])[(col("id") % 3).cast("int")]
    )
    assert LanguageIdentifier.fit(
        docs.union(noise_df), sample_docs=10
    ) == LanguageIdentifier.fit(docs, sample_docs=10)


def test_predictions_and_scores_match_direct_compression(spark, identifier):
    def compressed_size(text, content):
        options = {
            "min_match": 4,
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
            "write_content_size": False,
        }
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=2048, dict_size=len(content), **options
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        normalized = " ".join(["", *re.findall(r"\w+", text.lower()), ""])
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            ).compress(normalized.encode())
        )

    texts = [
        f"{SENTENCES['en'][:offset]}, {SENTENCES['de'][offset:].title()}!"
        for offset in range(0, 90, 6)
    ]
    for row in identifier.identify(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        sizes = (
            (compressed_size(row.text, content), lang)
            for lang, content in identifier.dictionaries.items()
        )
        (best_size, lang), (second_best_size, _), _ = sorted(sizes)
        assert (row.lang_pred, row.score) == (lang, 1 - best_size / second_best_size)


def test_fit_rejects_high_cardinality_labels(spark):
    with pytest.raises(InputError, match="more than 1024"):
        LanguageIdentifier.fit(
            spark.range(2000).selectExpr("id AS lang", "'text' AS text")
        )


def test_held_out_accuracy(spark, medium_dir, corpus):
    predictions = to_pandas(jobs.held_out_languages(spark, medium_dir)).merge(corpus)
    assert list(predictions["held_out"]) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions["doc_id"]
    ]
    assert predictions["score"].between(0, 1).all()
    assert predictions.query("held_out").eval("lang_pred == lang").mean() > 0.93
    assert predictions.query("n_chars > 300")["rejected"].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    relabelled = when(F.crc32(col("doc_id").cast("string")) % 5 == 0, "xx").otherwise(
        col("lang")
    )
    docs = read_table(spark, small_dir, "documents").withColumns(
        {"lang": relabelled, "source": lit("other")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        *(
            jobs.held_out_languages(spark, data_dir)
            for data_dir in (small_dir, str(tmp_path))
        )
    )
