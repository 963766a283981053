import re
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.bloom import estimate_filter_bytes
from riskloom.llm.sparse_join import BITS_PER_KEY
from riskloom.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from riskloom.operators.frames import create_small_df
from riskloom.sources.scratch import materialize_as_parquet
from tests.llm.rows import with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Fake credential used only for testing.
SECRET = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'


@pytest.fixture(scope="module")
def texts(corpus):
    """Return 40 clean documents alternating between English and German, plus one case per cleaning rule."""
    rng = Random(1)
    vocabularies = [
        re.findall(r"\w+", " ".join(corpus["text"][corpus["lang"] == lang][:30]))
        for lang in ("en", "de")
    ]
    vocabularies = [
        [word for word in words if word.isalpha()] for words in vocabularies
    ]
    clean_docs = [rng.choices(vocabularies[doc_id % 2], k=200) for doc_id in range(46)]
    return dict(enumerate(map(" ".join, clean_docs[:40]))) | {
        100: None,
        102: "12345 ---",
        104: " ".join(clean_docs[0]),
        106: " ".join([*clean_docs[2][:-1], "changed"]),
        108: " ".join([*clean_docs[40], "|", *clean_docs[4][50:110]]),
        110: " ".join(clean_docs[6][:70]),
        112: " ".join([*clean_docs[42], SECRET]),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    records = [
        (doc_id, text, ("en", "de")[doc_id % 2], None, text and len(text))
        for doc_id, text in texts.items()
    ]
    return create_small_df(spark, [*records, records[1]], SCHEMA)


def test_each_cleaning_stage_affects_only_expected_documents(spark, docs, texts):
    docs = with_clashing_columns(
        docs, "score", "rejected", "secrets", "n_removed", "guess"
    )
    *cleaning_stages, _ = corpus_pipeline.STAGES
    expected_changes = [
        ({100, 102}, {}),
        ({104, 106}, {}),
        ({110}, {108: texts[108].partition("|")[0] + "| "}),
        (set(), {112: texts[112].replace(SECRET, 'token = "[SECRET]"')}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        cleaning_stages, expected_changes, strict=True
    ):
        result_df = materialize_as_parquet(stage(spark, docs, ""))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        rows = result_df.collect()
        assert result_df.dtypes == docs.dtypes
        assert {row.doc_id: row.text for row in rows} == texts
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"kept"} for row in rows
        )
        docs = result_df
    assert len(rows) == len(texts)


def test_deduplication_is_unchanged_when_only_bloom_filters_can_be_broadcast(
    spark, docs, texts, monkeypatch
):
    monkeypatch.setattr(
        "riskloom.operators.joins.BROADCAST_BYTES",
        estimate_filter_bytes(1, BITS_PER_KEY),
    )
    deduplicated_df = materialize_as_parquet(
        corpus_pipeline.keep_one_per_group(spark, docs, "")
    )
    rows = (
        corpus_pipeline.cut_repeated_passages(spark, deduplicated_df, "")
        .select("doc_id", "text")
        .collect()
    )
    retained_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (104, 106, 110)
    }
    assert sorted(rows) == sorted(
        (retained_texts | {108: texts[108].partition("|")[0] + "| "}).items()
    )


def test_pipeline_packs_all_retained_documents(spark, docs, texts, tmp_path, output):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), output.path])
    sequences = output.read_parquet().collect()
    tokens_by_doc = {
        piece.doc_id: sequence.input_ids[piece.offset : piece.offset + piece.length]
        for sequence in sequences
        for piece in sequence.pieces
    }
    assert sorted(tokens_by_doc) == [*range(40), 108, 112]
    assert len(sequences) == -(-sum(map(len, tokens_by_doc.values())) // 4096)
    assert tokens_by_doc[7] == [
        *Tokenizer.from_file(str(vocabulary_path(WORD_TOKENIZER))).encode(texts[7]).ids,
        2,
    ]


@pytest.mark.parametrize(
    "records",
    [[], [(None, None, None, None, None), (1, "", None, None, None)]],
    ids=len,
)
def test_all_stages_handle_empty_input_and_null_rows(spark, records):
    counts = [
        stage(spark, create_small_df(spark, records, SCHEMA), "").count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(records)] * 4]


def test_language_filter_without_labels_keeps_all_documents_with_letters(
    spark, docs, texts
):
    filtered_df = corpus_pipeline.keep_clear_languages(
        spark, docs.withColumn("lang", docs.source), ""
    )
    assert {row.doc_id for row in filtered_df.collect()} == texts.keys() - {100, 102}


def test_long_clean_document_passes_all_stages_intact(spark, texts):
    text = " ".join(Random(2).choices(texts[0].split(), k=150_000))
    docs = create_small_df(spark, [(1, text, "en", None, len(text))], SCHEMA)
    docs = with_clashing_columns(
        docs, "ids", "length", "offset", "sequence_id", "hash", "place"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert [row.text for row in docs.collect()] == [text]
        docs = materialize_as_parquet(stage(spark, docs, ""))
    tokens = Tokenizer.from_file(str(vocabulary_path(WORD_TOKENIZER))).encode(
        text, add_special_tokens=False
    )
    assert docs.groupBy().sum("length").first()[0] == len(tokens) + 1
