"""Test that catalogs and models too large for memory give the same results when processed in batches."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, exp, expr

from riskloom.errors import StorageError
from riskloom.models.bundle import ModelBundle
from riskloom.models.catalog import load_models, load_preprocessors, filter_by_family
from riskloom.models.export import export_model
from riskloom.models.families import GRADIENT_BOOSTING, RANDOM_FOREST
from riskloom.models.linear import LinearModel
from riskloom.models.staged_loss import staged_loss
from riskloom.operators.encoding import TextEncoder, Vocabulary
from riskloom.operators.frames import create_small_df
from riskloom.operators.labels import filter_labelled
from riskloom.operators.preprocessing import NUMERIC, Feature, Preprocessor
from riskloom.sources.tables import read_table
from tests.helpers import assert_same_rows, get_executed_plan, table


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the column names and stringified length of every result collected to the driver."""
    calls, dataframe_cls = [], type(spark.range(0))
    for name in ("collect", "toArrow"):

        def record_action(df, action=getattr(dataframe_cls, name)):
            result = action(df)
            calls.append(
                (
                    df.columns,
                    len(
                        str(result if isinstance(result, list) else result.to_pylist())
                    ),
                )
            )
            return result

        monkeypatch.setattr(dataframe_cls, name, record_action)
    return calls


@pytest.mark.parametrize("load", [load_models, load_preprocessors])
@pytest.mark.parametrize(("per_wave", "sizes"), [(1, [1, 1, 1]), (2, [2, 1]), (3, [3])])
def test_batches_contain_each_model_once_and_are_reiterable(
    spark, small_dir, monkeypatch, load, per_wave, sizes
):
    monkeypatch.setattr("riskloom.models.catalog.MODELS_PER_WAVE", per_wave)
    batches = load(spark, small_dir)
    assert list(map(len, batches)) == sizes
    assert [model_id for batch in batches for model_id in batch] == sorted(
        table(small_dir, "stored_models")["model_id"]
    )


def test_staged_loss_on_sharded_booster_does_not_collect_nodes(
    spark, small_dir, monkeypatch, collected
):
    ((model,),) = (
        batch.values()
        for batch in filter_by_family(load_models(spark, small_dir), GRADIENT_BOOSTING)
    )
    features_df = model.preprocessor.transform(
        filter_labelled(read_table(spark, small_dir, "core_visits"))
    )
    expected = staged_loss(model.classifier, features_df).toArrow()
    collected.clear()
    monkeypatch.setattr("riskloom.models.trees.MAX_BROADCAST_NODES", 500)
    monkeypatch.setattr("riskloom.models.trees.BLOCK_ROWS", 300)
    nodes_with_id_gaps = model.classifier.nodes.withColumn(
        "tree_no", col("tree_no") * col("tree_no") + 3
    )
    booster = replace(model.classifier, nodes=nodes_with_id_gaps)
    assert booster.share_count >= 5
    assert_same_rows(staged_loss(booster, features_df), expected)
    assert staged_loss(booster, features_df.limit(0)).isEmpty()
    assert not any("node_no" in columns for columns, _ in collected)


def test_high_cardinality_categories_are_exported_and_loaded_as_table(
    spark, output, collected
):
    size = 1_000_000
    dictionary = spark.range(size).selectExpr(
        "'note' AS feature", "id AS code", "concat('note ', id) AS text_value"
    )
    encoder = TextEncoder({"note": Vocabulary(size, None, 60 * size)}, dictionary)
    bundle = ModelBundle(
        Preprocessor([Feature("note", NUMERIC, 0.0, 5e5, 3e5)], encoder),
        LinearModel([1.0], 0.0),
    )
    export_model(bundle, output)
    (models,) = load_models(spark, output.path)
    notes = {"note 0": 0, "note 999999": 999_999, "unseen": size, None: size}
    visits = create_small_df(spark, notes.items(), "note string, code long")
    expected = visits.withColumn("score", 1 / (1 + exp((5e5 - col("code")) / 3e5)))
    assert_same_rows(models[1].score(visits).drop("prediction"), expected)
    assert max(length for _, length in collected) < 1_000
    assert read_table(spark, output.path, "stored_features").first().categories is None

    (output / "stored_categories.parquet").move_to(output / "elsewhere")
    with pytest.raises(
        StorageError, match="categories of note in stored model 1 are missing"
    ):
        load_models(spark, output.path)


def test_large_category_array_uses_join_and_duplicates_keep_first_code(
    spark, small_dir, output, collected
):
    categories = expr(
        "transform(sequence(0, 49999), place -> concat('text ', place % 40000))"
    )
    features = (
        read_table(spark, small_dir, "stored_features")
        .filter("feature = 'ptgender'")
        .limit(1)
    )
    (output / "stored_features.parquet").write_parquet(
        features.withColumn("categories", categories)
    )
    ((preprocessor,),) = (
        batch.values() for batch in load_preprocessors(spark, output.path)
    )
    encoded_df = preprocessor.encoder.transform(
        create_small_df(
            spark, [["text 7"], ["text 39999"], ["other"]], "ptgender string"
        )
    )
    assert "text 12345" not in get_executed_plan(encoded_df)
    assert sorted(code for (code,) in encoded_df.collect()) == [7, 39_999, 50_000]
    assert max(length for _, length in collected) < 1_000
