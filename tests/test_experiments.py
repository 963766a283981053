import math
from dataclasses import replace

import pytest
from riskloom.models import learners
from riskloom.models.bundle import ModelBundle
from riskloom.models.catalog import load_models
from riskloom.models.linear import LinearModel
from riskloom.plans.retraining import train_challenger
from riskloom.presets import BASIC
from riskloom.sources.tables import read_table
from tests.brute_force import clean_visits
from tests.helpers import table

pytestmark = pytest.mark.usefixtures("quick_learners")


@pytest.fixture(scope="module")
def visits(medium_dir):
    return clean_visits(table(medium_dir, "core_visits"))


def test_challenger_is_saved_only_if_it_outperforms_all_incumbents(
    spark, medium_dir, output
):
    visits, (stored_models,) = read_table(
        spark, medium_dir, "core_visits"
    ), load_models(spark, medium_dir)
    baseline = {
        1: ModelBundle(
            next(iter(stored_models.values())).preprocessor, LinearModel([0.0], 0.0)
        )
    }
    for name, incumbents in {
        "kept": [baseline],
        "discarded": [baseline, stored_models],
    }.items():
        train_challenger(
            visits, BASIC, learners.LOGISTIC_REGRESSION, incumbents, output / name
        )
    assert output.names() == ["kept"]
