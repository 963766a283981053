import pytest

from riskloom.llm.piece_model import PieceModel
from riskloom.llm.vocabularies import PIECE_MODEL, vocabulary_path
from tests.helpers import table


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load(vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def corpus(medium_dir):
    return (
        table(medium_dir, "documents").set_index("doc_id", drop=False).rename_axis(None)
    )


@pytest.fixture(params=["broadcast joins", "shuffled joins"])
def either_join(request):
    if request.param == "shuffled joins":
        request.getfixturevalue("as_if_large")
