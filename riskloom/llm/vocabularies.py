"""Path resolution for public tokenizer files. Only the driver reads these files."""

import os
from pathlib import Path

from riskloom.errors import InputError

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)
