import os
from pathlib import Path

import pytest

from quayside.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL
