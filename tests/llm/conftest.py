import os
from pathlib import Path

import pytest

from adclick.llm.queries import TOKENIZER_NAME


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
