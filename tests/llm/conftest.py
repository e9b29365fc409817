import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyline.llm.token_counts import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
