import os

import pytest

from closeline.llm.bpe import BytePairEncoding
from closeline.llm.queries import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_bpe() -> BytePairEncoding:
    return BytePairEncoding(default_tokenizer_path())
