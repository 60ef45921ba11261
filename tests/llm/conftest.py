import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from sirenhouse.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """The reference `tokenizers` implementation, loaded from the same file. The codec must match its token ids."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
