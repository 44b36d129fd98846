import os

import pytest
from tokenizers import Tokenizer

from barlake.llm.bpe import Codec, get_tokenizer_path
from barlake.llm.queries import WORD_VOCABULARY


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the folder of vocabularies"
    )


@pytest.fixture(scope="session")
def codec(vocabularies: str) -> Codec:
    return Codec(get_tokenizer_path(WORD_VOCABULARY, vocabularies))


@pytest.fixture(scope="session")
def library_tokenizer(vocabularies: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY, vocabularies))
