import pytest
from tokenizers import Tokenizer

from runsheet.llm.pretokens import tokenizer_path


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def library_ids(library):
    """Return a function that encodes a full text to token IDs using the tokenizers library."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
