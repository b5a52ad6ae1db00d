import pytest
from tokenizers import Tokenizer

from docktide.llm.queries import TOKENIZER_FILE
from docktide.llm.vocabularies import ByteLevelTokenizer, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return ByteLevelTokenizer(vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a full text to token IDs using the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
