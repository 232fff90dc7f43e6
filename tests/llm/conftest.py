"""Reference tokenizer fixture for the corpus tests."""

import pytest

from spendlab.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a full text directly with the tokenizer library."""
    tokenizer = read_tokenizer()
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
