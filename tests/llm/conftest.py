"""Shared fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from leasemart.llm.queries import END_ID, TRAINING_TOKENIZER
from leasemart.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    """Return the directory of the sample corpus."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path of the tokenizer used for training data."""
    return resolve_tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly and appends the end token id."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
