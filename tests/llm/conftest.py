"""Fixtures for the tokenizer vocabulary files in TOKENIZER_DIR."""

import pytest

from linkledger.llm.queries import BYTE_RANKS, WORD_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_ranks() -> str:
    return resolve_tokenizer_path(BYTE_RANKS)
