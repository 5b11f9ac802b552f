"""Shared tokenizer fixtures for the corpus tests."""

import pytest
import tiktoken

from ledgerloft.llm.bpe import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    """The tokenizer loaded from `TOKENIZER_DIR`."""
    return Tokenizer.load()


@pytest.fixture(scope="session")
def merged(tokenizer):
    """A reference encoder that converts text to token ids by running the BPE merges in tiktoken."""
    ranks = tokenizer.ranks
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
