"""Fixtures for the training-data tests."""

import pytest
import tokenizers

from claimtide.llm.jobs import WORD_TOKENIZER
from claimtide.llm.tokenizing import Tokenizer, tokenizer_path


@pytest.fixture(scope="session")
def corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return Tokenizer(spark, tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
