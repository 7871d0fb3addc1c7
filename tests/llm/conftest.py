"""Fixtures for the corpus operator tests."""

import os

import pytest

from cardmart.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return Vocabulary.load()
