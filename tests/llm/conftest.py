"""Fixtures for the corpus operator tests."""

import random

import pytest

from addressflow.llm.queries import TOKENIZER
from addressflow.llm.tokenizer import TokenizerFile


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read(TOKENIZER)
