"""Fixtures for the corpus operators. TOKENIZER_DIR points to the directory of vocabulary files."""

import random

import pytest


@pytest.fixture
def rng():
    return random.Random(11)
