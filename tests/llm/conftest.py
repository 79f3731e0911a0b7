"""Shared fixtures for the BPE vocabulary and a reference tokenizer loaded from the same file."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fieldgauge.llm.bpe import Vocabulary
from fieldgauge.llm.queries import VOCABULARY_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
