import os

import pytest

from weekdelta.llm.token_counts import tokenizer_file


@pytest.fixture(scope="session")
def piece_model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="session")
def corpus():
    """Folder with the smallest corpus tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_corpus():
    """Folder with enough labelled documents to measure a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
