import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs; all texts are made up for the tests."""

    def make(rows, source=None):
        return spark.createDataFrame([(i, t, None, source, None) for i, t in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def invented_words(first, count):
    """Distinct made-up words; equal arguments give equal words."""
    return [f"w{first + i}x" for i in range(count)]


@pytest.fixture
def words():
    return invented_words
