import os

import pytest

SCHEMA = "doc_id long, text string, score string, ids string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: missing, empty, repeated and very long texts, and extra columns with clashing names."""
    texts = [None, "", " \n\t ", "One.", "two words", "a a a a a a", "a a a a a a", "日本語のテキスト", "%%% 123", "word " * 30_000]
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
