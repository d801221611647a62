import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with a column more than the operators ask for."""
    def build(texts, first_id=0):
        rows = [(first_id + i, text, "site", 7) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")
    return build
