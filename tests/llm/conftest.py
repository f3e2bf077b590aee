import os

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A table of (doc_id, text) rows, with columns whose names the operators use themselves."""

    def make(rows):
        frame = spark.createDataFrame([(i, t, "x", 1.0, "y") for i, t in rows], "doc_id bigint, text string, lang string, score double, node string")
        return frame.repartition(3)

    return make


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
