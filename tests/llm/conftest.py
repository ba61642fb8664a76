import os

import pytest

from chartlake.llm.plans import load_byte_pair_encoder, read_corpus_table


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def encoder(tokenizer_dir):
    return load_byte_pair_encoder(tokenizer_dir)


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    return read_corpus_table(spark, sample_dir)
