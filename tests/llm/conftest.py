import os

import pytest
from tokenizers import Tokenizer

from shelfspark.llm.tokenizing import DEFAULT_TOKENIZER
from tests.llm.corpora import read_stored_rows


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return [text for _, text in sample_documents]
