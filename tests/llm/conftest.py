"""Fixtures for the public tokenizers and the sample corpus."""

import pyarrow.parquet as pq
import pytest

from shoptrail.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shoptrail.llm.tokenizer_file import TokenizerFile


@pytest.fixture(scope="session")
def word_tokenizer():
    return TokenizerFile.load(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return TokenizerFile.load(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=["word", "byte"])
def tokenizer(request):
    return request.getfixturevalue(f"{request.param}_tokenizer")


@pytest.fixture(scope="session")
def sample_rows(sample_data):
    """Return the ``doc_id`` and ``text`` of every sample document."""
    table = pq.read_table(
        f"{sample_data}/documents.parquet", columns=["doc_id", "text"]
    )
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]
