import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, create_documents_df
from yearbook.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_documents,
    read_labels,
)
from yearbook.llm.tokenizer import resolve_tokenizer_path
from yearbook.sources.tables import table_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def sample_texts(sample_tables):
    """Return the sample corpus texts, keyed by document ID."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(sample_tables, "documents")).to_pylist()
    }


@pytest.fixture(scope="session")
def labelled_corpus(spark, sample_tables):
    return read_documents(spark, sample_tables), read_labels(spark, sample_tables)


@pytest.fixture(params=[EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def odd_rows(request):
    """Return ``(doc_id, text)`` pairs, parametrized over edge-case and empty input."""
    return request.param


@pytest.fixture
def odd_documents(spark, odd_rows):
    return create_documents_df(spark, odd_rows)
