"""Small corpus fixtures shared by the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df


@pytest.fixture(scope="session")
def delivered(small_data):
    """Return the rows of the smallest ``documents`` table."""
    return pq.read_table(f"{small_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_rows():
    """Every odd text, then a repeated row, a repeated id with a lesser text, and a row without an id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (5, None),
        (None, "a row without an id"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return make_corpus_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus_df(spark, [])
