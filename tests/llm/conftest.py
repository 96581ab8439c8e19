"""Fixtures for small edge-case corpora. All texts are synthetic."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns
from tillshift.llm.tokenizing import load_model


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def piece_model():
    return load_model()
