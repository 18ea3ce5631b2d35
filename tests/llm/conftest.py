"""Fixtures for the corpus operator tests."""

import pytest

from tests.builders import make_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return a DataFrame of edge-case documents.

    Covers nulls in every document column, empty and very long texts, duplicate IDs and rows, and conflicting
    column names.
    """
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).coalesce(2)
    )


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Return the directory of the 1,000-document sample corpus."""
    return f"{data_root}/sf0.01"
