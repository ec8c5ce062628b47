import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null, empty and very long texts, duplicate rows and ids, a null id and conflicting column names."""
    return documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
