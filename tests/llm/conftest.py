import pytest

from tests.llm import texts


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return `texts.EDGE_CASE_ROWS` plus columns that collide with the operators' internal ones."""
    return texts.with_clashing_columns(texts.documents(spark, texts.EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return texts.documents(spark, [])
