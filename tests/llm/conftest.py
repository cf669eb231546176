import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_documents


@pytest.fixture(scope="package")
def rows() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="package")
def documents(spark, rows):
    return create_documents_df(spark, rows)


@pytest.fixture(scope="package")
def no_documents(spark):
    return create_documents_df(spark, [])
