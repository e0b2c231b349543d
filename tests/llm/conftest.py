import pytest

#: Rows that every operator has to take: null and empty texts, no id, a repeated row, a clashing extra column.
ODD_ROWS = [(1, None, "x"), (2, "", "x"), (None, "a text without an id", "x"), (3, "one", "x"), (3, "one", "x"), (4, " \t\n", None)]
SCHEMA = "doc_id long, text string, secrets string"


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
