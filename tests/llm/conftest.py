import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs; all texts are made up for the tests."""
    return lambda rows, extra="": spark.createDataFrame([(i, t, "en", None, None, *([7] * bool(extra))) for i, t in rows], COLUMNS + extra)
