import pytest

DOCS = "doc_id long, text string, lang string, record string, words string"


@pytest.fixture
def documents(spark):
    """Builds documents whose further columns have names that the operators use themselves."""
    def make(texts):
        return spark.createDataFrame([(i, t, None, "own", "own") for i, t in texts], DOCS)
    return make
