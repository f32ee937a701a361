import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs or full rows."""
    def build(*rows):
        return spark.createDataFrame([(*r, None, None, None)[:5] for r in rows], DOCUMENTS)
    return build
