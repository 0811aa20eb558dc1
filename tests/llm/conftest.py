import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with extra columns whose names the operators also use."""
    def make(rows):
        schema = DOCUMENTS + ", toxicity string, n long, key string, words string, id long, replaced_values string"
        return spark.createDataFrame(
            [(i, t, None, "s", len(t or ""), "x", 1, None, "w", 5, "r") for i, t in rows], schema)
    return make
