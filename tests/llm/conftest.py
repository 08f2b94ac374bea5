import pytest


@pytest.fixture()
def documents(spark):
    """Builds a small documents table; columns with clashing names ride along."""

    def build(rows):
        full = [(i, text, "en", source, len(text or ""), "x", 1) for i, text, source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars int, ids string, start int")

    return build
