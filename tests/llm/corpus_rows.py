import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text, source) or (doc_id, text) rows, with a column whose name clashes."""

    def make(rows):
        return spark.createDataFrame([(*r, "web")[:3] + ("x",) for r in rows], "doc_id long, text string, source string, node string")

    return make
