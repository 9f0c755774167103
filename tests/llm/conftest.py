import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with a column that clashes."""

    def build(rows, **clash):
        rows = [(i, t, *clash.values()) for i, t in rows]
        extra = "".join(f", {name} string" for name in clash)
        return spark.createDataFrame(rows, f"doc_id long, text string{extra}")

    return build
