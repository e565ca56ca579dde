import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (id, text) pairs; an extra column has a name that operators use inside."""
    def make(pairs, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t or "")) for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "'x' as id", "2 as copy")
    return make


# Null, empty and white texts, repeated rows, one very long word and one very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "x" * 30_000), (6, "tick tock " * 10_000), (None, "no id here")]


@pytest.fixture
def odd(documents):
    return documents(ODD)
