import pytest

#: Invented texts for the tests: empty, missing, blank, accented and repeated ones.
ODD_TEXTS = [None, "", " \t\n", "a", "é", "A" * 300_000, "x\n" * 3000, "one two three four", "one two three four", " x y"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns whose names the operators use themselves."""

    def make(texts, ids=None):
        rows = [(i, t, "en", i, "x") for i, t in zip(ids or range(1, len(texts) + 1), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, kept string").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([*ODD_TEXTS, "twice", "twice", "no id"], [*range(1, len(ODD_TEXTS) + 1), 90, 90, None])
