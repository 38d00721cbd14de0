import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table of (id, text) rows, with one more column."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, match string")
    return make


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(name="words")
def words_fixture():
    return words
