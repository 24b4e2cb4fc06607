import pytest


@pytest.fixture
def odd_texts(spark):
    """Texts made up for the tests: null, empty, blank, repeated and very long ones, with a column that clashes with results."""
    words = " ".join(f"word{i * i % 997}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "one two"), (6, words), (7, words + " end"), (8, "Ein Größenmaß 12 km")]
    return spark.createDataFrame([(i, t, "s", "x", 0) for i, t in rows], "doc_id long, text string, source string, shard string, n_words int")


@pytest.fixture
def no_texts(odd_texts):
    return odd_texts.where("false")
