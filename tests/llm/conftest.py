import pytest

#: Made-up texts with the odd cases every operator has to take: null, empty,
#: blank, repeated and non-ASCII ones.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (4, "One"), (None, "No id at all"), (5, "Éa ñ 漢字 🙂 ßx"), (6, "a" * 700)]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """The odd rows with extra columns whose names operators use inside."""
    rows = [(i, t, "x", i, "y") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, start long, words string")


@pytest.fixture(scope="session")
def no_texts(odd_texts):
    return odd_texts.limit(0)


@pytest.fixture(scope="session")
def frame(spark):
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
