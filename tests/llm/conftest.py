import pytest

# Made-up texts that operators must survive: null, empty, blank, one word, no white space, very long, repeated, any script.
ODD = [None, "", " \n\t ", "a", "word " * 20000, "x" * 50000, "été 😀 | ### <b>\r\n\r\nété", "same text here", "same text here", "\n\n\n"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
