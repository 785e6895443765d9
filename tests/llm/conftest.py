import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, blanks, repeated rows, and columns named like results."""
    text = "one two three four five six seven eight nine ten " * 3
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (3, "", "y"), (None, "word " * 60, "y"),
            (4, " \n\t ", None), (5, "x" * 50_000, "z"), (6, text + "end", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").withColumnRenamed("kept", "n_words")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
