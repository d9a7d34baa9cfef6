"""Small made-up documents with the oddities every text operator must bear."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, counts long, score string, bits string"


@pytest.fixture(scope="session")
def texts():
    long = " ".join(f"word{k % 977} and{k % 13}." for k in range(60_000))
    return {
        1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: "Ünïcode   text with spaces\x1c and <|endoftext|> marks!!",
        7: "the same few words again\n" * 4, 8: long, 9: long + " end", 10: "12 apples, 7.5 km\r\n\r\nand a last line",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with one row twice, and extra columns whose names operators use inside."""
    rows = [(k, t, "en", "made-up", 0, 1, "x", "y") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
