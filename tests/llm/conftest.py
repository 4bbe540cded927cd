"""Rows that every corpus operator must take: made up for the tests, not real documents."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: NULLs in each column, blank and odd texts, a repeated row, and an id with two texts.
ODD_ROWS = [
    (1, None, "en", "web", 0),
    (2, "", "en", "web", 0),
    (3, " \t\r\n ", None, "web", 5),
    (4, "one two three", "en", None, 13),
    (4, "one two three", "en", None, 13),
    (5, "a text of its own", "en", "web", None),
    (5, "another text under the same id", "en", "web", None),
    (None, "a row without an id", "en", "web", 19),
    (None, None, None, None, None),
    (6, "ümlaut naïve 漢字 🙂   no-break space ▁ mark \x00 end", "de", "web", 30),
    (7, "word " * 30_000, "en", "web", 150_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="session")
def clashing_docs(odd_docs: DataFrame) -> DataFrame:
    """The same rows with further columns, named like those that operators work with."""
    names = (
        "id kept score shard slot size window line block range row n none later a b item_id gone_id label part count "
        "n_words n_tokens component lines_removed others text_key good"
    )
    return odd_docs.select("*", *(F.lit("x").alias(name) for name in [*names.split(), "with.dot", "with blank"]))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
