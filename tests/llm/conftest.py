"""Rows that every corpus operator has to cope with."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from orderhouse.llm.frames import share_code

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    share_code(spark)


@pytest.fixture(scope="session")
def table(spark):
    """Make documents from rows (doc_id, text, lang, source); a further column is named
    like one that operators add."""
    def make(rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated ids and repeated rows."""
    words = " ".join(f"word{i}" for i in range(3000))
    return [(1, "one two three four five six", "en", "a"), (2, None, None, None),
            (3, "", "en", "a"), (None, "one two three four five six", "en", None),
            (4, words, "en", "b"), (4, words, "en", "b"), (4, words + " end", "de", "b"),
            (5, " \n\t ", None, "a"), (6, "é 12 ☃", "fr", "c"), (None, None, None, None)]
