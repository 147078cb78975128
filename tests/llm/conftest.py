"""Small tables, made up for the tests, with odd rows that every operator must take."""

from __future__ import annotations

import pytest

PROSE = "the old harbour wall was mended in spring and the boats came back before the first storm of the year"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty texts, repeated rows, and columns named like results."""
    rows = [(1, PROSE, "a", "x"), (1, PROSE, "a", "x"), (2, PROSE + " again", "a", "x"), (3, None, "b", None), (4, "", None, "x"),
            (5, " \n\t ", "b", "x"), (None, PROSE, None, "x"), (6, "Ärger über große Häuser\n\n\nim Dorf", "b", "x"), (7, "word " * 5000, "b", "x")]
    return spark.createDataFrame([(*r, 0.5, 9, "old") for r in rows],
                                 "doc_id long, text string, source string, lang string, score double, size int, leaks string")
