"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; with ``odd`` also NULL and empty ones, a repeated row and a row without an id."""
    def make(texts, odd=True):
        rows = [(i, t, "en", "made", None if t is None else len(t)) for i, t in enumerate(texts)]
        if odd:
            rows += [(900, None, None, None, None), (901, "", "en", None, 0), (902, " \n\t ", "de", "", 4), rows[0], (None, "without an id", "en", None, 13)]
        return spark.createDataFrame(rows, SCHEMA)
    return make
