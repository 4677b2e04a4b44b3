"""Tables for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def corpus(request, data_root) -> str:
    """The clean and the odd tables: the latter have nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts, with further columns that clash with working names."""
    def make(*rows):
        rows = [(i, row) if not isinstance(row, tuple) else row for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, text, "en", "x", "y", 1) for i, text in rows],
                                     "doc_id long, text string, lang string, token string, spans string, n long")
    return make
