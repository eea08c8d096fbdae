"""Helpers for the corpus tests: small tables built by the tests, and the test documents."""

from __future__ import annotations

import pytest

from tests.conftest import data_root

# Odd texts that every operator must take: made up for the tests.
ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "\x00 \x1c \x85", "Grüße, 日本 🎉", "naïve " * 3,
             "long " * 60_000, "x" * 200_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, a repeated id, a missing id, and columns whose names clash with results."""
    rows = [(i, text, "l", None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "one", "l", None), (3, "another text under the same id", None, "s"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score string")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def corpus():
    """Folder with the smaller test documents."""
    return data_root("sf0.01")
