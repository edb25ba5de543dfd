"""Rows for the text operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A function from (doc_id, text) pairs to a documents table."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return make
