"""Small tables for the corpus operations."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from ids and texts, or from whole rows."""

    def build(rows):
        full = [(*r, None, None, None)[:5] for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
