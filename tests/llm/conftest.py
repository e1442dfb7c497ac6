"""Fixtures of the corpus operator tests; the Spark session is the library's own."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a ``documents`` frame from texts, or from (doc_id, text, lang, source) rows."""
    def make(rows):
        full = []
        for i, r in enumerate(rows):
            doc_id, text, lang, source = r if isinstance(r, tuple) else (i, r, "en", "s")
            full.append((doc_id, text, lang, source, None if text is None else len(text)))
        return spark.createDataFrame(full, COLUMNS)
    return make


@pytest.fixture(scope="session")
def documents(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet")
