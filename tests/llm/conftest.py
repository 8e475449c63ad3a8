"""Fixtures of the corpus tests: small tables that each test builds."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """A table from (doc_id, text[, source]) rows, made up for the test, with other columns present."""

    def build(rows):
        full = [(i, t, "en", s[0] if s else "src0", len(t or "")) for i, t, *s in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
