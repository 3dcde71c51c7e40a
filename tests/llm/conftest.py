"""Helpers for small documents and their results by id."""

from __future__ import annotations

import pytest

from ledgerlake.llm.tables import read

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from a dict of texts, or from (id, text) pairs."""
    def make(texts, **columns):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, text, columns.get("lang", "en"), columns.get("source", "web"), None if text is None else len(text))
                for i, text in pairs]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def sample_texts(spark, sf_small):
    """The texts of the smallest documents table, by id."""
    return {r.doc_id: r.text for r in read(spark, sf_small, "documents").collect()}


def by_id(rows, *columns):
    """Results by document id, as tuples of the named columns."""
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows.collect()}
